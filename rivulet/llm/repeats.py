"""Remove long passages that an earlier document already holds.

Finding equal passages of any position needs names that do not depend on where
a passage stands. Recompression gives such names: in each round, runs of one
symbol and pairs of different symbols are replaced by new symbols, named by a
hash of what they replace. Equal passages are therefore cut into equal symbols
except near their ends. The phrases that begin at those cuts are counted over
the corpus; only around phrases that several documents share are all windows
of words compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import mix, slices, split_words, windows
from rivulet.session import ship_package, work_path

WINDOW = 50
#: Rounds of recompression and the most words of a symbol. After three rounds a
#: cut depends on fewer than 15 words to either side of it.
ROUNDS, LONGEST = 3, 8
#: Words of a phrase, and the stretch of text that keeps at least one phrase. A window
#: of 50 words holds a whole stretch of cuts that are the same wherever it occurs.
PHRASE, STRETCH = 16, 16

_NONE = np.uint64(2**64 - 1)
_LEFT, _RIGHT = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABC98388FB8FAC03)


def cuts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the words at which a symbol begins after all rounds; ``first`` are the texts' first words."""
    symbols, at = hashes, np.arange(len(hashes))
    opens = np.zeros(len(hashes) + 1, dtype=bool)
    opens[first] = True
    for turn in range(2 * ROUNDS):
        if len(symbols) < 2:
            break
        length = np.diff(np.append(at, len(hashes)))
        joins = ~opens[at[1:]] & (length[:-1] + length[1:] <= LONGEST)
        same = symbols[:-1] == symbols[1:]
        if turn % 2 == 0:  # runs: every second symbol of a run joins the one before it
            begins = np.flatnonzero(np.append(True, ~(same & ~opens[at[1:]])))
            place = np.arange(len(symbols)) - np.repeat(begins, np.diff(np.append(begins, len(symbols))))
            merged = joins & same & (place[1:] % 2 == 1)
        else:  # pairs: a symbol of the left half of all names joins one of the right half
            right = (mix(symbols ^ np.uint64(turn)) & np.uint64(1)).astype(bool)
            merged = joins & ~right[:-1] & right[1:]
        named = symbols.copy()
        pairs = np.flatnonzero(merged)
        named[pairs] = mix(symbols[pairs] * _LEFT + symbols[pairs + 1] * _RIGHT)
        kept = np.append(True, ~merged)
        symbols, at = named[kept], at[kept]
    return at


def _slide(x: np.ndarray, pick: np.ufunc, back: bool = False) -> np.ndarray:
    """Least or greatest of each value and the ``STRETCH`` - 1 after it (or before it)."""
    x, step = x[::-1].copy() if back else x.copy(), 1
    while step < STRETCH:
        x[:-step] = pick(x[:-step], x[step:])
        step *= 2
    return x[::-1] if back else x


def phrase_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Name of the phrase that begins at each word, or the greatest value where a text ends before it does."""
    names = np.full(len(hashes), _NONE)
    found = windows(hashes, PHRASE)
    names[: len(found)] = found
    ends = np.repeat(first[1:], np.diff(first))
    names[np.arange(len(hashes)) + PHRASE > ends] = _NONE
    return names


def chosen_phrases(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the phrases to post: of those at cuts, the least of each stretch."""
    if not len(hashes):
        return np.zeros(0, dtype=np.int64)
    names = np.full(len(hashes), _NONE)
    at = cuts(hashes, first)
    names[at] = phrase_hashes(hashes, first)[at]
    return np.flatnonzero((names != _NONE) & (_slide(_slide(names, np.minimum), np.maximum, back=True) == names))


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int, kind: pa.DataType) -> pa.Array:
    """One list per row; ``rows`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32()), pa.array(values, kind))


def _joined_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def parse(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``sha256`` of the words joined by spaces, and the ``phrases`` to post."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=False)
                at = chosen_phrases(words.hashes, words.first)
                names = windows(words.hashes, PHRASE)[at] if len(at) else np.zeros(0, dtype=np.uint64)
                rows = np.searchsorted(words.first, at, side="right") - 1
                digests = [hashlib.sha256(b" ".join(_joined_words(t.as_py()))).digest() for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(digests, pa.binary()), _lists(names.view(np.int64), rows, len(part), pa.int64())],
                    ["doc_id", "n_words", "sha256", "phrases"],
                )

    return documents.mapInArrow(run, "doc_id long, n_words long, sha256 binary, phrases array<long>")


def candidate_windows(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``starts`` and ``names`` of all windows around the shared ``phrases``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=False)
                shared = np.asarray(part.column("phrases").flatten()).view(np.uint64)
                hit = np.isin(phrase_hashes(words.hashes, words.first), shared)
                names = windows(words.hashes, WINDOW)
                before = np.append(0, np.cumsum(hit))
                at = np.arange(len(names))
                ends = np.repeat(words.first[1:], words.counts)[: len(names)]
                at = at[(before[at + WINDOW - PHRASE + 1] > before[at]) & (at + WINDOW <= ends)]
                rows = np.searchsorted(words.first, at, side="right") - 1
                starts = _lists(at - words.first[rows], rows, len(part), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), starts, _lists(names[at].view(np.int64), rows, len(part), pa.int64())],
                    ["doc_id", "text", "starts", "names"],
                )

    return texts.select("doc_id", "text", "phrases").mapInArrow(run, "doc_id long, text string, starts array<int>, names array<long>")


def cut_windows(texts: DataFrame) -> DataFrame:
    """``kept_text`` (words joined by spaces) and ``n_removed`` after cutting the windows at ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = _joined_words(text.as_py())
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                at = np.asarray(starts.values)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["doc_id", "kept_text", "n_removed"])

    return texts.select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, kept_text string, n_removed long")


def repeated_passages(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the windows of 50 words that also start in a document with a smaller ``doc_id``.

    Returns a table of all documents (``doc_id``, ``n_words``, ``sha256`` of all
    their words, ``whole_copy`` if an earlier document has the same words) and
    one of the documents that lose a part (``doc_id``, ``kept_text``,
    ``n_removed``). Copies of fewer than 50 words lose nothing. Null texts have
    no words. ``doc_id`` must be a unique integer; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = work_path(spark, "phrases")
    parse(documents).write.parquet(path)
    parsed = spark.read.parquet(path)
    firsts = parsed.where(F.col("n_words") >= WINDOW).groupBy("sha256").agg(F.min("doc_id").alias("first"))
    every = parsed.select("doc_id", "n_words", "sha256").join(firsts, "sha256", "left").withColumn("whole_copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))

    posted = parsed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode(F.array_distinct("phrases")).alias("phrase"))
    shared = posted.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    holders = posted.join(shared, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))
    path = work_path(spark, "windows")
    candidate_windows(documents.join(holders.hint("merge"), "doc_id")).write.parquet(path)
    candidates = spark.read.parquet(path)

    at = candidates.select("doc_id", F.explode(F.arrays_zip("names", "starts")).alias("w")).select("doc_id", F.col("w.names").alias("name"), F.col("w.starts").alias("start"))
    earliest = at.groupBy("name").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    repeated = at.join(earliest, "name").where("earliest < doc_id").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return every, cut_windows(candidates.select("doc_id", "text").join(repeated, "doc_id"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the SHA-256 of the words that stay, joined by spaces."""
    every, parts = repeated_passages(documents)
    nothing = F.sha2(F.lit(""), 256)
    return every.join(parts.select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("part")), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("whole_copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(F.col("whole_copy"), nothing).otherwise(F.coalesce("part", F.lower(F.hex("sha256")))).alias("kept_sha256"),
    )
