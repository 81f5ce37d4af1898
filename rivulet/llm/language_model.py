"""An interpolated modified Kneser-Ney bigram model for scoring texts.

Word pairs are counted in Spark: tasks combine their own counts, and the
counts of a word's successors meet in one shard. Each shard is stored as
sorted arrays of hashes with counts. Scoring tasks map these files into memory
and look words up by binary search, so a model may be larger than a worker's
memory. The number of shards is ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rivulet.llm.words import mix, slices, split_words
from rivulet.session import ship_package, work_path

#: The token after the last word of a text, and the context of the first.
END, BEGIN = np.uint64(0x51ED270B1), np.uint64(0xA24BAED4963EE407)
#: Tokens counted in memory before a task passes them on.
CHUNK = 4_000_000

_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD1B54A32D192ED03)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words and ends), of the token before each, and where each text begins."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    after = np.full(first[-1], END)
    after[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    before = np.append(BEGIN, after[:-1])[: len(after)]
    before[first[:-1]] = BEGIN
    return after, before, first[:-1]


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes."""
    return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def combine(u: np.ndarray, v: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Distinct pairs with the sums of their counts, by ``u`` and ``v``."""
    order = np.lexsort((v, u))
    u, v = u[order], v[order]
    at = np.flatnonzero(np.append(True, (u[1:] != u[:-1]) | (v[1:] != v[:-1]))[: len(u)])
    return [u[at], v[at], *(np.add.reduceat(c[order], at).astype(np.uint32) if len(at) else c for c in counts)]


def _rows(shards: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
    """One row per shard of the first array, which ascends."""
    edges = np.searchsorted(shard_of(arrays[0], shards), np.arange(shards + 1))
    full = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    columns = [pa.array([x[a:b].tobytes() for _, a, b in full], pa.binary()) for x in arrays]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in full], pa.int32()), *columns], ["shard", *"uvcd"[: len(arrays)]])


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def _store(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array; a repeated task replaces it by the same bytes."""
    files, path = pa.fs.FileSystem.from_uri(folder)
    part = f"{path}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    files.create_dir(path)
    with files.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    files.move(part, f"{path}/{name}")


def _map(folder: str, name: str, kind: type) -> np.ndarray:
    """Map an array into memory, from a local copy if the store is no mounted folder."""
    files, path = pa.fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not files.get_file_info(path).size:
        return np.zeros(0, dtype=kind)
    if isinstance(files, pa.fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as source:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype=kind, mode="r")


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(x, 1) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


@dataclass
class Model:
    """Where the arrays of a model are, and its totals."""

    folder: str
    shards: int
    n_tokens: int
    n_words: int
    n_pairs: int
    of_pairs: np.ndarray
    of_words: np.ndarray
    words_by_count: list[int]


def fit(documents: DataFrame) -> Model:
    """Count all word pairs of the texts (null: empty) and store the model in the shared work folder."""
    spark = documents.sparkSession
    ship_package(spark)
    folder, shards = work_path(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = folder if ":" in folder else f"file://{folder}"
    ones = lambda x: np.ones(len(x), dtype=np.uint32)
    added = lambda x, at: np.add.reduceat(x, at, dtype=np.uint32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                after, before, _ = tokens(part.column("text"))
                held.append((before, after))
                size += len(after)
                if size >= CHUNK:
                    u, v = map(np.concatenate, zip(*held))
                    yield _rows(shards, combine(u, v, ones(u)))
                    held, size = [], 0
        if held:
            u, v = map(np.concatenate, zip(*held))
            yield _rows(shards, combine(u, v, ones(u)))

    def pairs(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        u, v, c = combine(_read(table, "u", np.uint64), _read(table, "v", np.uint64), _read(table, "c", np.uint32))
        key = mix(u * _A + v * _B)
        order = np.argsort(key)
        _store(folder, f"pairs-{shard}", key[order])
        _store(folder, f"pair-counts-{shard}", c[order])
        at = np.flatnonzero(np.append(True, u[1:] != u[:-1]))
        order = np.argsort(u[at])
        _store(folder, f"contexts-{shard}", u[at][order])
        facts = [added(x, at) for x in (c, c == 1, c == 2, c > 2)]
        _store(folder, f"context-facts-{shard}", np.stack(facts, axis=1)[order])
        by_count = np.bincount(np.minimum(c, 5), minlength=6)[1:5].tolist()
        order = np.argsort(v)
        at = np.flatnonzero(np.append(True, v[order][1:] != v[order][:-1]))
        out = pa.Table.from_batches([_rows(shards, [v[order][at], added(ones(v), at), added(c[order], at)])])
        first = [by_count if i == 0 else [0] * 4 for i in range(len(out))]
        return out.append_column("by_count", pa.array(first, pa.list_(pa.int64())))

    def words(table: pa.Table) -> pa.Table:
        shard, v = table.column("shard")[0].as_py(), _read(table, "u", np.uint64)
        order = np.argsort(v)
        at = np.flatnonzero(np.append(True, v[order][1:] != v[order][:-1]))
        before, c = (np.add.reduceat(_read(table, x, np.uint32)[order].astype(np.int64), at) for x in "vc")
        _store(folder, f"words-{shard}", v[order][at])
        _store(folder, f"word-facts-{shard}", np.stack([before, c], axis=1).astype(np.uint32))
        of_words = np.bincount(np.minimum(before, 5), minlength=6)[1:5].tolist()
        of_pairs = np.sum(table.column("by_count").to_pylist(), axis=0).tolist()
        return pa.table({"facts": [[int(c.sum()), len(at), int(before.sum()), *of_pairs, *of_words]]})

    counted = documents.select("text").mapInArrow(count, "shard int, u binary, v binary, c binary")
    met = counted.groupBy("shard").applyInArrow(pairs, "shard int, u binary, v binary, c binary, by_count array<long>")
    stored = met.groupBy("shard").applyInArrow(words, "facts array<long>")
    sums: Row = stored.agg(*[F.coalesce(F.sum(F.col("facts")[i]), F.lit(0)).alias(f"s{i}") for i in range(11)]).first()
    return Model(folder, shards, sums[0], sums[1], sums[2], discounts(sums[3:7]), discounts(sums[7:11]), list(sums[7:11]))


class Reader:
    """Looks tokens up in the mapped arrays of a model."""

    def __init__(self, model: Model) -> None:
        self.model, self.open = model, {}

    def _find(self, names: str, facts: str, width: int, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Facts of each key, zeros where it is unknown."""
        out = np.zeros((len(keys), width), dtype=np.float64)
        order = np.lexsort((keys, shard))
        edges = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for k in np.flatnonzero(np.diff(edges)).tolist():
            if (names, k) not in self.open:
                known = _map(self.model.folder, f"{names}-{k}", np.uint64) if self._has(f"{names}-{k}") else np.zeros(0, np.uint64)
                self.open[names, k] = known, _map(self.model.folder, f"{facts}-{k}", np.uint32).reshape(-1, width) if len(known) else None
            known, values = self.open[names, k]
            if len(known):
                rows = order[edges[k] : edges[k + 1]]
                at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
                same = known[at] == keys[rows]
                out[rows[same]] = values[at[same]]
        return out

    def _has(self, name: str) -> bool:
        files, path = pa.fs.FileSystem.from_uri(self.model.folder)
        return files.get_file_info(f"{path}/{name}").type == pa.fs.FileType.File

    def __call__(self, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token, and its probability after the one before."""
        m = self.model
        word, at = np.unique(after, return_inverse=True)
        facts = self._find("words", "word-facts", 2, shard_of(word, m.shards), word)
        off, total = m.of_words, max(m.n_pairs, 1)
        n1, n2 = m.words_by_count[:2]
        left = (off[1] * n1 + off[2] * n2 + off[3] * (m.n_words - n1 - n2)) / total if m.n_pairs else 1.0
        widely = (facts[:, 0] - off[np.minimum(facts[:, 0], 3).astype(int)]) / total + left / (m.n_words + 1)
        context, back = np.unique(before, return_inverse=True)
        seen = self._find("contexts", "context-facts", 4, shard_of(context, m.shards), context)
        size = np.maximum(seen[:, 0], 1)
        free = np.where(seen[:, 0] > 0, seen[:, 1:] @ m.of_pairs[1:] / size, 1.0)
        c = self._find("pairs", "pair-counts", 1, shard_of(before, m.shards), mix(before * _A + after * _B))[:, 0]
        return facts[at, 1], (c - m.of_pairs[np.minimum(c, 3).astype(int)]) / size[back] + free[back] * widely[at]


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``base_score`` (add-one unigrams) and ``score``, log10 probabilities.

    The end of a text counts as a token, so a text without words has one.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(model)
        for batch in batches:
            for part in slices(batch):
                after, before, first = tokens(part.column("text"))
                c, p = read(after, before)
                base = np.log10((c + 1) / (model.n_tokens + model.n_words + 1))
                sums = [np.add.reduceat(x, first) for x in ((c > 0).astype(np.int64), base, np.log10(p))]
                size = np.diff(np.append(first, len(after)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (size, *sums))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
