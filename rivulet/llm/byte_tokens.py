"""Byte-level BPE encoding of whole texts with a given vocabulary, and decoding.

A split pattern cuts a text into pre-tokens, and each is encoded by itself. A
long text is cut into overlapping chunks, which are pre-tokenised in parallel,
each from its own start. Where a chunk and the next one begin a pre-token at the
same place of their overlap, they agree from there on, so the text is parted at
that place and the pieces are encoded. Chunks that never agree, such as parts of
one endless word, stay in one piece. Decoding joins the bytes of the tokens.

Defined cases: a null or empty text has no tokens. Every row is encoded by
itself, so rows without an id and repeated rows keep theirs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.words import slices
from rivulet.session import ship_package, work_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points of a chunk without its overlap, and of the overlap.
CHUNK, OVERLAP = 1 << 14, 1 << 9
#: To settle where a pre-token ends, the pattern looks less than so many code points past it.
_AHEAD = 3
PLACES = T.ArrayType(T.IntegerType())
#: Tokens decoded at once.
_SLICE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file, which holds a token in base 64 and its rank on each line. The driver reads it."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _kind(character: str) -> str:
    """Letter, number, space or other, as the split pattern tells them apart; "?" where versions of Unicode may differ."""
    group = category(character)
    if group == "Cn" or character in "\x1c\x1d\x1e\x1f":
        return "?"
    return group[0] if group[0] in "LN" else " " if character.isspace() else "."


def _parts(text: str, at: int) -> bool:
    """Whether a text can be cut in two here and be encoded to the same tokens.

    The pattern reads on over white space and takes an apostrophe together
    with the letters after it, so neither may come last.
    """
    before, after = _kind(text[at - 1]), _kind(text[at])
    return before not in "? " and after != "?" and before != after and text[at - 1] != "'"


def _mark_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add where pre-tokens begin in both overlaps of a chunk, each counted from the beginning of the overlap."""
    pattern = regex.compile(SPLIT)
    for batch in batches:
        heads, tails = [], []
        for text in batch.column("chunk").to_pylist():
            starts = [m.start() for m in pattern.finditer(text)]
            heads.append([at for at in starts if at < OVERLAP])
            tails.append([at - CHUNK for at in starts if CHUNK <= at <= len(text) - _AHEAD and _parts(text, at)])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], [*batch.schema.names, "head", "tail"])


def _pieces(documents: DataFrame) -> DataFrame:
    """Texts of more than a chunk as pieces that can be encoded alone: ``row``, ``doc_id``, ``piece``, ``text``.

    The chunks are stored first, so that a text keeps its row number whatever is computed again.
    """
    spark, path = documents.sparkSession, work_path(documents.sparkSession, "text-chunks")
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}+"), F.lit(0))
    chunks = F.transform("blocks", lambda block, i: F.concat(block, F.substring(F.coalesce(F.get("blocks", i + 1), F.lit("")), 1, OVERLAP)))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), blocks.alias("blocks"))
    rows.select("row", "doc_id", F.posexplode(chunks).alias("no", "chunk")).write.option("maxRecordsPerFile", 256).parquet(path)
    stored = spark.read.parquet(path)
    marked = stored.mapInArrow(_mark_starts, T.StructType([*stored.schema.fields]).add("head", PLACES).add("tail", PLACES))
    text = Window.partitionBy("row").orderBy("no")
    cut = F.when(F.col("no") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(text))))
    cuts = marked.withColumn("cut", cut).withColumn("end", CHUNK + F.coalesce(F.lead("cut").over(text), F.lit(0)))
    start = F.coalesce("cut", F.lit(0))
    own = F.struct("no", F.substring("chunk", start + 1, F.col("end") - start).alias("text"))
    parts = cuts.select("row", "doc_id", F.count("cut").over(text).alias("piece"), own.alias("own")).groupBy("row", "doc_id", "piece").agg(F.array_sort(F.collect_list("own")).alias("own"))
    return parts.select("row", "doc_id", "piece", F.array_join("own.text", "").alias("text"))


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``tokens``, the ranks that each text is encoded to, without special tokens."""
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("given", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            for part in slices(batch):
                found = [encoding.encode_to_numpy(t, disallowed_special=()) for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.concatenate(found).astype(np.int32))
                names = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), tokens], [*names, "tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    whole = texts.where(F.length("text") <= CHUNK).mapInArrow(run, f"{doc_id}, tokens array<int>")
    parts = _pieces(texts.where(F.length("text") > CHUNK)).mapInArrow(run, f"row long, {doc_id}, piece long, tokens array<int>")
    joined = parts.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "tokens"))).alias("parts"))
    return whole.unionByName(joined.select("doc_id", F.flatten("parts.tokens").alias("tokens")))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows with the bytes that their tokens stand for, as ``decoded``, in place of ``tokens``."""
    spark = encoded.sparkSession
    others = [c for c in encoded.columns if c != "tokens"]
    sent = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = {rank: token for token, rank in sent.value.items()}
        vocabulary = pa.array([spelled.get(i) for i in range(max(spelled, default=-1) + 1)], pa.binary())
        for batch in batches:
            sizes = np.cumsum(batch.column("tokens").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            edges = [0, *(np.flatnonzero(np.diff(sizes // _SLICE)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                tokens = part.column("tokens")
                spelt = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(tokens.value_lengths())), pa.int32()), vocabulary.take(tokens.flatten()))
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pc.binary_join(spelt, b"")], [*others, "decoded"])

    return encoded.select(*others, "tokens").mapInArrow(run, T.StructType([encoded.schema[c] for c in others]).add("decoded", "binary"))
