"""Groups of near-duplicate documents by MinHash.

Documents with equal shingle sets form a class with one representative. Each
representative is posted under values of its signature, four coordinates at a
time, so that only documents with four equal coordinates meet in a posting list.
All members of a list join its first one in a family: no two that meet are
parted, and a long list costs as many pairs as it has members. Within a family,
links are confirmed on the full sets: documents that are already connected
need no further comparison, so a large group of copies costs few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.words import mix, slices, split_words, windows
from rivulet.session import ship_package, work_path

#: Coordinates of a signature, and how many have to be equal for two documents to meet.
COORDINATES, MATCHES = 32, 4
#: Posting lists of each document. A pair of similarity 0.8 shares none with a probability of about
#: 0.0001; a pair of 0.2, such as two texts with a common passage, shares one with 0.07.
LISTS = 48
#: Documents of a family compared in one task; larger families are compared block by block.
BLOCK = 512

_GROUPS = [np.random.default_rng(k).choice(COORDINATES, MATCHES, replace=False).tolist() for k in range(LISTS)]
_SEEDS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of every text; a shorter text is one shingle, one without words has none."""
    words = split_words(texts)
    grams, first, out = windows(words.hashes, size), words.first, []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            out.append(windows(words.hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and the MinHash ``signature``."""
    ship_package(documents.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = part.column("doc_id").to_pylist()
                sets = shingle_sets(part.column("text"), size)
                keys = [hashlib.md5(s.tobytes() if len(s) else f"empty {i}".encode()).digest() for i, s in zip(ids, sets)]
                sizes = np.array([len(s) for s in sets])
                signature = np.zeros((len(sets), COORDINATES), dtype=np.int64)
                if full := np.flatnonzero(sizes).tolist():
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    for k, seed in enumerate(_SEEDS):
                        signature[full, k] = np.minimum.reduceat(mix(joined ^ seed), starts).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(signature.ravel()), COORDINATES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    schema = "doc_id long, n_shingles long, set_key binary, signature array<long>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, schema)


def families(classes: DataFrame) -> DataFrame:
    """Candidate groups of representatives: ``id``, ``component``. Similar documents share one."""
    keys = F.array(*[F.xxhash64(F.lit(k), *[F.col("signature")[c] for c in group]) for k, group in enumerate(_GROUPS)])
    postings = classes.where("n_shingles > 0 and rep is not null").select("rep", F.explode(keys).alias("key"))
    lists = postings.groupBy("key").agg(F.min("rep").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = postings.join(lists, "key").where("rep <> head").select(F.col("rep").alias("a"), F.col("head").alias("b")).distinct()
    found = connected_components(met)
    return found.union(found.select("component", "component").distinct())


def _links(sets: list[np.ndarray], least: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarities of ``least`` percent or more connect them.

    A set is compared with all others unless it has joined the largest
    component: then any pair left uncompared lies within that component.
    """
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    seen, label, done, links = np.zeros(terms.max() + 1, dtype=bool), np.arange(len(sets)), np.zeros(len(sets), dtype=bool), []
    while True:
        largest = np.bincount(label).argmax()
        todo = np.flatnonzero(~done & (label != largest))
        if not len(todo):
            return links
        i = todo[0]
        own = terms[starts[i] : starts[i] + sizes[i]]
        seen[own] = True
        both = np.add.reduceat(seen[terms], starts, dtype=np.int64)
        seen[own] = False
        done[i] = True
        for j in np.flatnonzero(100 * both >= least * (sizes[i] + sizes - both)):
            if label[i] != label[j]:
                links.append((i, j))
                label[label == label[j]] = label[i]


def confirmed_links(documents: DataFrame, members: DataFrame, size: int, least: int) -> DataFrame:
    """Links ``a``, ``b`` within each family (``id``, ``component``), confirmed on the full shingle sets."""
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.join(blocks, "component").select("id", "component", "blocks", block.alias("block"))
    # The families grow with the corpus: joined by a shuffle at every size, never broadcast.
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed.hint("merge"), "id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), size)
                column = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("id", "component", "blocks", "block")], column], ["id", "component", "blocks", "block", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.asarray(s.values) for s in table.column("shingles")]
        links = np.array(_links(sets, least), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    sets = texts.mapInArrow(sets_of, "id long, component long, blocks long, block long, shingles array<long>")
    dealt = sets.withColumn("other", other).where("blocks = 1 or other <> block")
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return dealt.select("id", "component", low, high, "shingles").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, least: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` (true for that one).

    Two documents are linked if their sets of distinct ``size``-word shingles
    are at least ``least`` percent alike; groups are the connected components.
    Null, empty and blank texts are linked with nothing. ``doc_id`` is a unique
    integer; a document without one only joins those with the same set of
    shingles, and is kept if none of them has an id. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = work_path(spark, "sketches")
    sketches(documents, size).write.parquet(path)
    sketched = spark.read.parquet(path)
    classes = sketched.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    members = families(classes)
    groups = connected_components(confirmed_links(documents, members, size, least))
    by_key = classes.select("set_key", "rep").join(groups, F.col("rep") == F.col("id"), "left")
    component = F.coalesce("component", "rep")
    return (
        sketched.select("doc_id", "n_shingles", "set_key")
        .join(by_key.select("set_key", component.alias("component_id")), "set_key")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
