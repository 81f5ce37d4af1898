"""Ranked lexical search of a whole corpus for a set of queries.

A document's score for a query is a sum of impacts, one per query term that it
holds. The search skips what cannot reach a query's best documents. Bounds on
single terms are loose, because the best documents of two rare terms are seldom
the same. So the index also holds, for pairs of terms of one query, the greatest
joint impact in the documents that hold both. A query's terms are bounded pair
by pair, which leaves more terms that can't make a document a hit alone, and
only documents with one of the other terms are looked at.

The corpus is read once. What it says about the query terms is written to the
shared work folder in blocks of about two megabytes of text; each task then
searches its blocks for all queries and passes on the best of each.

Defined cases: null texts have no terms and are never found. Texts under one
query id are one query. Repeated rows are found separately; documents without
an id come last among equals. Without documents or queries nothing is found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.words import slices, split_words
from rivulet.session import ship_package, work_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Queries searched for in one pass, which bounds what each task holds of them.
QUERIES = 2000

_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[:128] = [not TERM.match(chr(c)) for c in range(128)]
#: Stands for a missing id, so that it comes last.
_NO_ID = 2**63 - 1
#: Sums held at once while pairs are bounded.
_CELLS = 1 << 21


@dataclass
class QueryTerms:
    """Distinct terms of a group of queries by number, in the order of their fingerprints."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int64))
    paired: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, texts: dict) -> QueryTerms:
        words = split_words(pa.array([" ".join(t) for t in texts.values()], pa.string()), between=_BETWEEN)
        hashes, number = np.unique(words.hashes, return_inverse=True)
        return cls(list(texts), hashes, [np.unique(number[a:b]) for a, b in zip(words.first[:-1], words.first[1:])])

    def weigh(self, n_documents: int, frequency: np.ndarray) -> None:
        """Set the terms' weights and pair every query's terms off by falling weight."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequency], dtype=np.int64)
        numbers: dict[tuple[int, int], int] = {}
        for terms in self.terms:
            order = terms[np.argsort(-self.weights[terms], kind="stable")]
            order = order[self.weights[order] > 0].tolist()
            couples = list(zip(order[::2], [*order[1::2], order[-1]] if len(order) % 2 else order[1::2]))
            self.paired.append(np.array([numbers.setdefault(c, len(numbers)) for c in couples], dtype=np.int64))
        self.pairs = np.array(list(numbers), dtype=np.int64).reshape(-1, 2)


class Columns:
    """Numpy arrays of fixed types, kept as the binary columns of one row."""

    def __init__(self, **kinds: type) -> None:
        self.kinds = kinds
        self.schema = ", ".join(f"{name} binary" for name in kinds)

    def write(self, *arrays: np.ndarray) -> pa.RecordBatch:
        cells = (pa.array([np.asarray(x, dtype=k).tobytes()], pa.binary()) for x, k in zip(arrays, self.kinds.values()))
        return pa.RecordBatch.from_arrays(list(cells), list(self.kinds))

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield [np.frombuffer(batch.column(name)[i].as_buffer(), dtype=kind) for name, kind in self.kinds.items()]


#: Postings of a block's documents, term after term: ``sizes`` says how many ``rows`` and ``counts`` each of the ``terms`` has.
COUNTS = Columns(documents=np.int64, lengths=np.int64, terms=np.int32, sizes=np.int32, rows=np.int32, counts=np.int64)
#: The same with saturated counts (impacts before the term's weight), and the greatest joint impact of each pair of terms.
INDEX = Columns(documents=np.int64, terms=np.int32, sizes=np.int32, rows=np.int32, factors=np.int32, bounds=np.int64)


def _count_terms(query: QueryTerms):
    """Documents to blocks: which query terms they hold, how often, and how long they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), between=_BETWEEN)
                full = np.flatnonzero(words.counts)
                number = np.minimum(np.searchsorted(query.hashes, words.hashes), len(query.hashes) - 1)
                known = np.flatnonzero(query.hashes[number] == words.hashes)
                place = np.searchsorted(full, words.owner()[known])
                keys, counts = np.unique(number[known] * len(full) + place, return_counts=True)
                of_term, rows = np.divmod(keys, max(len(full), 1))
                terms, sizes = np.unique(of_term, return_counts=True)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)[full]
                yield COUNTS.write(ids, words.counts[full], terms, sizes, rows, counts)

    return run


def _frequencies(n_terms: int):
    """Sums over the blocks of a task: documents (-2), terms (-1), and the documents that hold each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, dtype=np.int64)
        for documents, lengths, terms, sizes, _, _ in COUNTS.read(batches):
            total[:2] += len(documents), lengths.sum()
            total[terms + 2] += sizes
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at - 2), pa.array(total[at])], ["term", "n"])

    return run


def _spread(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Postings of the chosen terms, and for each the place in ``chosen`` that it belongs to."""
    sizes = first[chosen + 1] - first[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) + np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes), owner


def _add_bounds(query: QueryTerms, n_documents: int, n_terms: int):
    """Blocks to index blocks. A pair's bound is its greatest joint impact in a document; a missing term adds nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, lengths, terms, sizes, rows, counts in COUNTS.read(batches):
            length = 50 + (50 * lengths * n_documents) // n_terms
            factors = (1_000_000_000 * counts) // (1000 * counts + 20 * length[rows])
            first = _offsets(terms, sizes, len(query.hashes))
            impacts = factors * np.repeat(query.weights[terms], sizes)
            bounds, step = [np.zeros(0)], max(1, _CELLS // max(len(documents), 1))
            for some in (query.pairs[i : i + step] for i in range(0, len(query.pairs), step)):
                joint = np.zeros(len(some) * len(documents))
                for chosen in some.T:
                    at, owner = _spread(first, chosen)
                    joint[owner * len(documents) + rows[at]] += np.where(some[owner, 0] == some[owner, 1], 0.5, 1) * impacts[at]
                bounds.append(joint.reshape(len(some), -1).max(axis=1, initial=0))
            yield INDEX.write(documents, terms, sizes, rows, factors, np.concatenate(bounds))

    return run


def _offsets(terms: np.ndarray, sizes: np.ndarray, n_terms: int) -> np.ndarray:
    first = np.zeros(n_terms + 1, dtype=np.int64)
    first[terms + 1] = sizes
    return np.cumsum(first)


class _Best:
    """The best documents of one query so far. ``least`` is what a score must reach to join them."""

    def __init__(self, most: int) -> None:
        self.most, self.least = most, 1
        self.scores = self.documents = np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.append(self.scores, scores), np.append(self.documents, documents)
        order = np.lexsort((documents, -scores))[: self.most]
        self.scores, self.documents = scores[order], documents[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def _search(query: QueryTerms, most: int):
    """Index blocks to the best documents of every query among them."""

    def scan(best: _Best, pairs: np.ndarray, documents: np.ndarray, first: np.ndarray, rows: np.ndarray, impacts: np.ndarray, bounds: np.ndarray) -> None:
        order = np.argsort(bounds[pairs], kind="stable")
        below = np.cumsum(bounds[pairs][order])
        if not len(order) or below[-1] < best.least:
            return
        idle = int(np.searchsorted(below, best.least))  # so many pairs can't make a hit, not even all together
        rest = int(below[idle - 1]) if idle else 0
        scores = np.zeros(len(documents), dtype=np.int64)
        for a, b in query.pairs[pairs[order[idle:]]].tolist():
            for term in (a, b) if a != b else (a,):
                at = slice(first[term], first[term + 1])
                scores[rows[at]] += impacts[at]
        found = np.flatnonzero(scores + rest >= best.least)
        for pair in pairs[order[:idle]][::-1].tolist():
            if not len(found):
                return
            a, b = query.pairs[pair].tolist()
            for term in (a, b) if a != b else (a,):
                own = rows[first[term] : first[term + 1]]
                if len(own):
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    scores[found] += np.where(own[at] == found, impacts[first[term] + at], 0)
            rest -= int(bounds[pair])
            found = found[scores[found] + rest >= best.least]
        if len(found):
            best.add(scores[found], documents[found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(most) for _ in query.ids]
        for documents, terms, sizes, rows, factors, bounds in INDEX.read(batches):
            first = _offsets(terms, sizes, len(query.hashes))
            impacts = factors * np.repeat(query.weights[terms], sizes)
            for b, pairs in zip(best, query.paired):
                scan(b, pairs, documents, first, rows, impacts, bounds)
        for i, b in enumerate(best):
            if len(b.scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b.scores), i)), pa.array(b.documents), pa.array(b.scores)], ["query", "doc_id", "score"])

    return run


def search(documents: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of every query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``. They are searched for in groups of
    about 2,000, with one pass over the documents for each group.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = queries.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    groups = math.ceil(texts.count() / QUERIES) or 1
    found = [_search_group(documents, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == i), most) for i in range(groups)]
    return reduce(DataFrame.unionAll, found)


def _search_group(documents: DataFrame, texts: DataFrame, most: int) -> DataFrame:
    spark = documents.sparkSession
    query = QueryTerms.of({r.item_id: r.texts for r in texts.collect()})
    item = texts.schema["item_id"].dataType.simpleString()
    if not len(query.hashes):
        return spark.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = work_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored("term-counts", documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_count_terms(query), COUNTS.schema))
    sums = counts.mapInArrow(_frequencies(len(query.hashes)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {r.term: r.n for r in sums.collect()}
    query.weigh(n.get(-2, 0), np.array([n.get(i, 0) for i in range(len(query.hashes))]))
    index = stored("search-index", counts.mapInArrow(_add_bounds(query, n.get(-2, 0), n.get(-1, 1)), INDEX.schema))
    ids = spark.createDataFrame(list(enumerate(query.ids)), f"query long, item_id {item}")
    found = index.mapInArrow(_search(query, most), "query long, doc_id long, score long").withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
