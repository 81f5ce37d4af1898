"""A quality classifier: logistic regression over hashed word n-grams.

The features are single words and pairs of words, each as written and as its
shape (runs of small letters, capitals, digits and punctuation), so that
unseen words still carry their form. The weights are learned by
follow-the-regularised-leader updates on a bounded sample of labelled texts;
a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import Words, slices, span_hashes, split_words, windows
from rivulet.session import ship_package

BITS = 18
#: Labelled texts to learn from at most. They are the first by a hash of their id.
SAMPLE = 12_000

_SHAPE = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_SHAPE[97:123] = _SHAPE[128:] = _SHAPE[97]
_SHAPE[65:91], _SHAPE[48:58] = _SHAPE[65], _SHAPE[48]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents for which ``allowed`` holds."""
    known = labels.where(allowed & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def _shapes(words: Words) -> np.ndarray:
    shape = _SHAPE[words.data]
    new = np.append(True, shape[1:] != shape[:-1])[: len(shape)]
    new[words.starts] = True
    at = np.flatnonzero(new)
    return span_hashes(shape[at], np.searchsorted(at, words.starts), np.searchsorted(at, words.ends))


def features(words: Words) -> list[np.ndarray]:
    """Feature number of every word, its shape, and the pairs that begin there; a repeated word has a shape of its own.

    A text's last word pairs with nothing, so that a text has the same features beside any other.
    """
    shapes = _shapes(words)
    full = words.counts > 0
    again = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(shapes)]
    again[words.first[:-1][full]] = False
    shapes = np.where(again, ~shapes, shapes)
    pairs = [np.append(windows(x, 2), x[-1:]) for x in (words.hashes, shapes)]
    last = words.first[1:][full] - 1
    for x, pair in zip((words.hashes, shapes), pairs):
        pair[last] = x[last]
    salted = (x ^ np.uint64(k) for k, x in enumerate([words.hashes, shapes, *pairs]))
    return [((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64) for x in salted]


class FollowTheLeader:
    """Logistic regression by FTRL-proximal updates with a rate per feature."""

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        self.z[at] += gradient - (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += gradient**2


#: Shares of a text are small, so they are scaled for the updates to see them.
_SCALE = 4.0


def train(sample: DataFrame, passes: int = 4) -> np.ndarray:
    """Weights of all features, the bias last, learned in one task from a bounded sample."""
    ship_package(sample.sparkSession)

    def fit(table: pa.Table) -> pa.Table:
        rows = []
        for batch in table.sort_by("doc_id").to_batches():
            for part in slices(batch):
                words = split_words(part.column("text"), lower=False)
                found = features(words) if len(words.hashes) else []
                for label, a, b in zip(part.column("label").to_pylist(), words.first[:-1], words.first[1:]):
                    at, counts = np.unique(np.concatenate([f[a:b] for f in found]) if b > a else np.zeros(0, int), return_counts=True)
                    rows.append((np.append(at, 1 << BITS).astype(np.int32), np.append(_SCALE * counts / max(b - a, 1), 1.0).astype(np.float32), label))
        model, order = FollowTheLeader((1 << BITS) + 1), np.random.default_rng(1)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                model.update(*rows[i])
        return pa.table({"weights": pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())})

    fitted = sample.groupBy().applyInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted.weights, dtype=np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1; a text without words gets the bias alone."""
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=False)
                total = np.full(len(part), float(w[-1]))
                if len(words.hashes):
                    full = words.counts > 0
                    sums = np.add.reduceat(sum(w[f].astype(np.float64) for f in features(words)), words.first[:-1][full])
                    total[full] += _SCALE * sums / words.counts[full]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
