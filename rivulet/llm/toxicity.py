"""Find toxic texts, also where the words are disguised.

Disguised words (digits and signs for letters, letters spaced out or repeated)
are restored first: the possible readings of a word form a lattice, and the
Viterbi path under a character language model is the reading. Texts are then
scored with beginnings of words that mark toxic texts. These are learned from
labels: a beginning counts if so many toxic texts and so few others hold it
that chance does not explain it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.words import prefix_hashes, slices, split_words, text_bytes, windows
from rivulet.session import ship_package

#: Labelled texts to learn from at most.
SAMPLE = 20_000
#: Lengths of word beginnings, in bytes. Shorter words count as a whole.
SIZES = (4, 5, 6, 7, 8, 9, 10)

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il"}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
#: Candidates for a disguise: letters spaced out, or a word with a digit or sign next to a letter or with a letter
#: three times in a row. Each word is looked through once, however long it is.
_DISGUISED = re.compile(
    r"(?<![^\W\d_])[^\W\d_](?:[ .*_-][^\W\d_](?![^\W\d_])){2,}"
    r"|(?<![\w@$!|])(?=[\w@$!|]*?(?:[A-Za-z][01345789@$!|]|[013457@$!|][A-Za-z]|([A-Za-z])\1\1))[\w@$!|]++"
)


class Restorer:
    """Reads disguised words by the most likely path through their character lattice."""

    def __init__(self, pairs: np.ndarray) -> None:
        """``pairs``: how often one letter follows another; 0 is the edge of a word, 1 to 26 are a to z."""
        self.cost = -np.log((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 13.5))
        self.known: dict[str, str] = {}

    def __call__(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = self._read(word)
        return self.known[word]

    def _read(self, word: str) -> str:
        letters = re.sub(r"[ .*_-]", "", word.lower())
        paths: dict[str, tuple[float, str]] = {"": (0.0, "")}
        for m in re.finditer(r"(.)\1*", letters, re.DOTALL):
            options = STANDS_FOR.get(m[1], m[1])
            counts = (1, 2) if len(m[0]) > 2 else (len(m[0]),)
            after: dict[str, tuple[float, str]] = {}
            for c in options:
                for n in counts:
                    cost, text = min((p + self._step(last, c) + (n - 1) * self._step(c, c), t + c * n) for last, (p, t) in paths.items())
                    if c not in after or cost < after[c][0]:
                        after[c] = (cost, text)
            paths = after
        return min((p + self._step(last, ""), t) for last, (p, t) in paths.items())[1]

    def _step(self, a: str, b: str) -> float:
        i, j = (ord(x) - 96 if "a" <= x <= "z" else 0 for x in (a, b))
        return float(self.cost[i, j])


@dataclass
class Lexicon:
    """Marks of toxic texts with the share of toxic texts among their holders."""

    marks: np.ndarray
    shares: np.ndarray
    rest: float
    pairs: np.ndarray = field(repr=False)


def letter_pairs(texts: pa.Array) -> np.ndarray:
    """How often each letter follows each other letter or the edge of a word."""
    data, _ = text_bytes(texts)
    code = np.zeros(256, dtype=np.int64)
    code[65:91] = code[97:123] = np.arange(1, 27)
    at = code[data]
    return np.bincount(at[:-1] * 27 + at[1:], minlength=729).reshape(27, 27)


def count_letters(documents: DataFrame) -> np.ndarray:
    """``letter_pairs`` of all documents, from 1 on; Spark adds up 729 numbers for each partition."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(729, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total += letter_pairs(part.column("text")).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(729), pa.int32()), pa.array(total)], ["pair", "n"])

    counts = documents.select("text").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = np.ones(729)
    for row in counts.collect():
        pairs[row.pair] += row.n
    return pairs.reshape(27, 27)


def text_marks(texts: pa.Array, restore: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """All word beginnings of the texts, restored words included, and the row of each."""
    rows, restored = [], []
    for row, text in enumerate(texts):
        for m in _DISGUISED.finditer(text.as_py() or ""):
            rows.append(row)
            restored.append(restore(m[0]))
    marks, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for source, names in ((texts, None), (pa.array(restored, pa.string()), np.array(rows, dtype=np.int64))):
        words = split_words(source, between=~_LETTER)
        owner = words.owner() if names is None else names[words.owner()]
        short = np.flatnonzero(words.ends - words.starts < SIZES[0])
        marks.append(words.hashes[short])
        owners.append(owner[short])
        for at, hashes in prefix_hashes(words, SIZES):
            marks.append(hashes)
            owners.append(owner[at])
    return np.concatenate(marks), np.concatenate(owners)


def learn(table: pa.Table, pairs: np.ndarray) -> Lexicon:
    """Learn the marks from a table of ``text`` and ``label``. Of near copies about one counts."""
    restore, held, families = Restorer(pairs), {0: [], 1: []}, set()
    for batch in table.to_batches():
        for part in slices(batch):
            words = split_words(part.column("text"))
            grams, first = windows(words.hashes, 3), words.first
            marks, owner = text_marks(part.column("text"), restore)
            order = np.argsort(owner, kind="stable")
            cut = np.searchsorted(owner[order], np.arange(len(part) + 1))
            for i, label in enumerate(part.column("label").to_pylist()):
                family = (label, int(grams[first[i] : first[i + 1] - 2].min())) if first[i + 1] - first[i] > 2 else (label, -i - len(families))
                if family not in families:
                    families.add(family)
                    held[label].append(np.unique(marks[order[cut[i] : cut[i + 1]]]))
    return _marks_of(held[1], held[0], pairs)


def _marks_of(toxic: list[np.ndarray], others: list[np.ndarray], pairs: np.ndarray) -> Lexicon:
    share = (len(toxic) + 1) / (len(toxic) + len(others) + 2)
    if not toxic:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), share / 2, pairs)
    marks, inverse = np.unique(np.concatenate(toxic), return_inverse=True)
    rows = np.repeat(np.arange(len(toxic)), [len(x) for x in toxic])
    n_toxic, n_other = np.bincount(inverse, minlength=len(marks)), np.zeros(len(marks), dtype=np.int64)
    for x in others:
        at = np.minimum(np.searchsorted(marks, x), len(marks) - 1)
        n_other[at[marks[at] == x]] += 1
    # With h holders, chance makes all of them toxic for share ** h of the marks with so many holders.
    holders = np.bincount(n_toxic + n_other)
    chance = holders[n_toxic + n_other] * np.exp(n_toxic * math.log(share))
    good = (chance < 0.05) & (n_toxic >= 9 * n_other) & (n_toxic >= 3)
    chosen = np.flatnonzero(good)
    missed = len(toxic) - len(np.unique(rows[good[inverse]]))
    rest = (missed + 0.5) / (missed + len(others) + 1)
    return Lexicon(marks[chosen], n_toxic[chosen] / (n_toxic[chosen] + n_other[chosen] + 0.5), min(0.45, float(rest)), pairs)


def train(sample: DataFrame, documents: DataFrame | None = None) -> Lexicon:
    """Learn a lexicon in one task from a bounded sample of ``text`` and ``label``.

    The character model that restores words is counted over all ``documents`` (by default the sample).
    """
    ship_package(sample.sparkSession)
    pairs = count_letters(sample if documents is None else documents)

    def fit(table: pa.Table) -> pa.Table:
        found = learn(table.sort_by("doc_id"), pairs)
        return pa.table({k: pa.array([np.asarray(getattr(found, k)).tobytes()], pa.binary()) for k in ("marks", "shares", "rest", "pairs")})

    row = sample.groupBy().applyInArrow(fit, "marks binary, shares binary, rest binary, pairs binary").first()
    if row is None:
        return _marks_of([], [], pairs)
    return Lexicon(np.frombuffer(row.marks, np.uint64), np.frombuffer(row.shares), float(np.frombuffer(row.rest)[0]), np.frombuffer(row.pairs).reshape(27, 27))


def score(documents: DataFrame, lexicon: Lexicon, keep: tuple[str, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` of all documents and the share of toxic texts among holders of the text's clearest mark."""
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        restore, maybe = Restorer(known.pairs), np.zeros(1 << 16, dtype=bool)
        maybe[(known.marks >> np.uint64(48)).astype(np.int64)] = True
        for batch in batches:
            for part in slices(batch):
                marks, owner = text_marks(part.column("text"), restore)
                hit = np.flatnonzero(maybe[(marks >> np.uint64(48)).astype(np.int64)])
                hit = hit[np.isin(marks[hit], known.marks)]
                scores = np.full(len(part), known.rest)
                np.maximum.at(scores, owner[hit], known.shares[np.searchsorted(known.marks, marks[hit])])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(scores)], [*keep, name])

    schema = T.StructType([*[documents.schema[c] for c in keep], T.StructField(name, T.DoubleType())])
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
