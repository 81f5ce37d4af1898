"""Base scores against plain counts, and the laws that a language model must meet."""

import math
import random
import zlib
from collections import Counter

import brute
import numpy as np
import pytest

from rivulet.llm import language_model, queries
from rivulet.llm.words import split_words


def test_scores(spark, table, odd_texts):
    rng = random.Random(6)
    follow = {w: [rng.choice("abcdefghij") for _ in range(2)] for w in "abcdefghij"}

    def sentence():
        w = [rng.choice("abcdefghij")]
        while len(w) < 30:
            w.append(rng.choice(follow[w[-1]]))
        return " ".join(w)

    texts = odd_texts + [sentence() for _ in range(200)]
    rows = {r.doc_id: r for r in queries.language_model_scores(spark, table(texts)).collect()}
    cut = {i: [*brute.words(brute.lower(t or "")), None] for i, t in enumerate(texts)}
    held = {i for i in cut if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in cut.items() if i not in held for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in cut.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert math.isfinite(r.score)
    long = [rows[i] for i in held if i >= len(odd_texts)]
    assert sum(r.score for r in long) > 0.6 * sum(r.base_score for r in long)


def test_probabilities_of_all_words_sum_to_one(spark, table):
    import pyarrow as pa

    root = table(["a b a c a b", "b b c d e f g", "a a a c"] * 3 + ["h i"])
    model = language_model.fit(spark.read.parquet(f"{root}/documents.parquet"))
    words = np.append(split_words(pa.array(["a b c d e f g h i never"])).hashes, language_model.END)
    read = language_model.Reader(model)
    for context in (*words[:4], words[9], language_model.BEGIN):
        assert read(words, np.full(len(words), context))[1].sum() == pytest.approx(1)


def test_words_that_share_half_a_fingerprint_are_counted_apart():
    a, b = 7 << 32, 9 << 32
    pairs = [(a + 1, b), (a, b + 1), (a + 1, b + 5), (a, b), (a + 1, b), (a, a), (a, b + 1)]
    u, v = np.array(pairs, dtype=np.uint64).T
    got = language_model.combine(u, v, np.ones(len(u), dtype=np.uint32))
    assert list(zip(*(x.tolist() for x in got))) == [(*pair, n) for pair, n in sorted(Counter(pairs).items())]


def test_no_documents(spark, table):
    assert queries.language_model_scores(spark, table([])).count() == 0
