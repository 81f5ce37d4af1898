"""Repeated passages against a set of all windows seen so far."""

import random

import brute
import numpy as np
import pytest
from test_rules_and_passages import by_id

from rivulet.llm import repeats


@pytest.mark.parametrize("letters", [2, 3, 9, 500])
def test_every_window_holds_a_phrase_that_does_not_depend_on_its_surroundings(letters):
    rng = np.random.default_rng(letters)
    names = rng.integers(1, 2**63, letters, dtype=np.uint64)
    for _ in range(400):
        passage = np.repeat(rng.integers(0, letters, 50), rng.choice([1, 1, 1, 7, 30], 50))[:50]
        posted = []
        for _ in range(2):
            before, after = (rng.integers(0, letters, rng.integers(0, 60)) for _ in range(2))
            if rng.random() < 0.3:
                before = np.repeat(passage[:1], rng.integers(0, 40))
            text = names[np.concatenate([before, passage, after])]
            at = repeats.chosen_phrases(text, np.array([0, len(text)]))
            phrases = repeats.windows(text, repeats.PHRASE)
            posted.append({int(phrases[p]) for p in at if len(before) <= p <= len(before) + 50 - repeats.PHRASE})
        assert posted[0] & posted[1]


def test_removed_words_match_all_windows(spark, table, odd_texts):
    rng = random.Random(2)
    draw = lambda n, k: [f"W{rng.randrange(k)}" for _ in range(n)]
    passages = [draw(n, 300) for n in (49, 50, 51, 90, 300)] + [["ha"] * 80, ["a", "b"] * 60]
    texts = list(odd_texts)
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else draw(rng.randrange(1, 80), 300) for _ in range(rng.randrange(1, 5))]
        texts.append(rng.choice([" ", "\n "]).join(w for p in parts for w in p))
    texts += texts[12:20] + ["y " * 3000]
    got = repeats.without_repeats(spark.read.parquet(table(texts) + "/documents.parquet"))
    assert by_id(got, "n_words", "n_removed", "kept_sha256") == brute.without_repeats(dict(enumerate(texts)))


def test_no_documents(spark, table):
    assert repeats.without_repeats(spark.read.parquet(table([]) + "/documents.parquet")).count() == 0
