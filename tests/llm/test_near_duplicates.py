"""Groups of near copies against a comparison of all pairs."""

import random

import brute
import pyarrow as pa
from test_rules_and_passages import by_id

from rivulet.llm import near_duplicates
from rivulet.llm.components import connected_components
from rivulet.llm.words import split_words


def test_word_fingerprints_depend_on_the_word_only():
    texts = ["Ab c\x0bAB", None, "", " c  ab\n", "a b é" * 50]
    got = split_words(pa.array(texts))
    expected = [w for t in texts for w in brute.words(brute.lower(t or ""))]
    assert got.counts.tolist() == [len(brute.words(t)) for t in texts]
    same = {}
    assert all(same.setdefault(w, h) == h for w, h in zip(expected, got.hashes.tolist()))
    assert len(set(same.values())) == len(same)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 80)] + [(3, 3), (1, 2), (2, 1)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(50, 80)} | {2: 1}


def test_groups_match_all_pairs(spark, table, odd_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(odd_texts) + ["A b C d", "tie tie"]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([12, 60, 120]))]
        for _ in range(rng.choice([2, 5, 60])):
            copy = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in base]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    documents = spark.read.parquet(table(texts) + "/documents.parquet")
    got = by_id(near_duplicates.near_duplicates(documents, size=4), "n_shingles", "component_id", "kept")
    assert got == brute.near_duplicates(dict(enumerate(texts)), 4)


def test_copies_made_of_passages_that_are_also_published_alone(spark, table):
    rng = random.Random(3)
    passage = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(40))
    passages = [passage() for _ in range(20)]
    others = [" ".join(rng.sample(passages, 3) + [passage(), passage()]) for _ in range(60)]
    both = [" ".join(passages), " ".join(passages) + " and more"]
    texts = passages + others + both
    documents = spark.read.parquet(table(texts) + "/documents.parquet")
    got = by_id(near_duplicates.near_duplicates(documents, size=4), "n_shingles", "component_id", "kept")
    assert got == brute.near_duplicates(dict(enumerate(texts)), 4)
    assert got[81][1:] == (80, False)


def test_documents_without_id(spark):
    rows = [(None, "a b c d e"), (None, "f g h i j"), (4, "a b c d e"), (None, ""), (None, None), (5, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True)] * 3 + [(0, 4, False), (4, 4, True), (5, 5, True)]


def test_no_documents(spark, table):
    documents = spark.read.parquet(table([]) + "/documents.parquet")
    assert near_duplicates.near_duplicates(documents).count() == 0
