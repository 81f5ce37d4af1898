"""Quality and toxicity scores on texts built for the test, and on held-out labels."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest


from rivulet.llm import quality_model, queries, toxicity


def labelled(table, odd_texts, bad, good, label):
    """Documents of which every other one is spoiled, all labelled but the odd ones."""
    rng = random.Random(4)
    draw = lambda n: [rng.choice(["la", "mire", "sol", "tona", "venti", "gro"]) + rng.choice("aeiou") for _ in range(n)]
    texts = odd_texts + [(bad if i % 2 else good)(draw(rng.randrange(20, 90)), rng) for i in range(400)]
    n = len(odd_texts)
    values = [(i, *((int((i - n) % 2 == 0), None) if label == "quality" else (None, int((i - n) % 2)))) for i in range(n, len(texts))]
    return table(texts, labels=(values, "doc_id long, quality int, toxic int")), n


def test_quality_on_held_out_texts(spark, table, odd_texts):
    shout = lambda ws, rng: " ".join(w.upper() + "!!" for w in ws)
    root, n = labelled(table, odd_texts, shout, lambda ws, rng: " ".join(ws), "quality")
    rows = queries.quality_scores(spark, root).collect()
    assert len(rows) == n + 400 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.doc_id - n + 1) % 2 for r in rows if r.doc_id >= n and r.held_out)


def test_a_text_scores_the_same_beside_any_other(spark):
    weights = np.random.default_rng(1).normal(size=(1 << quality_model.BITS) + 1).astype(np.float32)
    texts = ["alpha beta", "beta", "", "gamma delta", None, "delta delta alpha", "alpha beta"]
    score = lambda rows: {r.doc_id: r.score for r in quality_model.score(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), weights).collect()}
    rows = list(enumerate(texts))
    alone = {i: score([(i, t)])[i] for i, t in rows[:4]}
    assert {i: s for i, s in score(rows).items() if i < 4} == alone
    assert {i: s for i, s in score(rows[::-1]).items() if i < 4} == alone


def test_toxicity_on_held_out_and_disguised_texts(spark, table, odd_texts):
    # The insult is invented for this test.
    toxic = lambda ws, rng: " ".join(ws + [rng.choice(["Grumpel", "grumpels", "GRUMPEL!"])] + ws[:5])
    root, n = labelled(table, odd_texts + ["la mirea gr0mpel", "sola g r u m p e l sola", "sola gruuuump3l sola"], toxic, lambda ws, rng: " ".join(ws), "toxic")
    rows = {r.doc_id: r for r in queries.toxicity_scores(spark, root).collect()}
    assert all(r.predicted == (i - n) % 2 for i, r in rows.items() if i >= n and r.held_out)
    assert [rows[n - 2].predicted, rows[n - 1].predicted] == [1, 1]
    assert all(0 <= r.score < 0.5 for i, r in rows.items() if i < n - 3)


@pytest.mark.parametrize("word, read", [("1d10t", "idiot"), ("tr@sh", "trash"), ("m o r o n", "moron"), ("loooser", "loser"), ("$cum", "scum"), ("!diot", "idiot")])
def test_disguised_words_are_read(word, read):
    pairs = toxicity.letter_pairs(pa.array(["idiot trash moron loser scum the other words of a text "] * 50))
    restore = toxicity.Restorer(pairs)
    assert toxicity._DISGUISED.search(f"the {word} is")[0] == word
    assert restore(word) == read


def test_short_and_signed_insults(spark, table, odd_texts):
    # The insult is invented for this test; it has three letters.
    toxic = lambda ws, rng: " ".join(ws + [rng.choice(["sab", "Sab", "SAB!"])] + ws[:5])
    root, n = labelled(table, odd_texts + ["mirea $ab", "sola s@b, tonau"], toxic, lambda ws, rng: " ".join(ws), "toxic")
    rows = {r.doc_id: r.predicted for r in queries.toxicity_scores(spark, root).collect()}
    assert (rows[n - 2], rows[n - 1]) == (1, 1) and not any(rows[i] for i in range(n - 2))


def test_long_runs_are_read_in_linear_time():
    start = time.perf_counter()
    for text in ("01" * 500_000, "a" * 1_000_000, "a b" * 300_000, "$!" * 500_000 + "x", "a." * 500_000):
        sum(1 for _ in toxicity._DISGUISED.finditer(text))
    assert time.perf_counter() - start < 10


def test_models_without_labels(spark, table):
    root = table(["some text", None], labels=([], "doc_id long, quality int, toxic int"))
    for job in (queries.quality_scores, queries.toxicity_scores):
        assert job(spark, root).count() == 2


def test_accuracy_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for job, label, least in ((queries.quality_scores, "quality", 0.98), (queries.toxicity_scores, "toxic", 0.97)):
        known = job(spark, root).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
        right, n = known.selectExpr(f"sum(int(predicted = {label}))", "count(*)").first()
        assert right >= least * n
