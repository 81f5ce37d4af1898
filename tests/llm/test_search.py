"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from brute import lower

from rivulet.llm import queries, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))


def score_all(documents, items, most=50):
    held = [(doc, Counter(terms(t))) for doc, t in documents]
    held = [(doc, c, c.total()) for doc, c in held if c]
    n, total, df = len(held), sum(x[2] for x in held), Counter(t for _, c, _ in held for t in c)
    asked, out = defaultdict(set), []
    for item, text in items:
        asked[item] |= set(terms(text))
    for item, query in asked.items():
        found = []
        for doc, c, size in held:
            m = 50 + (50 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if c[t])
            found.append((-score, doc is None, doc))
        ranked = sorted((x for x in found if x[0] < 0), key=lambda x: (x[0], x[1], x[2] or 0))[:most]
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(ranked, 1)]
    return sorted(out, key=str)


def rows(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def corpus(odd_texts, n=600):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["Él", "ÜBER", "7"]
    word = lambda: vocabulary[min(int(rng.paretovariate(0.6)) - 1, len(vocabulary) - 1)]
    texts = odd_texts + [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(n)]
    documents = list(enumerate(texts)) + [(None, "w5 w9, w11"), (None, "w5 w9, w11"), (20, texts[20]), (7000, texts[30])]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(30)]
    items += [(90, None), (91, "?!"), (92, "W5-w9"), (92, "w5"), (92, "w5"), (None, "w1 tie")]
    return documents, items


def test_matches_plain_scoring(spark, odd_texts, monkeypatch):
    documents, items = corpus(odd_texts)
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as score").coalesce(2)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert rows(search.search(frame, asked)) == score_all(documents, items)
    assert rows(search.search(frame, asked, 3)) == score_all(documents, items, 3)
    monkeypatch.setattr(search, "QUERIES", 7)
    assert rows(search.search(frame, asked)) == score_all(documents, items)


def test_skipping_in_small_blocks_loses_nothing(odd_texts):
    documents, items = corpus(odd_texts)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).add(text or "")
    query = search.QueryTerms.of({i: sorted(t) for i, t in texts.items()})
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    batches = [pa.RecordBatch.from_pylist([{"doc_id": d, "text": t} for d, t in documents[i : i + 7]], schema) for i in range(0, len(documents), 7)]
    counts = list(search._count_terms(query)(iter(batches)))
    n = {t: v for b in search._frequencies(len(query.hashes))(iter(counts)) for t, v in zip(*b.to_pydict().values())}
    query.weigh(n[-2], [n.get(i, 0) for i in range(len(query.hashes))])
    index = list(search._add_bounds(query, n[-2], n[-1])(iter(counts)))
    assert len(index) > 80
    found = [(query.ids[r["query"]], r["doc_id"] if r["doc_id"] != search._NO_ID else None, r["score"]) for b in search._search(query, 5)(iter(index)) for r in b.to_pylist()]
    assert sorted(found, key=str) == sorted(((i, d, s) for i, _, d, s in score_all(documents, items, 5)), key=str)


def test_nothing_to_search(spark, table):
    kind = "item_id long, text string"
    assert rows(queries.best_documents(spark, table([], benchmark=([(1, "a")], kind)))) == []


def test_nothing_to_search_for(spark, table):
    assert rows(queries.best_documents(spark, table(["a b"], benchmark=([], "item_id long, text string")))) == []


def test_pair_bounds_skip_more_than_single_terms(odd_texts):
    """Two terms that never meet are bounded by the stronger one, not by their sum."""
    query = search.QueryTerms.of({1: ["alpha beta"]})
    query.weigh(10, [1, 1])
    counts = search.COUNTS.write([1, 2], [1, 1], [0, 1], [1, 1], [0, 1], [1, 1])
    documents, _, _, _, factors, bounds = next(search.INDEX.read(search._add_bounds(query, 10, 10)(iter([counts]))))
    single = factors * query.weights
    assert len(documents) == 2 and bounds.tolist() == [max(single)] and bounds[0] < sum(single)
