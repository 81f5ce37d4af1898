"""The filter audit against a plain run of every order over every document."""

import re
from collections import Counter
from itertools import permutations

from brute import words

from rivulet.llm import filter_audit, queries

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    out = []
    for doc, text, source in rows:
        t = text or ""
        w = words(t)
        tests = {
            "A": len(w) < 50,
            "B": 100 * len(set(w)) < 65 * len(w),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": any((other or "") == t and i is not None and doc is not None and i < doc for i, other, _ in rows),
        }
        out.append((doc, source or "", {f for f, failed in tests.items() if failed}))
    return out


def run_all_orders(rows, labels):
    failed, out = failures(rows), {}
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    for part in {p for _, p, _ in failed}:
        own, shapley = [(d, f) for d, p, f in failed if p == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                fails = sum(f in x[1] for x in own)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(x[1] == {f} for x in own),
                                                   sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone), f]
        out |= {k: [*v[:-1], shapley[v[-1]]] for k, v in out.items() if k[0] == part}
    return out


def write(spark, path, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as mask", "'x' as part", "0 as own").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in queries.filter_orders(spark, str(path)).collect()}


def test_all_orders_match_a_plain_run(spark, tmp_path, odd_texts):
    long = " ".join(f"word{i}" for i in range(60))
    texts = odd_texts + [long, long + " #", long.upper(), "a b " * 40, "A B " * 40, long, long, "a b " * 40, None, "AB " * 30 + "$"]
    rows = [(i, t, ["s", "t", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(None, long, "s"), (None, long, "s"), (3, texts[3], "t"), (99, "x " * 200000, "t")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 20)] + [(4, None, 1), (None, 1, 1), (5, 1, 0), (5, 1, 0)]
    expected = run_all_orders(rows, labels)
    assert len(expected) == 3 * 600
    assert write(spark, tmp_path, rows, labels) == expected


def test_no_documents(spark, tmp_path):
    assert write(spark, tmp_path, [], [(1, 1, 1)]) == {}


def test_removal_steps_are_first_positions(spark):
    rows = filter_audit.removal_steps(spark).collect()
    assert len(rows) == 32 * 120 * 5
    for r in rows:
        failing = [i for i, f in enumerate(r.filter_order, 1) if r.mask >> "ABCDE".index(f) & 1]
        assert min(failing, default=6) == min(r.removed_at, 6) and r.filter_order[r.step - 1] == r.letter
