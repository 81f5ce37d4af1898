"""Contamination, quality rules, secrets and mixing against plain Python."""

import math
import random
import time

from brute import contamination, rule_counts, secrets, sha

from rivulet.llm import mixing, queries, quality_rules
from rivulet.llm.secrets import BASE_RULES, SERVICE_RULES, Rule, findings_by_path, update_ledger


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_contamination_matches_plain_search(spark, table, odd_texts):
    rng = random.Random(5)
    item = lambda n: " ".join(rng.choice(["The", "of", "ra", "mi", "7", "Él"]) for _ in range(n))
    items = {i: item(n) for i, n in enumerate([20, 13, 5, 1, 14, 30])} | {6: None, 7: "", 8: "?!"}
    items[9] = items[0]
    texts = odd_texts + [item(8) + ", " + items[i % 6].upper() + "! " + item(i) for i in range(12)] + [item(200)]
    root = table(texts, benchmark=(list(items.items()), "item_id long, text string"))
    got = by_id(queries.contaminated_documents(spark, root), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == contamination(dict(enumerate(texts)), items)


def test_exactly_a_twentieth_is_contaminated(spark, table):
    item = "one two three four five six seven"
    texts = [item + " other" * (20 * 7 - 7), item + " other" * (20 * 7 - 6)]
    root = table(texts, benchmark=([(1, item)], "item_id long, text string"))
    assert by_id(queries.contaminated_documents(spark, root), "n_words", "n_hit", "contaminated") == {0: (140, 7, True), 1: (141, 7, False)}


def test_contamination_without_items(spark, table):
    root = table(["some words here"], benchmark=([], "item_id long, text string"))
    assert by_id(queries.contaminated_documents(spark, root), "n_words", "n_hit", "contaminated") == {0: (3, 0, False)}


def test_rule_measurements(spark, table, odd_texts):
    rng = random.Random(3)
    texts = odd_texts + [" ".join(rng.choice("ab") for _ in range(n)) + "\nx y\n\nx y\n x y #|" for n in (7, 8, 9, 40, 300)]
    got = queries.rule_verdicts(spark, table(texts))
    assert by_id(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == {i: rule_counts(t) for i, t in enumerate(texts)}
    assert all(not (r.base_failed and r.kept) for r in got.collect())


def test_ablation_counts_documents_that_one_rule_drops(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, 4)], "doc_id long, failed long")
    policy = quality_rules.Policy("p", 1, ("few_words", "symbols"))
    assert {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(ledger, policy).collect()} == {"few_words": (2, 1), "symbols": (2, 1)}


def test_secret_spans(spark, table, odd_texts):
    # The credentials are made up for this test.
    made_up = [
        "password: 'hunter22' and API_KEY=abc123def, secret=token:abcdefgh",
        "AKIA" + "Q7" * 8 + " AKIAshort " + "0123456789abcdef" * 2,
        "token = short; é passwd==longenough; " + "ab12" * 9,
    ]
    texts = odd_texts + made_up + made_up[:1]
    got = by_id(queries.secret_findings(spark, table(texts)), "n_assign", "n_access", "n_hex", "base_sha256")
    for i, text in enumerate(texts):
        found = secrets(text)
        count = lambda kind: sum(k == kind for _, _, k, _ in found)
        assert got[i] == (count("assign"), count("access"), count("hex"), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in found)))


def test_ledger_scans_only_what_is_new(spark):
    old = spark.createDataFrame([("a", "token=abcdef"), ("b", "nothing")], "path string, text string")
    new = old.union(spark.createDataFrame([("c", "token=abcdef"), ("a", "token=ghijkl")], old.schema))
    ledger = update_ledger(old, BASE_RULES)
    assert ledger.count() == 2
    assert [r.findings[0].end for r in update_ledger(new, BASE_RULES, ledger).collect()] == [12]
    assert update_ledger(new, (Rule("other", 1, "x"),), ledger).count() == 3


def test_a_new_rule_version_is_the_only_one_scanned(spark):
    # The credentials are made up for this test.
    rows = [("a", "xx token=abcdef zz"), ("b", "xx token=abcdef zz"), (None, "zz password=ghijkl"), (None, None), ("c", "plain")]
    files = spark.createDataFrame(rows, "path string, text string")
    first, second = Rule("mark", 1, "xx"), Rule("mark", 2, "zz")
    ledger = update_ledger(files, (*BASE_RULES, first))
    assert ledger.count() == 4 and update_ledger(files, (*BASE_RULES, first), ledger).count() == 0
    more = update_ledger(files, (*BASE_RULES, second), ledger)
    assert {tuple(r.rules) for r in more.collect()} == {("mark:2",)}
    found = findings_by_path(files, ledger.union(more), (*BASE_RULES, second)).collect()
    spans = sorted((r.path or "", [(f.kind, f.start, f.end) for f in r.findings]) for r in found)
    both = [("assign", 3, 15), ("mark", 16, 18)]
    assert spans == [("", []), ("", [("mark", 0, 2), ("assign", 3, 18)]), ("a", both), ("b", both), ("c", [])]
    assert findings_by_path(files.limit(0), ledger).count() == update_ledger(files.limit(0), BASE_RULES).count() == 0


def test_long_runs_are_scanned_in_linear_time(spark):
    files = spark.createDataFrame([("a", "eyJ" * 300_000), ("b", "0f" * 400_000), ("c", "AKIA" * 200_000)], "path string, text string")
    start = time.perf_counter()
    found = {r.path: len(r.findings) for r in findings_by_path(files, update_ledger(files, BASE_RULES + SERVICE_RULES)).collect()}
    assert found == {"a": 0, "b": 1, "c": 1} and time.perf_counter() - start < 30


def test_mix_meets_targets(spark, table, odd_texts):
    texts = odd_texts + ["w " * (5 + i % 40) for i in range(3000)] + ["long " * 20000]
    rows = mixing.mix(spark.read.parquet(table(texts) + "/documents.parquet")).collect()
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-3
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_tilts_solve_for_the_targets(spark):
    rng = random.Random(8)
    sizes = {s: [int(rng.lognormvariate(5, 1.5)) + 1 for _ in range(300)] + [90_000] * (s == "b") for s in "abcdef"}
    shares = dict(zip("abcdef", (0.02, 0.4, 1.0, 1.3, 1.99, 2.0)))
    counts = spark.createDataFrame([(s, n, 1) for s, ns in sizes.items() for n in ns] + [("empty", 0, 3)], "source string, size long, documents long")
    targets = spark.createDataFrame([(s, sum(ns), shares[s] * sum(ns)) for s, ns in sizes.items()] + [("empty", 0, 0.0)], "source string, source_size long, target double")
    tilts = {r.source: r.tilt for r in mixing.balance(counts, targets).collect()}
    assert tilts["empty"] == 0 and tilts["a"] < tilts["b"] < 0 < tilts["d"] < tilts["e"] < tilts["f"]
    for s, ns in sizes.items():
        words = sum(n * math.exp(min(tilts[s] * n, math.log(2))) for n in ns)
        assert abs(words - shares[s] * sum(ns)) <= 1e-5 * words


def test_rows_without_an_id_count_each(spark):
    rows = [(None, f"{'w ' * (i % 50)}{i}", f"s{i % 2}") for i in range(2000)] + [(1, "same row", "s0")] * 3
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == len(rows)
    for source in ("s0", "s1"):
        of = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 0.03 * of[0].target
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # Of 3000 words a gets 200, twice its size; b and c share the rest by 2 to 1.
    assert got == {"a": 200, "b": round(5600 / 3, 6), "c": round(2800 / 3, 6), None: 0}
