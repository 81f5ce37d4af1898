import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.functions.text import normalize_text
from rivulet.operators import text as X
from rivulet.plans import text as P


@pytest.mark.parametrize("job,sql", [
    (P.normalize_lines, P.NORMALIZE_LINES_SQL),
    (P.tokenize_lines, P.TOKENIZE_LINES_SQL),
    (P.word_counts, P.WORD_COUNTS_SQL),
    (P.top_words, P.TOP_WORDS_SQL),
    (P.greatest_tokens, P.GREATEST_TOKENS_SQL),
    (P.vocabulary_stats, P.VOCABULARY_STATS_SQL),
    (P.token_suffix_lengths, P.TOKEN_SUFFIX_LENGTHS_SQL),
    (P.line_counts, P.LINE_COUNTS_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_normalize_examples(spark):
    rows = [(" The Elephant's 4 cats. ",), ("naïve",), ("  a b \t",), ("ﬁne ²x",), ("",)]
    df = spark.createDataFrame(rows, "value string").select(normalize_text("value").alias("c"))
    assert [r.c for r in df.collect()] == ["the elephants 4 cats", "nave", "a b", "ne x", ""]


def test_word_count_literals(spark):
    words = ["cat", "elephant", "rat", "rat", "cat"]
    lines = spark.createDataFrame([("s", 0, " ".join(words))], "source string, line_no long, value string")
    tokens = X.tokenize_lines(lines)
    counts = {r.word: r["count"] for r in X.word_counts(tokens).collect()}
    assert counts == {"cat": 2, "elephant": 1, "rat": 2}
    stats = X.vocabulary_stats(X.word_counts(tokens)).first()
    assert stats.distinct_words == 3 and round(stats.mean_count, 2) == 1.67
    suff = sorted((r.pos, r.suffixed, r.length) for r in X.token_suffix_lengths(tokens).collect())
    assert [s[1] for s in suff] == ["cats", "elephants", "rats", "rats", "cats"]
    assert [s[2] for s in suff] == [3, 8, 3, 3, 3]


def test_runs_of_spaces_keep_positions(spark):
    lines = spark.createDataFrame([("s", 0, "a  b\tc ")], "source string, line_no long, value string")
    got = [(r.pos, r.word) for r in X.tokenize_lines(lines).orderBy("pos").collect()]
    assert got == [(0, "a"), (2, "b\tc")]


def test_empty_corpus_stats(spark):
    empty = spark.createDataFrame([], "word string")
    r = X.vocabulary_stats(X.word_counts(empty)).first()
    assert r.distinct_words == 0 and r.total_words == 0 and r.mean_count is None


def test_read_lines_numbers_each_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x y\n\nz\n")
    (tmp_path / "b.txt").write_text("one\ntwo\n")
    from rivulet.sources.text import read_lines
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.value) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 0, "x y"), ("a.txt", 1, ""), ("a.txt", 2, "z"), ("b.txt", 0, "one"), ("b.txt", 1, "two")]


def test_read_lines_many_blocks(spark, tmp_path):
    text = "\n".join(f"line {i}" for i in range(20000)) + "\n"
    (tmp_path / "big.txt").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        from rivulet.sources.text import read_lines
        df = read_lines(spark, str(tmp_path))
        assert df.filter(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("value")).count() == 0
        assert df.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
