"""Jobs over lines of text: cleaning, tokens and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import text as X
from rivulet.sources.tables import read_table
from rivulet.sources.text import read_lines


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return X.tokenize_lines(read_table(spark, root, "text_lines"))


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    return X.normalize_lines(read_table(spark, root, "text_lines"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.word_counts(_tokens(spark, root))


def top_words(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return X.top_words(word_counts(spark, root), n)


def greatest_tokens(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return X.greatest_tokens(_tokens(spark, root), n)


def vocabulary_stats(spark: SparkSession, root: str) -> DataFrame:
    return X.vocabulary_stats(word_counts(spark, root))


def token_suffix_lengths(spark: SparkSession, root: str, suffix: str = "s") -> DataFrame:
    return X.token_suffix_lengths(_tokens(spark, root), suffix)


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.line_counts(read_table(spark, root, "text_lines"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of a folder of text files, read line by line and numbered per file."""
    lines = read_lines(spark, path)
    return X.word_counts(X.tokenize_lines(lines, keys=("path", "line_no")))


# --- SQL statements of the same results (DuckDB dialect) ---

# Unicode white space as Java's (?U)\s sees it, spelled out for RE2.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

NORMALIZE_LINES_SQL = rf"""
SELECT source, line_no,
       regexp_replace(regexp_replace(lower(value), '[^a-z0-9{_WS}]', '', 'g'), '^[{_WS}]+|[{_WS}]+$', '', 'g') AS clean
FROM text_lines
"""

TOKENIZE_LINES_SQL = f"""
WITH c AS ({NORMALIZE_LINES_SQL}),
p AS (SELECT source, line_no, string_split(clean, ' ') AS pieces FROM c),
e AS (SELECT source, line_no, unnest(pieces) AS word, unnest(generate_series(0, len(pieces) - 1)) AS pos FROM p)
SELECT source, line_no, CAST(pos AS INTEGER) AS pos, word FROM e WHERE word <> ''
"""

WORD_COUNTS_SQL = f"""
WITH t AS ({TOKENIZE_LINES_SQL}) SELECT word, count(*) AS count FROM t GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH w AS ({WORD_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM w ORDER BY count DESC, word LIMIT 15
"""

GREATEST_TOKENS_SQL = f"""
WITH t AS ({TOKENIZE_LINES_SQL})
SELECT CAST(row_number() OVER (ORDER BY word DESC) AS INTEGER) AS rank, word FROM t ORDER BY word DESC LIMIT 5
"""

VOCABULARY_STATS_SQL = f"""
WITH w AS ({WORD_COUNTS_SQL})
SELECT count(*) AS distinct_words, CAST(coalesce(sum(count), 0) AS BIGINT) AS total_words,
       sum(count) / nullif(count(*), 0) AS mean_count FROM w
"""

TOKEN_SUFFIX_LENGTHS_SQL = f"""
WITH t AS ({TOKENIZE_LINES_SQL})
SELECT source, line_no, pos, word || 's' AS suffixed, CAST(length(word) AS INTEGER) AS length FROM t
"""

LINE_COUNTS_SQL = f"""
WITH c AS ({NORMALIZE_LINES_SQL}), l AS (SELECT source, line_no, clean FROM c)
SELECT source, count(*) AS lines, count(*) FILTER (WHERE clean = '') AS blank_lines, max(line_no) AS max_line_no
FROM l GROUP BY source
"""
