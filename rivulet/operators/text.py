"""Word statistics over lines of text: cleaning, tokens, counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import add_suffix, normalize_text, split_pieces, token_length


def normalize_lines(lines: DataFrame, keys=("source", "line_no")) -> DataFrame:
    return lines.select(*keys, normalize_text("value").alias("clean"))


def tokenize_lines(lines: DataFrame, keys=("source", "line_no")) -> DataFrame:
    """Clean, split on single spaces (``pos`` counts every piece), drop empty pieces."""
    pieces = lines.select(*keys, F.posexplode(split_pieces(normalize_text("value"))).alias("pos", "word"))
    return pieces.filter(F.col("word") != "").select(*keys, F.col("pos").cast("int").alias("pos"), "word")


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per word; combined map-side before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def greatest_tokens(tokens: DataFrame, n: int = 5) -> DataFrame:
    """The n greatest token occurrences in code-point order, largest first, repeats kept."""
    top = tokens.select("word").orderBy(F.col("word").desc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("word").desc())).cast("int").alias("rank"), "word")


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    return counts.agg(F.count(F.lit(1)).alias("distinct_words"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"),
                      F.try_divide(F.sum("count"), F.count(F.lit(1))).cast("double").alias("mean_count"))


def token_suffix_lengths(tokens: DataFrame, suffix: str = "s", keys=("source", "line_no", "pos")) -> DataFrame:
    return tokens.select(*keys, add_suffix("word", suffix).alias("suffixed"),
                         token_length("word").cast("int").alias("length"))


def line_counts(lines: DataFrame) -> DataFrame:
    clean = normalize_text("value")
    return lines.groupBy("source").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_if(clean == "").alias("blank_lines"),
                                       F.max("line_no").alias("max_line_no"))


def group_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """All values of each key, sorted (for small groups; counts never need it)."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("values"))
