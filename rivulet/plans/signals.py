"""Streaming jobs over text lines, log events and the two numeric topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import signals
from rivulet.session import work_path
from rivulet.sources.tables import SCHEMAS, stream_table
from rivulet.streaming import jobs
from rivulet.streaming.sinks import read_keyed

TOKEN_ROW = T.StructType([T.StructField("source", T.StringType()), T.StructField("line_no", T.LongType()),
                          T.StructField("token_pos", T.IntegerType()), T.StructField("token", T.StringType())])
DIGITS_ROW = T.StructType([T.StructField("source", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("value", T.StringType()), T.StructField("numbers", T.StringType())])
PRIME_ROW = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                          T.StructField("kafka_ts", T.TimestampType()), T.StructField("digit", T.StringType())])
SINE_ROW = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                         T.StructField("kafka_ts", T.TimestampType()), T.StructField("value_abs", T.DoubleType()),
                         T.StructField("line", T.StringType())])
UPSERT_ROW = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("value", T.LongType()),
                           T.StructField("doubled", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
                           T.StructField("kafka_offset", T.LongType())])


def _run_append(spark, stream, name) -> str:
    out = work_path(spark, name)
    q = jobs.start_append(stream, f"{out}/data", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    return f"{out}/data"


def _run_keyed(spark, stream, transform, name) -> str:
    out = work_path(spark, name)
    q = jobs.start_keyed(stream, transform, f"{out}/data", f"{out}/_checkpoint", available_now=True)
    q.awaitTermination()
    return f"{out}/data"


def numeric_tokens_stream(spark: SparkSession, root: str) -> DataFrame:
    path = _run_append(spark, signals.numeric_tokens(stream_table(spark, root, "text_lines")), "numeric-tokens")
    return spark.read.schema(TOKEN_ROW).parquet(path)


def digit_strings_stream(spark: SparkSession, root: str) -> DataFrame:
    path = _run_append(spark, signals.extract_digits(stream_table(spark, root, "text_lines")), "digit-strings")
    return spark.read.schema(DIGITS_ROW).parquet(path)


def root_log_filter_stream(spark: SparkSession, root: str, needle: str = "root") -> DataFrame:
    path = _run_keyed(spark, stream_table(spark, root, "log_events"),
                      lambda df: signals.filter_logs(df, needle), "root-logs")
    return read_keyed(spark, path, SCHEMAS["log_events"], ["event_id"])


def _topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return stream_table(spark, root, "signal_messages").filter(F.col("topic") == topic)


def prime_last_digit_stream(spark: SparkSession, root: str) -> DataFrame:
    path = _run_keyed(spark, _topic(spark, root, "numbers"), signals.prime_last_digit, "prime-digits")
    return read_keyed(spark, path, PRIME_ROW, ["kafka_partition", "kafka_offset"])


def sine_wave_points(spark: SparkSession, root: str) -> DataFrame:
    def points(df: DataFrame) -> DataFrame:
        return signals.signal_points(signals.rectify_signal(df))
    path = _run_keyed(spark, _topic(spark, root, "sine-wave"), points, "sine-points")
    return read_keyed(spark, path, SINE_ROW, ["kafka_partition", "kafka_offset"])


def doubled_value_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Integer readings keyed by time; the greatest (partition, offset) of a time wins."""
    def rows(df: DataFrame) -> DataFrame:
        return signals.scale_value(signals.integer_readings(df)).select(*UPSERT_ROW.fieldNames())
    path = _run_keyed(spark, _topic(spark, root, "numbers"), rows, "doubled-values")
    table = read_keyed(spark, path, UPSERT_ROW, ["ts"], order=["kafka_partition", "kafka_offset"])
    return table.select("ts", "value", "doubled")


# --- SQL statements of the same results (DuckDB dialect) ---

NUMERIC_TOKENS_STREAM_SQL = """
WITH p AS (SELECT source, line_no, string_split(value, ' ') AS pieces FROM text_lines),
e AS (SELECT source, line_no, unnest(pieces) AS token, unnest(generate_series(0, len(pieces) - 1)) AS token_pos FROM p)
SELECT source, line_no, CAST(token_pos AS INTEGER) AS token_pos, token FROM e WHERE regexp_full_match(token, '[0-9]+')
"""

DIGIT_STRINGS_STREAM_SQL = """
SELECT source, line_no, value, regexp_replace(value, '[^0-9]', '', 'g') AS numbers FROM text_lines
"""

ROOT_LOG_FILTER_STREAM_SQL = """
SELECT DISTINCT ON (event_id) event_id, received_at, headers, body FROM log_events WHERE contains(body, 'root')
"""

PRIME_LAST_DIGIT_STREAM_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, right(value, 1) AS digit
FROM signal_messages WHERE topic = 'numbers' AND value IS NOT NULL AND right(value, 1) IN ('2', '3', '5', '7')
"""

DOUBLED_VALUE_UPSERT_SQL = r"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM signal_messages
           WHERE topic = 'numbers' AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
SELECT ts, value, doubled FROM (
  SELECT kafka_ts AS ts, CAST(value AS BIGINT) AS value, 2 * CAST(value AS BIGINT) AS doubled,
         row_number() OVER (PARTITION BY kafka_ts ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn FROM m)
WHERE rn = 1
"""
