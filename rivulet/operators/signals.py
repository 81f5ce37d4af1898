"""Stateless filters and transforms over text lines, log events and numeric topics.

All operators here are row-local, so the same function serves a batch
table and a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.lineproto import point_line
from rivulet.functions.parse import finite_number
from rivulet.functions.text import ascii_digits, ascii_digits_only, split_pieces

PRIME_DIGITS = ["2", "3", "5", "7"]
SINE_MEASUREMENT = "sine-wave"


def numeric_tokens(lines: DataFrame) -> DataFrame:
    """Space-separated pieces made only of ASCII digits, kept as text with their position."""
    pieces = lines.select("source", "line_no", F.posexplode(split_pieces("value")).alias("token_pos", "token"))
    return pieces.filter(ascii_digits_only("token")).select(
        "source", "line_no", F.col("token_pos").cast("int").alias("token_pos"), "token")


def extract_digits(lines: DataFrame) -> DataFrame:
    """Adds ``numbers``: every ASCII digit of the line in order ('' when none)."""
    return lines.select("source", "line_no", "value", ascii_digits("value").alias("numbers"))


def filter_logs(events: DataFrame, needle: str = "root") -> DataFrame:
    """Events whose body contains ``needle`` (case-sensitive substring)."""
    return events.filter(F.col("body").contains(needle)).select("event_id", "received_at", "headers", "body")


def prime_last_digit(messages: DataFrame) -> DataFrame:
    """The last character of each message when it is a prime digit; the number itself is not tested."""
    last = F.substring(F.col("value"), -1, 1)
    return (messages.filter(F.col("value").isNotNull() & last.isin(*PRIME_DIGITS))
            .select("kafka_partition", "kafka_offset", "kafka_ts", last.alias("digit")))


def rectify_signal(messages: DataFrame) -> DataFrame:
    """Absolute value of numbers sent as text; values that do not parse give no row."""
    v = finite_number(F.trim(F.col("value")))
    return (messages.withColumn("value_abs", F.abs(v)).filter(F.col("value_abs").isNotNull())
            .select("kafka_partition", "kafka_offset", "kafka_ts", "value_abs"))


def signal_points(rectified: DataFrame) -> DataFrame:
    """Adds the line-protocol point of each rectified value at its record time."""
    return rectified.withColumn("line", point_line(SINE_MEASUREMENT, {"value": F.col("value_abs")},
                                                   F.col("kafka_ts")))


def integer_readings(messages: DataFrame) -> DataFrame:
    """Records whose value is an optional minus sign and ASCII digits, as (ts, value)."""
    ok = F.col("value").rlike(r"\A-?[0-9]+\z")
    return (messages.filter(ok)
            .select(F.col("kafka_ts").alias("ts"), F.col("value").try_cast("bigint").alias("value"),
                    "kafka_partition", "kafka_offset")
            .filter(F.col("value").isNotNull()))


def scale_value(df: DataFrame, factor: int = 2, col: str = "value", out: str = "doubled") -> DataFrame:
    """Multiply a column; a product beyond the column's type is null."""
    return df.withColumn(out, F.try_multiply(F.col(col), F.lit(factor)))
