"""Parsing helpers for JSON messages, numbers sent as text and naive UTC times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 6 digits.
NAIVE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def parse_json_object(df: DataFrame, text: Column, fields: list[str], out: str) -> DataFrame:
    """Add a JSON object's fields, all read as text, as the struct ``out``; malformed input sets its ``_corrupt``.

    Reading fields as text keeps numbers and numeric strings alike, so the
    caller decides what counts as a valid number. The parse is done in a
    generator, which keeps later steps from repeating it in each of their columns.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField(CORRUPT, T.StringType())])
    # As the only element of an array, an object with anything after it is malformed.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    found = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))
    return df.select("*", F.explode(F.array(parsed)).alias("_parsed")).withColumn(out, found).drop("_parsed")


def is_json_object(parsed: Column) -> Column:
    """True for a parsed, well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def finite_number(text: Column) -> Column:
    """The text as a finite double when it is a decimal number, else null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def naive_utc_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f{1,6}]' read as UTC, else null; 'T'/'Z' forms are rejected."""
    ok = text.rlike(NAIVE_TIME_PATTERN)
    return F.when(ok, F.concat(text, F.lit("+00:00")).try_cast("timestamp"))


def epoch_nanos(ts: Column) -> Column:
    """Integer nanoseconds since the epoch."""
    return F.unix_micros(ts) * F.lit(1000)
