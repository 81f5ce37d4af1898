"""Comma-separated files with a header, bound to a declared schema by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.parse import DECIMAL_PATTERN

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header; returns (rows, quarantine).

    Columns are matched to ``schema`` by header name, so the file's column
    order does not matter; declared columns missing from the header are
    null. Every field is read as text and cast explicitly: an empty field is
    null, and a line with any field that is not a number of the declared
    type goes to the quarantine with ``reason`` naming the first such column.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("inferSchema", False)
           .option("enforceSchema", False)  # a file with another header fails instead of being bound by position
           .csv(path))
    present = set(raw.columns)
    typed, checks = [], []
    for field in schema.fields:
        text = F.col(f"`{field.name}`") if field.name in present else F.lit(None).cast("string")
        text = F.when(F.trim(text) != "", F.trim(text))
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            ok = text.rlike(_INTEGER_PATTERN)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            ok = text.rlike(DECIMAL_PATTERN)
        else:
            ok = F.lit(True)
        value = F.when(ok, text.try_cast(field.dataType))
        typed.append(value.alias(field.name))
        checks.append((field.name, text.isNotNull() & value.isNull()))
    reason = None
    for name, bad in reversed(checks):
        reason = F.when(bad, F.lit(f"bad_value:{name}")) if reason is None else F.when(bad, F.lit(f"bad_value:{name}")).otherwise(reason)
    staged = raw.select(*typed, reason.alias("_reason"), F.col("_metadata.file_path").alias("_file"))
    rows = staged.filter(F.col("_reason").isNull()).select(*schema.fieldNames())
    quarantine = staged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return rows, quarantine
