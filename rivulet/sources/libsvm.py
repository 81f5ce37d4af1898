"""Reading labelled vectors from LIBSVM text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.digits import check_images, to_dense


def read_libsvm(spark: SparkSession, path: str, size: int = 784) -> tuple[DataFrame, DataFrame]:
    """Lines ``label index:value ...`` as (label, features), and the invalid lines with their reason.

    ``features`` always has ``size`` positions, so files read apart fit together.
    One bad line doesn't stop the load, as it would with Spark's own reader.
    """
    parts = F.split(F.trim("value"), r"\s+")
    items = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.try_element_at(parts, F.lit(1)).try_cast("double").alias("label"),
        F.transform(items, lambda e: F.substring_index(e, ":", 1).try_cast("int")).alias("indices"),
        F.transform(items, lambda e: F.when(e.contains(":"), F.substring_index(e, ":", -1)).try_cast("double"))
        .alias("pixels"))
    broken = F.col("label").isNull() | F.exists("indices", F.isnull) | F.exists("pixels", F.isnull)
    valid, bad = check_images(lines.where(~broken), size)
    rejected = lines.where(broken).select("line", F.lit("not_libsvm").alias("reason"))
    return to_dense(valid, size).select("label", "features"), rejected.unionByName(bad.select("line", "reason"))
