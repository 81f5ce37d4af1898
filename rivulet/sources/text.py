"""Reading text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: (path, line_no, value).

    Lines are numbered from 0 within each file without collecting a file in
    one task: each input split is one (file, block start) group whose rows
    arrive in order, so a line's number is the lines of earlier blocks of the
    same file plus its position within its own block.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_mid"),
                   "value"))
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per split: small, so the running offset is cheap.
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = raw.join(offsets, ["path", "block"])
    return out.select("path", (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"), "value")
