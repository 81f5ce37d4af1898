"""Declared schemas of the input tables and readers for them.

Every table is read with its schema stated here, never inferred, so a
missing or retyped column fails at the scan instead of deep inside a job.
A table ``name`` under ``root`` lives at ``{root}/{name}.parquet`` (a file or
a folder of parquet files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BITS = T.ArrayType(T.ByteType())

SCHEMAS: dict[str, T.StructType] = {
    "sensor_posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "tick_messages": T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
    ]),
    "log_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "tag_sessions": T.StructType([
        T.StructField("session_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("reader_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("msg_a", BITS),
        T.StructField("msg_b", BITS),
        T.StructField("msg_d", BITS),
        T.StructField("msg_e", BITS),
        T.StructField("msg_f", BITS),
    ]),
    "tag_secrets": T.StructType([
        T.StructField("tag_id", T.LongType()),
        T.StructField("k1", BITS),
        T.StructField("k2", BITS),
        T.StructField("id_bits", BITS),
    ]),
    "digit_images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
    ]),
    "housing_blocks": T.StructType([
        T.StructField("block_id", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("housing_median_age", T.DoubleType()),
        T.StructField("total_rooms", T.DoubleType()),
        T.StructField("total_bedrooms", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("households", T.DoubleType()),
        T.StructField("median_income", T.DoubleType()),
        T.StructField("median_house_value", T.DoubleType()),
    ]),
}
# The two message topics share one record layout.
SCHEMAS["signal_messages"] = SCHEMAS["tick_messages"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: every parquet file that lands is a new batch.

    ``{root}/{name}.parquet`` may be a single file or a folder of files; new
    files appended to the folder are picked up by later triggers.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single file: stream the folder but only this file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
