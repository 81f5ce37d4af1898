"""Streaming sources and a console sink.

``kafka_stream`` and ``socket_stream`` are the production entry points of
the price, signal and text jobs; they need a reachable broker or socket
(and, for Kafka, the spark-sql-kafka connector on the classpath). Every
job in this package takes a streaming DataFrame, so the same jobs run on
``file_stream`` replays of stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def message_rows(records: DataFrame) -> DataFrame:
    """Kafka's own record columns, shaped like the stored message tables (key and value as text)."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_ts"))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A topic as message rows (see ``message_rows``)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return message_rows(raw)


def socket_stream(spark: SparkSession, host: str, port: int, source: str = "socket") -> DataFrame:
    """Text lines from a socket with the name of their source."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.lit(source).alias("source"), "value")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder that files land in (log agent output, exported topics) as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """(timestamp, value) rows at a fixed rate."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def console_sink(stream: DataFrame, trigger: str = "5 seconds", rows: int = 20):
    """Print the first rows of each micro-batch (for watching a job by eye)."""
    return (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .trigger(processingTime=trigger).start())
