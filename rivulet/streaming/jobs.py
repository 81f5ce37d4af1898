"""Streaming jobs: source stream in, idempotent sinks out, a checkpoint for restarts.

Each ``start_*`` function wires a streaming DataFrame to its sinks and
returns the running ``StreamingQuery``. Production triggers default to the
configured batch intervals; pass ``available_now=True`` to drain what is
there and stop (replays, backfills and tests).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import ticks
from rivulet.streaming.sinks import BatchFolderSink, MergedTable, fan_out, read_batches


ARCHIVE = (T.StructType().add("topic", "string").add("kafka_partition", "integer").add("kafka_offset", "long")
           .add("kafka_ts", "timestamp").add("key", "string").add("value", "string").add("feed", "integer"))


def _start(stream: DataFrame, fn, checkpoint: str, trigger: str, available_now: bool, name: str | None = None
           ) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_exchange_rates(messages: DataFrame, out: str, checkpoint: str, trigger: str = "1 second",
                         available_now: bool = False) -> StreamingQuery:
    """Price ticks to a keyed rate table, a time-series point store and a quarantine.

    Outputs under ``out``: ``rates`` (keyed by topic, partition, offset),
    ``points`` (line protocol, one point per accepted tick), ``rejects``
    (raw record with the reason).
    """
    def rates(df: DataFrame) -> DataFrame:
        ok = df.filter(F.col("error").isNull())
        return ticks.cross_rates(ok).select(*ticks.RECORD_KEY, "tick_ts", F.col("key").alias("poller"),
                                            "omg_eur", "omg_usd", "eur_usd", "usd_eur", "kafka_ts")

    def points(df: DataFrame) -> DataFrame:
        return ticks.rate_points(rates(df)).select("line")

    def rejects(df: DataFrame) -> DataFrame:
        return df.filter(F.col("error").isNotNull()).select(*ticks.RECORD_KEY, "error", "raw")

    fn = fan_out(MergedTable(f"{out}/rates", rates),
                 BatchFolderSink(f"{out}/points", points, fmt="text"),
                 BatchFolderSink(f"{out}/rejects", rejects))
    # Parsing is part of the streaming plan, so each batch is parsed once and shared by the sinks.
    return _start(ticks.parse_ticks(messages), fn, checkpoint, trigger, available_now)


def start_topic_archive(records: DataFrame, out: str, checkpoint: str, trigger: str = "1 minute",
                        available_now: bool = False) -> StreamingQuery:
    """Archive the records of any topics as they are, with key and value decoded from bytes.

    ``feed`` numbers the feeds that records come from: of two records at the
    same place of a topic, the one of the lower feed counts.
    """
    text = {name: F.col(name).cast("string") for name in ("key", "value")}
    return start_keyed(records.withColumns(text), lambda df: df.select(ARCHIVE.fieldNames()), out, checkpoint,
                       trigger, available_now)


def read_topic_archive(spark: SparkSession, out: str) -> DataFrame:
    """Every archived record once."""
    rows = read_batches(spark, out, ARCHIVE)
    first = F.min_by(F.struct("kafka_ts", "key", "value"), "feed").alias("record")
    return rows.groupBy(*ticks.RECORD_KEY).agg(first).select(*ticks.RECORD_KEY, "record.*")


def start_keyed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                trigger: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """A stateless transform written to a keyed, replay-safe table under ``out``."""
    return _start(stream, fan_out(MergedTable(out, transform)), checkpoint, trigger, available_now)


def start_append(stream: DataFrame, out: str, checkpoint: str, trigger: str = "5 seconds",
                 available_now: bool = False) -> StreamingQuery:
    """Append rows to a parquet folder; the file sink's log makes each batch land once."""
    writer = (stream.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
