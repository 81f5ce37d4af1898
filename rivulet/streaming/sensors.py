"""The shop sensor stream: stored readings, presence counters, actuator commands, points and alerts.

The stream keeps one small row of state per reading (a board's sequence
number, or the post itself where it has none): its earliest post. So retries
and replayed posts add nothing, however late they come, and no post is ever too
late to count. The state is spread by reading, never by site, which keeps a busy
site from filling one task. For long-running streams use the RocksDB state
store, which holds that state on disk.

Every micro-batch adds what is new to tables under one output path:

* ``readings``, and ``replaced`` for those that turn out to have an earlier post;
* ``counters_ts`` and ``counters_received_at``: the presence counter of a site at
  each reading, in the order of measurement and of arrival. They are kept by
  minute, so that a late reading corrects the counts of its own minute and one
  total, not every later reading;
* ``silences``: dead-man alerts as last revised by late readings;
* ``points`` (line protocol) and ``quarantine``;
* ``commands``, ``alerts_email`` and ``alerts_chat``. What to send is every row
  where ``correction`` is false. A correction restates something sent before: a
  reading with an earlier post, or a minute whose presence count has changed.
  If ``void`` is true, the alert is taken back: posts read since show that the
  site had not been silent, or not been busy.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import sensors as S
from rivulet.streaming.sinks import BatchFolderSink, MergedTable, fan_out, newest, read_batches

CHANNELS = ("email", "chat")


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


READINGS = _schema(post_id="long", site="string", device_id="string", seq="long", ts="timestamp",
                   received_at="timestamp", temperature="double", pressure="double", humidity="double",
                   presence="boolean")
BATCH = _schema(batch_id="long")
REPLACED = _schema(post_id="long", site="string", ts="timestamp", received_at="timestamp", presence="boolean")
COMMANDS = _schema(post_id="long", site="string", ts="timestamp", command="string", rule="integer",
                   correction="boolean")
ALERT_COLUMNS = ["site", "kind", "channel", "alert_time", "value", "ref"]
ALERTS = _schema(site="string", kind="string", channel="string", alert_time="timestamp", value="double", ref="long",
                 correction="boolean", void="boolean", batch_id="long")
SILENCES = _schema(site="string", last_seen="timestamp", alert_at="timestamp", resumed_at="timestamp", readings="long",
                   withdrawn="boolean", void="boolean", batch_id="long")
COUNTS = _schema(site="string", minute="timestamp", post_id="long", n="long", batch_id="long")
TOTALS = _schema(site="string", minute="timestamp", total="long", batch_id="long")
CLOCK = _schema(as_of="timestamp", batch_id="long")


def sensor_stream(posts: DataFrame) -> DataFrame:
    """Streaming posts to one row per reading or rejected post whenever it is new or gets an earlier post.

    Run it in update mode and pass each batch through ``changes``.
    """
    parsed = S.parse_payloads(posts, dedup=False).withColumn("taken", F.current_timestamp())
    own = F.when(F.col("seq").isNull() | F.col("error").isNotNull(), F.col("post_id"))
    earliest = F.struct("received_at", "post_id", "taken", "site", "ts", *S.MEASURES, "presence", "error")
    return (parsed.groupBy("device_id", "seq", own.alias("own"))
            .agg(F.min(earliest).alias("post"), F.min("taken").alias("first"), F.max("taken").alias("last")))


def changes(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch whose earliest post arrived in it; ``correction`` if an earlier batch had another."""
    return (batch.where(F.col("post.taken") == F.col("last"))
            .select("device_id", "seq", "post.*", (F.col("first") < F.col("last")).alias("correction")))


def _accepted(rows: DataFrame) -> DataFrame:
    return rows.where("error IS NULL").select(*READINGS.fieldNames(), "correction")


def _commands(rows: DataFrame) -> DataFrame:
    readings = _accepted(rows)
    flags = readings.select("post_id", "correction")
    return S.actuator_commands(readings).join(flags, "post_id").select(*COMMANDS.fieldNames())


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *BATCH.fields])


class ReadingSink:
    """Stores new readings, and the posts that they replace as the first of a reading."""

    def __init__(self, out: str):
        self.out = out
        self.readings, self.replaced = MergedTable(f"{out}/readings"), MergedTable(f"{out}/replaced")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        new, batch = _accepted(rows), F.lit(batch_id).cast("long").alias("batch_id")
        corrected = new.where("correction").select("device_id", "seq")
        if not corrected.isEmpty():
            stored = read_batches(rows.sparkSession, f"{self.out}/readings", _with_batch(READINGS))
            old = stored.where(F.col("batch_id") < batch_id).join(corrected, ["device_id", "seq"], "left_semi")
            self.replaced(old.select(*REPLACED.fieldNames(), batch), batch_id)
        self.readings(new.select(*READINGS.fieldNames(), batch), batch_id)


def _current(spark: SparkSession, out: str, where: Column | None = None) -> DataFrame:
    """The stored readings, each by its earliest post."""
    stored = read_batches(spark, f"{out}/readings", READINGS)
    stored = stored if where is None else stored.where(where)
    return stored.join(read_batches(spark, f"{out}/replaced", REPLACED).select("post_id"), "post_id", "left_anti")


def _touched(rows: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The readings that a batch adds or replaces."""
    replaced = read_batches(rows.sparkSession, f"{out}/replaced", _with_batch(REPLACED)).where(F.col("batch_id") == batch_id)
    return _accepted(rows).select(REPLACED.fieldNames()).unionByName(replaced.drop("batch_id"))


class Clock:
    """The latest arrival that earlier batches knew of."""

    def __init__(self, out: str):
        self.path = f"{out}/clock"
        self.table = MergedTable(self.path)

    def before(self, spark: SparkSession, batch_id: int):
        return read_batches(spark, self.path, CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("as_of")).first()[0]

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        latest = _accepted(rows).agg(F.max("received_at").alias("as_of"))
        self.table(latest.select("as_of", F.lit(batch_id).cast("long").alias("batch_id")), batch_id)


class CounterSink:
    """Presence counters of every site at each reading, in the order of one of its times.

    For each minute that a batch touches, all its readings are counted again
    within the minute, and the minute's total is stored beside them.
    """

    def __init__(self, out: str, time: str, order: Sequence[str]):
        self.out, self.time, self.order = out, time, order
        keep = lambda rows: newest(rows, ["site", "minute"])
        self.counts, self.totals = (MergedTable(f"{out}/{kind}_{time}", keep=keep) for kind in ("counters", "totals"))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        minute, batch = F.date_trunc("minute", self.time), F.lit(batch_id).cast("long").alias("batch_id")
        touched = _touched(rows, self.out, batch_id).select("site", minute.alias("minute")).distinct()
        span = touched.agg(F.min("minute").alias("first"), F.max("minute").alias("last")).first()
        if span.first is None:
            return
        around = (F.col(self.time) >= F.lit(span.first)) & (F.col(self.time) < F.lit(span.last + timedelta(minutes=1)))
        inside = _current(rows.sparkSession, self.out, around).withColumn("minute", minute)
        ordered = Window.partitionBy("site", "minute").orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        counted = inside.join(touched, ["site", "minute"], "left_semi").select(
            "site", "minute", "post_id", F.count_if("presence").over(ordered).alias("n"), batch)
        self.counts(counted, batch_id)
        stored = read_batches(rows.sparkSession, f"{self.out}/counters_{self.time}", COUNTS).where(F.col("batch_id") == batch_id)
        totals = stored.groupBy("site", "minute").agg(F.max("n").alias("total"))
        self.totals(touched.join(totals, ["site", "minute"], "left").select(
            "site", "minute", F.coalesce("total", F.lit(0)).cast("long").alias("total"), batch), batch_id)


def read_counter(spark: SparkSession, out: str, time: str, name: str) -> DataFrame:
    """``post_id`` and the site's presence counter at that reading, in the order of ``time``."""
    totals = newest(read_batches(spark, f"{out}/totals_{time}", TOTALS), ["site", "minute"])
    before = Window.partitionBy("site").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("site", "minute", "batch_id", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    counts = read_batches(spark, f"{out}/counters_{time}", COUNTS)
    return counts.join(offsets, ["site", "minute", "batch_id"]).select("post_id", (F.col("before") + F.col("n")).alias(name))


class SilenceSink:
    """Revises the dead-man alerts that a batch of readings has a bearing on.

    These are the alerts from an hour before its first arrival on. At a site
    that sends again, or sends readings measured within a past silence, they
    begin with that silence. Each row restates an alert; ``void`` takes back
    one that had no silence behind it.
    """

    def __init__(self, out: str, silence_seconds: int = 3600):
        self.out, self.silence, self.clock = out, silence_seconds, Clock(out)
        self.table = MergedTable(f"{out}/silences", keep=lambda rows: newest(rows, ["site", "last_seen"]))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        touched = _touched(rows, self.out, batch_id)
        span = touched.agg(F.min("received_at").alias("start"), F.max("received_at").alias("end")).first()
        if span.start is None:
            return
        clock = self.clock.before(spark, batch_id) or span.start
        recent = min(span.start, clock) - timedelta(seconds=self.silence)
        known = read_batches(spark, f"{self.out}/silences", SILENCES).where(F.col("batch_id") < batch_id)
        known = newest(known, ["site", "last_seen"]).where("NOT void")

        sites = touched.groupBy("site").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        crossed = F.expr("last_seen < last AND resumed_at > first OR resumed_at IS NULL AND (withdrawn OR first IS NOT NULL)")
        since = known.join(sites, "site", "left").where(crossed).groupBy("site").agg(F.min("last_seen").alias("since"))
        least = since.agg(F.min("since")).first()[0] or recent

        def judged(df: DataFrame, time: Column) -> DataFrame:
            start = F.least(F.lit(recent), "since")
            return df.join(since, "site", "left").where(time >= start).drop("since")

        latest = F.greatest("received_at", "ts")
        near = judged(_current(spark, self.out, latest >= F.lit(min(least, recent))), latest)
        found = S.silence_revisions(near, self.silence, F.lit(max(span.end, clock)))
        found, known = (judged(df, F.col("last_seen")) for df in (found, known))
        changed = _restated(found, known, ["site", "last_seen"], SILENCES.fieldNames()[2:6])
        self.table(changed.drop("correction").withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)


class AlertSink:
    """Finds the alerts that a micro-batch of readings gives rise to or disproves, and writes them by channel.

    Whether a site was silent from some arrival on depends on the hour after it
    alone. So silences are judged again from an hour before the batch's first
    arrival to its last, and from an hour before the latest arrival known until
    then, because time passing also makes other sites overdue.
    """

    def __init__(self, out: str, silence_seconds: int = 3600):
        self.out, self.silence, self.clock = out, silence_seconds, Clock(out)

    def _sent(self, spark: SparkSession, channel: str, kind: str, batch_id: int) -> DataFrame:
        sent = read_batches(spark, f"{self.out}/alerts_{channel}", ALERTS)
        sent = sent.where((F.col("batch_id") < batch_id) & (F.col("kind") == kind))
        return newest(sent, ["site", "alert_time"]).where("NOT void").select(ALERT_COLUMNS)

    def _silences(self, spark: SparkSession, start: datetime, end: datetime, clock: datetime, batch_id: int) -> DataFrame:
        hour = timedelta(seconds=self.silence)
        judged = lambda time, after: time.between(F.lit(start - hour), F.lit(end + after)) | (time >= F.lit(clock - hour))
        near = _current(spark, self.out, judged(F.col("received_at"), hour))
        last_seen = F.col("alert_time") - F.make_interval(secs=F.lit(self.silence))
        now = S.deadman_table(near, self.silence, F.lit(max(end, clock))).where(judged(last_seen, timedelta(0)))
        sent = self._sent(spark, "email", "deadman", batch_id).where(judged(last_seen, timedelta(0)))
        return _restated(now, sent, *ALERT_KEY)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark, new = rows.sparkSession, _accepted(rows)
        touched = _touched(rows, self.out, batch_id)
        span = touched.agg(F.min("received_at").alias("start"), F.max("received_at").alias("end"),
                           F.min("ts").alias("first"), F.max("ts").alias("last")).first()
        if span.start is None:
            return
        silences = self._silences(spark, span.start, span.end, self.clock.before(spark, batch_id) or span.start, batch_id)

        minute = F.date_trunc("minute", "ts")
        busy = touched.where("presence").select("site", minute.alias("minute")).distinct()
        around = F.col("ts").between(F.lit(span.first - timedelta(minutes=1)), F.lit(span.last + timedelta(minutes=1)))
        counted = _current(spark, self.out, around).withColumn("minute", minute).join(busy, ["site", "minute"], "left_semi")
        minutes = busy.select("site", (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("alert_time"))
        sent = self._sent(spark, "chat", "presence_surge", batch_id).join(minutes, ["site", "alert_time"], "left_semi")

        limits = S.limit_table(new).join(new.select(F.col("post_id").alias("ref"), "correction"), "ref")
        limits = limits.select(*ALERT_COLUMNS, "correction", F.lit(False).alias("void"))
        found = limits.unionByName(silences).unionByName(_restated(S.surge_table(counted), sent, *ALERT_KEY))
        fan_out(*[BatchFolderSink(f"{self.out}/alerts_{c}", lambda df, c=c: df.where(F.col("channel") == c))
                  for c in CHANNELS])(found, batch_id)


ALERT_KEY = ["site", "alert_time"], ["kind", "channel", "value", "ref"]


def _restated(now: DataFrame, sent: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows that are new or differ from what was sent (``correction``), and sent ones that no longer hold (``void``)."""
    pairs = now.select(*key, F.struct(*values).alias("now")).join(sent.select(*key, F.struct(*values).alias("was")), list(key), "full")
    return pairs.where(~F.col("now").eqNullSafe(F.col("was"))).select(
        *key, F.coalesce("now", "was").alias("value"), F.col("was").isNotNull().alias("correction"), F.col("now").isNull().alias("void")
    ).select(*key, "value.*", "correction", "void")


COUNTER_ORDERS = {"ts": S.READING_ORDER, "received_at": ["received_at", "post_id"]}
#: What the stream can write besides readings; each output can be left out.
OUTPUTS = ("points", "commands", "quarantine", "counters_ts", "counters_received_at", "silences", "alerts")


def sinks(out: str, outputs: Sequence[str] = OUTPUTS):
    """Outputs of the sensor stream under ``out``; a repeated micro-batch replaces its first attempt."""
    made = {
        "points": lambda: BatchFolderSink(f"{out}/points", lambda df: S.sensor_points(_accepted(df)).select("line"), fmt="text"),
        "commands": lambda: BatchFolderSink(f"{out}/commands", _commands),
        "quarantine": lambda: BatchFolderSink(f"{out}/quarantine", lambda df: df.where("error IS NOT NULL").select(
            "post_id", "site", "device_id", "seq", "ts", "received_at", "error")),
        "silences": lambda: SilenceSink(out),
        "alerts": lambda: AlertSink(out),
    } | {f"counters_{time}": lambda t=time, o=order: CounterSink(out, t, o) for time, order in COUNTER_ORDERS.items()}
    write = fan_out(ReadingSink(out), *(made[name]() for name in outputs), Clock(out))
    return lambda batch, batch_id: write(changes(batch), batch_id)


def start_sensor_stream(posts: DataFrame, out: str, checkpoint: str, trigger: str = "3 seconds",
                        available_now: bool = False, outputs: Sequence[str] = OUTPUTS):
    writer = (sensor_stream(posts).writeStream.foreachBatch(sinks(out, outputs))
              .option("checkpointLocation", checkpoint).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_readings(spark: SparkSession, out: str) -> DataFrame:
    """All readings that a sensor stream has stored, with the running presence count of their site."""
    return _current(spark, out).join(read_counter(spark, out, "ts", "presences"), "post_id")


def read_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """Hourly series per site from all readings stored so far; late ones count in the hour they were measured."""
    return S.storeroom_series(_current(spark, out))


def read_presence(spark: SparkSession, out: str) -> DataFrame:
    """Every reading with the site's counter as shown on its arrival and as corrected by late readings."""
    shown = read_counter(spark, out, "received_at", "shown")
    readings = _current(spark, out).select("post_id", "site", "ts", "received_at")
    return readings.join(shown, "post_id").join(read_counter(spark, out, "ts", "presences"), "post_id")


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    """The dead-man alerts as last revised, without those that had no silence behind them."""
    return newest(read_batches(spark, f"{out}/silences", SILENCES), ["site", "last_seen"]).where("NOT void").drop("void", "batch_id")


def read_commands(spark: SparkSession, out: str) -> DataFrame:
    """The commands sent, each under the earliest post of its reading."""
    rows = read_batches(spark, f"{out}/commands", COMMANDS).drop("correction")
    return rows.join(_current(spark, out).select("post_id"), "post_id", "left_semi")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts sent by email and chat, each once and as last corrected."""
    email, chat = (read_batches(spark, f"{out}/alerts_{c}", ALERTS) for c in CHANNELS)
    rows = newest(email.unionByName(chat), ["site", "kind", "alert_time", "ref"]).where("NOT void").select(ALERT_COLUMNS)
    posts = _current(spark, out).select(F.col("post_id").alias("ref"))
    return rows.where("ref IS NULL").unionByName(rows.where("ref IS NOT NULL").join(posts, "ref", "left_semi"))
