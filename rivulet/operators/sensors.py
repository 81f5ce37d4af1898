"""Shop sensor monitoring: payload parsing, reading de-duplication, running
presence counts, actuator commands and the four store alerts.

Hot sites are expected (one site may send a large share of all posts), so
ordered computations per site are split into time buckets: an exact
running count or "next time" per site is computed inside each
(site, bucket) and stitched together through a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.lineproto import point_line
from rivulet.operators.general import drop_copies
from rivulet.functions.parse import finite_number, is_json_object, parse_json_object

MEASURES = ["temperature", "pressure", "humidity"]
READING_ORDER = ["ts", "device_id", "seq", "post_id"]
SENSOR_MEASUREMENT = "datos"


def round_measure(text: Column, digits: int = 2) -> Column:
    """A numeric text rounded half away from zero on its decimal form; null when not a finite number."""
    value = finite_number(text)
    exact = F.round(text.try_cast("decimal(38,18)"), digits).cast("double")
    return F.when(value.isNotNull(), F.coalesce(exact, F.round(value, digits)))


def parse_payloads(posts: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per distinct post: rounded measures, a presence flag and ``error``.

    ``error`` is 'bad_json' when the payload is not a JSON object. A bare
    ``nan`` is read as a missing value, not as a broken payload. Presence is
    true only for the string 'True' under 'presence', or under 'presencia'
    when 'presence' is absent. ``dedup=False`` leaves replayed posts in (a
    stream drops them in its own state instead of an unbounded dedup).
    """
    if dedup:
        posts = drop_copies(posts, ["post_id"])
    text = F.regexp_replace(F.col("payload"), r"(?i)(:\s*)[+-]?nan(?=\s*[,}])", "$1null")
    df = parse_json_object(posts, text, MEASURES + ["presence", "presencia"], "_j")
    df = df.withColumn("_keys", F.json_object_keys(text))
    ok = is_json_object(F.col("_j")) & F.col("payload").isNotNull()
    has_presence = F.coalesce(F.array_contains("_keys", "presence"), F.lit(False))
    flag = F.when(has_presence, F.col("_j.presence")).otherwise(F.col("_j.presencia"))
    measures = {m: F.when(ok, round_measure(F.col(f"_j.{m}"))) for m in MEASURES}
    return df.select(
        "post_id", "site", "device_id", "seq",
        F.coalesce("sampled_at", "received_at").alias("ts"), "received_at",
        *[v.alias(k) for k, v in measures.items()],
        (ok & F.coalesce(flag == F.lit("True"), F.lit(False))).alias("presence"),
        F.when(~ok, F.lit("bad_json")).alias("error"),
    )


def accepted_readings(parsed: DataFrame) -> DataFrame:
    """Accepted posts, one per reading: rows sharing device and a non-null seq collapse to the
    earliest arrival (then the smallest post id); rows without seq stay as they are.

    A first-row-per-group window: Spark limits each group to one row before
    the shuffle as well as after it, so retries cost almost nothing to drop.
    """
    ok = parsed.filter(F.col("error").isNull()).drop("error") if "error" in parsed.columns else parsed
    own = F.when(F.col("seq").isNull(), F.col("post_id"))
    first = Window.partitionBy("device_id", "seq", own).orderBy("received_at", "post_id")
    return ok.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")


def running_count(df: DataFrame, key: str, order: Sequence[str], flag: str, out: str,
                  bucket: Column) -> DataFrame:
    """Per ``key``, the number of rows with ``flag`` true up to and including each row in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of
    the first order column). Each (key, bucket) is counted on its own; the
    small per-bucket totals give each bucket's starting offset, so no single
    task has to hold a whole hot key.
    """
    df = df.withColumn("_b", bucket)
    totals = df.groupBy(key, "_b").agg(F.count_if(F.col(flag)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = df.withColumn("_c", F.sum(F.col(flag).cast("long")).over(within))
    return (counted.join(offsets, [key, "_b"])
            .withColumn(out, (F.col("_off") + F.col("_c")).cast("bigint"))
            .drop("_b", "_c", "_off"))


def stored_readings(readings: DataFrame, bucket_unit: str = "minute") -> DataFrame:
    """Readings with ``presences``: the site's presence count up to and including each reading."""
    counted = running_count(readings, "site", READING_ORDER, "presence", "presences",
                            F.date_trunc(bucket_unit, F.col("ts")))
    return counted.select("post_id", "site", "device_id", "seq", "ts", "received_at", *MEASURES,
                          "presence", "presences")


def actuator_commands(readings: DataFrame, hot: float = 25, cold: float = 20, humid: float = 45) -> DataFrame:
    """Commands fired by each reading: T (hot), L (cold), P (presence), H (humid); strict bounds."""
    rules = [
        (F.col("temperature") > F.lit(hot), "T"),
        (F.col("temperature") < F.lit(cold), "L"),
        (F.col("presence"), "P"),
        (F.col("humidity") > F.lit(humid), "H"),
    ]
    fired = F.array(*[F.when(cond, F.struct(F.lit(cmd).alias("command"), F.lit(i + 1).alias("rule")))
                      for i, (cond, cmd) in enumerate(rules)])
    return (readings.select("post_id", "site", "ts", F.explode(F.array_compact(fired)).alias("c"))
            .select("post_id", "site", "ts", "c.command", "c.rule"))


def humidity_alerts(readings: DataFrame, low: float = 20, high: float = 60) -> DataFrame:
    h = F.col("humidity")
    return readings.filter((h < F.lit(low)) | (h > F.lit(high))).select("post_id", "site", "ts", "humidity")


def critical_temperature_alerts(readings: DataFrame, limit: float = 30) -> DataFrame:
    return readings.filter(F.col("temperature") > F.lit(limit)).select("post_id", "site", "ts", "temperature")


def next_time(times: DataFrame, key: str, time: str, out: str, bucket_unit: str = "minute") -> DataFrame:
    """For each (key, time), the next greater time of the same key (null for the last).

    Computed within (key, bucket) and, for a bucket's last row, from the
    first time of the key's next non-empty bucket, so hot keys are split.
    """
    t = times.withColumn("_b", F.date_trunc(bucket_unit, F.col(time)))
    firsts = t.groupBy(key, "_b").agg(F.min(time).alias("_first"))
    nxt = Window.partitionBy(key).orderBy("_b")
    firsts = firsts.select(key, "_b", F.lead("_first").over(nxt).alias("_next_bucket_first"))
    inner = Window.partitionBy(key, "_b").orderBy(time)
    t = t.withColumn("_lead", F.lead(time).over(inner))
    return (t.join(firsts, [key, "_b"])
            .withColumn(out, F.coalesce("_lead", "_next_bucket_first"))
            .drop("_b", "_lead", "_next_bucket_first"))


def silences(readings: DataFrame, silence_seconds: int = 3600, as_of: Column | None = None) -> DataFrame:
    """Every silence longer than ``silence_seconds`` between a site's arrivals (``received_at``).

    The last arrival is compared with ``as_of`` (default: the latest arrival
    over all sites). Exactly the silence does not count. ``resumed_at`` is the
    arrival that ends it, null if none does; ``ended_at`` is then ``as_of``.
    """
    times = readings.select("site", "received_at").distinct()
    if as_of is None:
        end = readings.agg(F.max("received_at").alias("_as_of"))
    else:
        end = readings.sparkSession.range(1).select(as_of.cast("timestamp").alias("_as_of"))
    linked = next_time(times, "site", "received_at", "resumed_at")
    # ``end`` is a one-row aggregate: attach it by a constant key.
    linked = linked.withColumn("_k", F.lit(1)).join(F.broadcast(end.withColumn("_k", F.lit(1))), "_k").drop("_k")
    silent = linked.select("site", F.col("received_at").alias("last_seen"), "resumed_at",
                           F.coalesce("resumed_at", "_as_of").alias("ended_at"))
    return silent.filter(_micros("ended_at") - _micros("last_seen") > F.lit(silence_seconds * 1_000_000))


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time))


def _alert_at(silence_seconds: int) -> Column:
    return (F.col("last_seen") + F.make_interval(secs=F.lit(silence_seconds))).alias("alert_at")


def deadman_alerts(readings: DataFrame, silence_seconds: int = 3600, as_of: Column | None = None) -> DataFrame:
    """One alert per silence (see ``silences``); ``gap_minutes`` is the length of the silence."""
    gap = _micros("ended_at") - _micros("last_seen")
    return silences(readings, silence_seconds, as_of).select(
        "site", "last_seen", _alert_at(silence_seconds), (gap / F.lit(60_000_000.0)).alias("gap_minutes"))


def silence_revisions(readings: DataFrame, silence_seconds: int = 3600, as_of: Column | None = None) -> DataFrame:
    """Dead-man alerts, each with what late readings say about it.

    ``readings`` counts those measured within the silence, which arrived late.
    The alert is ``withdrawn`` if they leave no gap longer than the silence.

    Time is cut into steps as long as the silence. No gap that matters fits
    into one step, so the readings of a site are first summed up by step, and
    a busy site is neither gathered in one task nor joined row by row twice.
    """
    span = F.lit(silence_seconds * 1_000_000)
    step = lambda time: F.floor(_micros(time) / span)
    alerts = silences(readings, silence_seconds, as_of)
    steps = alerts.select("site", "last_seen", "ended_at", F.explode(F.sequence(step("last_seen"), step("ended_at"))).alias("step"))
    late = (readings.select("site", "ts", step("ts").alias("step")).join(steps, ["site", "step"])
            .where("ts > last_seen AND ts < ended_at")
            .groupBy("site", "last_seen", "ended_at", "step")
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
            .groupBy("site", "last_seen", "ended_at")
            .agg(F.sum("n").alias("readings"), F.array_sort(F.collect_list(F.struct("first", "last"))).alias("seen")))
    before = F.concat(F.array("last_seen"), F.col("seen.last"))
    after = F.concat(F.col("seen.first"), F.array("ended_at"))
    gaps = F.zip_with(before, after, lambda a, b: F.unix_micros(b) - F.unix_micros(a))
    late = late.select("site", "last_seen", "readings", F.forall(gaps, lambda gap: gap <= span).alias("withdrawn"))
    return alerts.join(late, ["site", "last_seen"], "left").select(
        "site", "last_seen", _alert_at(silence_seconds), "resumed_at",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))


def presence_surge_alerts(readings: DataFrame, window: int = 60, delta: int = 2, slide: int | None = None) -> DataFrame:
    """Sites with more than ``delta`` presence readings in one window of ``window`` seconds (epoch-aligned).

    A window begins every ``slide`` seconds, by default when the last one ends.
    Readings are counted once per slide, and overlapping windows add up the
    counts that they share; ``slide`` has to divide ``window``.
    """
    slide = slide or window
    if window % slide:
        raise ValueError("the window must be a multiple of the slide")
    pane = F.floor(_micros("ts") / F.lit(slide * 1_000_000))
    panes = readings.where("presence").groupBy("site", pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    covering = F.sequence(F.col("pane") - (window // slide - 1), F.col("pane"))
    counts = panes.select("site", F.explode(covering).alias("first"), "n").groupBy("site", "first").agg(F.sum("n").alias("presences"))
    start = F.timestamp_seconds(F.col("first") * slide)
    return counts.filter(F.col("presences") > delta).select(
        "site", start.alias("window_start"), (start + F.make_interval(secs=F.lit(window))).alias("window_end"), "presences")


def presence_surge_spells(readings: DataFrame, window: int = 60, delta: int = 2) -> DataFrame:
    """Spells in which more than ``delta`` presences fell within ``window`` seconds, wherever these begin.

    Surges that share a reading are one spell. Whether a reading begins a surge
    shows from the next ``window`` seconds. So readings are handled hour by hour,
    with those around as context, and a busy site is split over tasks.
    """
    hour, span = F.lit(3_600_000_000), window * 1_000_000
    edge = lambda micros: F.floor((F.col("at") + micros) / hour)
    seen = readings.where("presence").select("post_id", "site", "ts", _micros("ts").alias("at"))
    near = seen.withColumn("own", edge(0)).withColumn("hour", F.explode(F.array_distinct(F.array(edge(-span), edge(0), edge(span)))))
    order = Window.partitionBy("site", "hour").orderBy("at", "post_id")
    near = near.withColumn("surge", F.coalesce(F.lead("at", delta).over(order) - F.col("at") < span, F.lit(False)))
    before = F.coalesce(F.max("surge").over(order.rowsBetween(-delta, -1)), F.lit(False))
    held = near.withColumn("joined", before).where("hour = own AND (surge OR joined)").withColumn("starts", ~F.col("joined"))
    spells = running_count(held, "site", ["at", "post_id"], "starts", "spell", F.col("own"))
    return spells.groupBy("site", "spell").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("presences")).drop("spell")


def excursions(readings: DataFrame, warm: float = 25, cold: float = 20, humid: float = 60,
               dry: float = 20) -> DataFrame:
    """Spells in which a board measured beyond a bound, one row per spell and kind of breach.

    A spell is a longest run of consecutive readings in breach; readings that
    lack the measure neither extend nor end it. Readings of one spell share the
    number of readings within bounds before them, which ``running_count`` finds
    hour by hour, so a busy board is split over tasks.
    """
    t, h = F.col("temperature"), F.col("humidity")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value"), inside.alias("inside"))
                      for kind, value, inside in (("hot", t, t <= warm), ("cold", t, t >= cold),
                                                  ("humid", h, h <= humid), ("dry", h, h >= dry))])
    measured = (readings.select("post_id", "site", "device_id", "ts", F.inline(kinds)).where("value IS NOT NULL")
                .withColumn("board", F.struct("site", "device_id", "kind")))
    numbered = running_count(measured, "board", ["ts", "post_id"], "inside", "spell", F.date_trunc("hour", F.col("ts")))
    worst = F.when(F.col("kind").isin("hot", "humid"), F.max("value")).otherwise(F.min("value"))
    return (numbered.where("NOT inside").groupBy("site", "device_id", "kind", "spell")
            .agg(F.min(F.struct("ts", "post_id")).alias("first"), F.max("ts").alias("ended_at"),
                 F.count(F.lit(1)).alias("readings"), worst.alias("worst"))
            .select(F.col("first.post_id").alias("first_post_id"), "kind", "site", "device_id",
                    F.col("first.ts").alias("started_at"), "ended_at", "readings", "worst"))


#: How far a measure may move within an hour: the widths of the allowed ranges.
SUDDEN_LIMITS = {"temperature": 5.0, "humidity": 40.0}


def sudden_changes(readings: DataFrame, limits: dict[str, float] | None = None, within: int = 3600) -> DataFrame:
    """Readings at which a board's measure begins to differ from a recent one by more than its limit.

    A reading is compared with the lowest and the highest value of the same board
    in the ``within`` seconds before it; of an equal rise and fall the rise counts.
    A disturbance that lasts gives one row, at its first reading.

    Whether a reading is the first shows from twice that time. So readings are
    handled in blocks of time, with those shortly before each block as context,
    and a busy board is split over tasks.
    """
    span = within * 1_000_000
    block = lambda micros: F.floor((F.col("at") + micros) / F.lit(8 * span))
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"), F.lit(float(limit)).alias("limit"))
                         for name, limit in (limits or SUDDEN_LIMITS).items()])
    measured = (readings.select("post_id", "site", "device_id", "ts", _micros("ts").alias("at"), F.inline(measures))
                .where("value IS NOT NULL").withColumn("own", block(0))
                .withColumn("block", F.explode(F.array_distinct(F.array(block(0), block(2 * span))))))
    board = Window.partitionBy("site", "device_id", "measure", "block")
    recent = board.orderBy("at").rangeBetween(-span, -1)
    rise, fall = (F.round(F.col("value") - edge("value").over(recent), 2) for edge in (F.min, F.max))
    compared = measured.withColumns({"rise": rise, "fall": fall}).withColumn(
        "change", F.when(F.col("rise") >= -F.col("fall"), F.col("rise")).otherwise(F.col("fall")))
    judged = compared.withColumn("sudden", F.coalesce(F.abs("change") > F.col("limit"), F.lit(False)))
    begun = judged.withColumn("lasting", F.lag("sudden", 1, False).over(board.orderBy("at", "post_id")))
    return begun.where("block = own AND sudden AND NOT lasting").select(
        "post_id", "measure", "site", "device_id", "ts", "value", "change")


def storeroom_series(readings: DataFrame, window: str = "1 hour") -> DataFrame:
    """The dashboard's series per site: lowest, highest, mean and last measure of each window, and its presences.

    A site's presences count in all series of the window, also those of readings
    that lack the measure. One aggregate over the readings gives all series.
    """
    def summary(name: str) -> Column:
        value = F.col(name)
        last = F.max(F.when(value.isNotNull(), F.struct("ts", "post_id", value.alias("value"))))
        return F.struct(F.lit(name).alias("series"), F.count(value).alias("readings"), F.min(value).alias("low"),
                        F.max(value).alias("high"), F.avg(value).alias("mean"), last["value"].alias("last"))

    hourly = readings.groupBy("site", F.window("ts", window).alias("w")).agg(
        F.array(*[summary(name) for name in ("temperature", "humidity", "pressure")]).alias("series"),
        F.count_if("presence").alias("presences"))
    return (hourly.select("site", F.col("w.start").alias("window_start"), "presences", F.inline("series")).where("readings > 0")
            .select("site", "series", "window_start", "readings", "low", "high", "mean", "last", "presences"))


def deadman_table(readings: DataFrame, silence_seconds: int = 3600, as_of: Column | None = None) -> DataFrame:
    """Silences as email alerts; ``value`` is the minutes of silence when the alert is due."""
    return deadman_alerts(readings, silence_seconds, as_of).select(
        "site", F.lit("deadman").alias("kind"), F.lit("email").alias("channel"),
        F.col("alert_at").alias("alert_time"), F.lit(silence_seconds / 60).alias("value"),
        F.lit(None).cast("bigint").alias("ref"))


def limit_table(readings: DataFrame) -> DataFrame:
    """Readings beyond the temperature limit (email) or outside the humidity range (chat) as alerts."""
    temp = critical_temperature_alerts(readings).select(
        "site", F.lit("critical_temperature").alias("kind"), F.lit("email").alias("channel"),
        F.col("ts").alias("alert_time"), F.col("temperature").alias("value"), F.col("post_id").alias("ref"))
    hum = humidity_alerts(readings).select(
        "site", F.lit("humidity").alias("kind"), F.lit("chat").alias("channel"),
        F.col("ts").alias("alert_time"), F.col("humidity").alias("value"), F.col("post_id").alias("ref"))
    return temp.unionByName(hum)


def surge_table(readings: DataFrame) -> DataFrame:
    """Minutes with many presences as chat alerts."""
    return presence_surge_alerts(readings).select(
        "site", F.lit("presence_surge").alias("kind"), F.lit("chat").alias("channel"),
        F.col("window_end").alias("alert_time"), F.col("presences").cast("double").alias("value"),
        F.lit(None).cast("bigint").alias("ref"))


def alert_table(readings: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The four store alerts in one table, routed to 'email' or 'chat'."""
    return (deadman_table(readings, as_of=as_of).unionByName(limit_table(readings))
            .unionByName(surge_table(readings)))


def sensor_points(stored: DataFrame) -> DataFrame:
    """One line-protocol point per stored reading, tagged with its site.

    Readings without a running count give points without that field; the store
    merges it in when a point of the same site and time brings it later.
    """
    fields = {"temperature": F.col("temperature"), "pressure": F.col("pressure"), "humidity": F.col("humidity")}
    if "presences" in stored.columns:
        fields["Detecciones"] = F.col("presences")
    line = point_line(SENSOR_MEASUREMENT, fields, F.col("ts"), tags={"localizacion": F.col("site")})
    return stored.select("post_id", line.alias("line"))


def encode_reading(temperature: Column, pressure_pa: Column, humidity: Column, motion: Column,
                   motion_threshold: float = 0.5) -> Column:
    """The JSON a shop board posts: pressure in hPa and presence as 'True'/'False'.

    A missing measure is written as null.
    """
    presence = F.when(motion > F.lit(motion_threshold), F.lit("True")).otherwise(F.lit("False"))
    return F.to_json(F.struct(temperature.alias("temperature"), (pressure_pa / 100).alias("pressure"),
                              humidity.alias("humidity"), presence.alias("presence")), {"ignoreNullFields": "false"})
