"""Price ticks from a message topic: validation with reasons, and cross rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.lineproto import point_line
from rivulet.operators.general import drop_copies
from rivulet.functions.parse import finite_number, is_json_object, naive_utc_time, parse_json_object

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
RATE_MEASUREMENT = "cambios-divisas"


# Name of each rate series in the time-series store, and the column that holds it.
SERIES = {"omgtoeur": "omg_eur", "omgtousd": "omg_usd", "eurtousd": "eur_usd", "usdtoeur": "usd_eur"}


def distinct_records(messages: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Redelivered copies of a record count once."""
    return drop_copies(messages, key)


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Typed ticks with ``error`` null when accepted, else the first failing check.

    Checks in order: 'bad_json' (not a JSON object), 'bad_time' (missing or
    not 'yyyy-MM-dd HH:mm:ss[.ffffff]'), 'bad_price' (a price missing, null
    or not a finite number). A zero price is accepted.
    """
    df = parse_json_object(messages, F.col("value"), ["timestamp", "omg_eur", "omg_usd"], "_j")
    ts = naive_utc_time(F.col("_j.timestamp"))
    eur = finite_number(F.col("_j.omg_eur"))
    usd = finite_number(F.col("_j.omg_usd"))
    error = (F.when(~is_json_object(F.col("_j")) | F.col("value").isNull(), F.lit("bad_json"))
             .when(ts.isNull(), F.lit("bad_time"))
             .when(eur.isNull() | usd.isNull(), F.lit("bad_price")))
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()
    return df.select(
        *[c for c in messages.columns if c != "value"],
        F.when(ok, ts).alias("tick_ts"),
        F.when(ok, eur).alias("omg_eur"),
        F.when(ok, usd).alias("omg_usd"),
        "error",
        F.col("value").alias("raw"),
    )


def cross_rates(ticks: DataFrame) -> DataFrame:
    """EUR-to-USD and USD-to-EUR from each tick's two coin prices; null on a zero divisor."""
    return ticks.withColumns({
        "eur_usd": F.try_divide(F.col("omg_usd"), F.col("omg_eur")),
        "usd_eur": F.try_divide(F.col("omg_eur"), F.col("omg_usd")),
    })


def accepted_rates(messages: DataFrame) -> DataFrame:
    """Accepted ticks with their cross rates, one row per record."""
    parsed = parse_ticks(messages)
    ok = parsed.filter(F.col("error").isNull())
    return cross_rates(ok).select(*RECORD_KEY, "tick_ts", F.col("key").alias("poller"), "kafka_ts",
                                  "omg_eur", "omg_usd", "eur_usd", "usd_eur")


def rate_points(rates: DataFrame) -> DataFrame:
    """One line-protocol point per tick with the four rate fields."""
    fields = {name: F.col(column) for name, column in SERIES.items()}
    return rates.select(*RECORD_KEY, point_line(RATE_MEASUREMENT, fields, F.col("tick_ts")).alias("line"))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Last-write-wins table: per key, the row with the greatest ``order`` tuple."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, "_w.*")


def series_values(rates: DataFrame) -> DataFrame:
    """One row per tick and series in which it has a rate: ``poller``, ``tick_ts``, ``series``, ``rate``."""
    named = F.array(*[F.struct(F.lit(name).alias("series"), F.col(column).alias("rate"))
                      for name, column in SERIES.items()])
    return rates.select("poller", "tick_ts", F.inline(named)).where("rate IS NOT NULL")


def rate_series(rates: DataFrame, window: str = "1 hour") -> DataFrame:
    """Keyed rates as the dashboard's four series: first, last, lowest, highest and mean rate per window.

    Needs one row per poller and tick time; missing rates are left out.
    """
    return (series_values(rates).groupBy("poller", "series", F.window("tick_ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.min_by("rate", "tick_ts").alias("first"),
                 F.max_by("rate", "tick_ts").alias("last"), F.min("rate").alias("low"), F.max("rate").alias("high"),
                 F.avg("rate").alias("mean"))
            .select("poller", "series", F.col("w.start").alias("window_start"), "ticks", "first", "last", "low",
                    "high", "mean"))


def market_rates(rates: DataFrame) -> DataFrame:
    """One market rate per series and minute with ticks: the median of every poller's latest rate.

    Needs one row per poller and tick time. A poller's rate holds until its next
    one, however long that takes. The minutes that have ticks are numbered, so a
    rate is repeated for those minutes only and not for the whole time between.
    """
    minute = F.date_trunc("minute", "tick_ts").alias("minute")
    latest = (series_values(rates).groupBy("series", "poller", minute)
              .agg(F.max_by("rate", "tick_ts").alias("rate"), F.max("tick_ts").alias("tick_ts")))
    in_series = Window.partitionBy("series")
    minutes = latest.select("series", "minute").distinct().select(
        "series", "minute", F.row_number().over(in_series.orderBy("minute")).alias("number"),
        F.count(F.lit(1)).over(in_series).alias("last"))
    replaced = F.lead("number").over(Window.partitionBy("series", "poller").orderBy("number"))
    held = latest.join(minutes, ["series", "minute"]).withColumn("until", F.coalesce(replaced - 1, F.col("last")))
    return (held.select("series", "rate", "tick_ts", F.explode(F.sequence(F.col("number").cast("long"), "until")).alias("number"))
            .groupBy("series", "number")
            .agg(F.count(F.lit(1)).alias("pollers"), F.median("rate").alias("rate"), F.min("rate").alias("low"),
                 F.max("rate").alias("high"), F.min("tick_ts").alias("oldest_at"))
            .join(minutes, ["series", "number"])
            .select("series", "minute", "pollers", "rate", "low", "high", "oldest_at"))


def rate_keyed_table(rates: DataFrame) -> DataFrame:
    """Rates keyed by (poller, tick_ts); the record with the greatest broker time wins."""
    latest = latest_per_key(rates.select("poller", "tick_ts", "omg_eur", "omg_usd", "eur_usd", "usd_eur",
                                         "kafka_ts", "kafka_partition", "kafka_offset"),
                            ["poller", "tick_ts"], ["kafka_ts", "kafka_partition", "kafka_offset"])
    return latest.select("poller", "tick_ts", "omg_eur", "omg_usd", "eur_usd", "usd_eur",
                         F.col("kafka_ts").alias("written_at"))
