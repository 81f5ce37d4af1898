"""Jobs over price ticks: validation, cross rates, rate points and keyed rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import ticks
from rivulet.session import work_path
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import jobs
from rivulet.streaming.sinks import read_keyed

RATE_ROW = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("tick_ts", T.TimestampType()),
    T.StructField("poller", T.StringType()), T.StructField("omg_eur", T.DoubleType()),
    T.StructField("omg_usd", T.DoubleType()), T.StructField("eur_usd", T.DoubleType()),
    T.StructField("usd_eur", T.DoubleType()), T.StructField("kafka_ts", T.TimestampType()),
])


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return ticks.distinct_records(read_table(spark, root, "tick_messages"))


def tick_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    parsed = ticks.parse_ticks(_messages(spark, root))
    return parsed.select(*ticks.RECORD_KEY, "tick_ts", "omg_eur", "omg_usd", "error", "raw")


def tick_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected price-tick records with the reason and the raw value, for inspection."""
    parsed = ticks.parse_ticks(_messages(spark, root))
    return parsed.filter(F.col("error").isNotNull()).select(*ticks.RECORD_KEY, "error", "raw")


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    rates = ticks.accepted_rates(_messages(spark, root))
    return rates.select(*ticks.RECORD_KEY, "tick_ts", "omg_eur", "omg_usd", "eur_usd", "usd_eur")


def rate_series_points(spark: SparkSession, root: str) -> DataFrame:
    return ticks.rate_points(ticks.accepted_rates(_messages(spark, root)))


def exchange_rate_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the tick topic through parsing and cross rates into both stores, then reads the keyed table."""
    out = out or work_path(spark, "exchange-rates")
    q = jobs.start_exchange_rates(stream_table(spark, root, "tick_messages"), out, f"{out}/_checkpoint",
                                  available_now=True)
    q.awaitTermination()
    table = read_keyed(spark, f"{out}/rates", RATE_ROW, ticks.RECORD_KEY)
    return table.drop("kafka_ts")


def rate_keyed_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams accepted rates into a table keyed by (poller, tick_ts); the latest broker time wins."""
    out = out or work_path(spark, "rate-table")

    def to_rows(df: DataFrame) -> DataFrame:
        return ticks.accepted_rates(df).select(*RATE_ROW.fieldNames())

    q = jobs.start_keyed(stream_table(spark, root, "tick_messages"), to_rows, out, f"{out}/_checkpoint",
                         available_now=True)
    q.awaitTermination()
    rows = read_keyed(spark, out, RATE_ROW, ticks.RECORD_KEY)
    return ticks.rate_keyed_table(rows)


def exchange_rate_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rate series of the dashboard.

    The stream keeps the keyed rate table; the series are read from it, so late
    ticks and rewritten ones count as they should.
    """
    return ticks.rate_series(rate_keyed_upsert(spark, root))


def market_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """One rate per minute and series for the whole market, so that one poller's outlier or outage does not show."""
    return ticks.market_rates(ticks.rate_keyed_table(ticks.accepted_rates(_messages(spark, root))))


# --- SQL statements of the same results (DuckDB dialect) ---

_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

TICK_PARSE_QUARANTINE_SQL = rf"""
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM tick_messages),
j AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj FROM m),
o AS (SELECT topic, kafka_partition, kafka_offset, value,
        json_type(value, '$.timestamp') AS t_type, json_extract_string(value, '$.timestamp') AS t_txt,
        json_type(value, '$.omg_eur') AS e_type, json_extract_string(value, '$.omg_eur') AS e_txt,
        json_type(value, '$.omg_usd') AS u_type, json_extract_string(value, '$.omg_usd') AS u_txt
      FROM j WHERE is_obj),
p AS (SELECT *,
        CASE WHEN t_type = 'VARCHAR' AND regexp_full_match(t_txt, '{_TIME_RE}')
             THEN TRY_CAST(t_txt || '+00' AS TIMESTAMPTZ) END AS ts,
        CASE WHEN e_type IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR') AND regexp_full_match(e_txt, '{_DECIMAL_RE}')
             AND isfinite(TRY_CAST(e_txt AS DOUBLE)) THEN TRY_CAST(e_txt AS DOUBLE) END AS eur,
        CASE WHEN u_type IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR') AND regexp_full_match(u_txt, '{_DECIMAL_RE}')
             AND isfinite(TRY_CAST(u_txt AS DOUBLE)) THEN TRY_CAST(u_txt AS DOUBLE) END AS usd
      FROM o),
e AS (SELECT *, CASE WHEN ts IS NULL THEN 'bad_time' WHEN eur IS NULL OR usd IS NULL THEN 'bad_price' END AS error
      FROM p)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN error IS NULL THEN ts END AS tick_ts,
       CASE WHEN error IS NULL THEN eur END AS omg_eur,
       CASE WHEN error IS NULL THEN usd END AS omg_usd,
       error, value AS raw
FROM e
UNION ALL
SELECT topic, kafka_partition, kafka_offset, NULL, NULL, NULL, 'bad_json', value FROM j WHERE NOT is_obj
"""

TICK_QUARANTINE_SQL = f"""
WITH q AS ({TICK_PARSE_QUARANTINE_SQL})
SELECT topic, kafka_partition, kafka_offset, error, raw FROM q WHERE error IS NOT NULL
"""

CROSS_RATES_SQL = f"""
WITH q AS ({TICK_PARSE_QUARANTINE_SQL})
SELECT topic, kafka_partition, kafka_offset, tick_ts, omg_eur, omg_usd,
       omg_usd / nullif(omg_eur, 0) AS eur_usd, omg_eur / nullif(omg_usd, 0) AS usd_eur
FROM q WHERE error IS NULL
"""

EXCHANGE_RATE_STREAM_SQL = f"""
WITH q AS ({TICK_PARSE_QUARANTINE_SQL}), m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM tick_messages)
SELECT q.topic, q.kafka_partition, q.kafka_offset, q.tick_ts, m.key AS poller, q.omg_eur, q.omg_usd,
       q.omg_usd / nullif(q.omg_eur, 0) AS eur_usd, q.omg_eur / nullif(q.omg_usd, 0) AS usd_eur
FROM q JOIN m USING (topic, kafka_partition, kafka_offset) WHERE q.error IS NULL
"""

RATE_KEYED_UPSERT_SQL = f"""
WITH q AS ({TICK_PARSE_QUARANTINE_SQL}), m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM tick_messages),
r AS (SELECT m.key AS poller, q.tick_ts, q.omg_eur, q.omg_usd,
             q.omg_usd / nullif(q.omg_eur, 0) AS eur_usd, q.omg_eur / nullif(q.omg_usd, 0) AS usd_eur,
             m.kafka_ts, m.kafka_partition, m.kafka_offset
      FROM q JOIN m USING (topic, kafka_partition, kafka_offset) WHERE q.error IS NULL)
SELECT poller, tick_ts, omg_eur, omg_usd, eur_usd, usd_eur, kafka_ts AS written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY poller, tick_ts ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM r) WHERE rn = 1
"""

SERIES_VALUES_SQL = f"""
WITH k AS ({RATE_KEYED_UPSERT_SQL})
SELECT poller, tick_ts, 'omgtoeur' AS series, omg_eur AS rate FROM k WHERE omg_eur IS NOT NULL
UNION ALL SELECT poller, tick_ts, 'omgtousd', omg_usd FROM k WHERE omg_usd IS NOT NULL
UNION ALL SELECT poller, tick_ts, 'eurtousd', eur_usd FROM k WHERE eur_usd IS NOT NULL
UNION ALL SELECT poller, tick_ts, 'usdtoeur', usd_eur FROM k WHERE usd_eur IS NOT NULL
"""

EXCHANGE_RATE_DASHBOARD_SQL = f"""
WITH v AS ({SERIES_VALUES_SQL})
SELECT poller, series, time_bucket(INTERVAL 1 HOUR, tick_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS ticks, arg_min(rate, tick_ts) AS first, arg_max(rate, tick_ts) AS last, min(rate) AS low,
       max(rate) AS high, avg(rate) AS mean
FROM v GROUP BY ALL
"""

MARKET_RATE_SERIES_SQL = f"""
WITH v AS MATERIALIZED ({SERIES_VALUES_SQL}),
m AS (SELECT DISTINCT series, time_bucket(INTERVAL 1 MINUTE, tick_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS minute FROM v),
l AS (SELECT series, minute, poller, arg_max(rate, tick_ts) AS rate, max(tick_ts) AS tick_ts
      FROM m JOIN v USING (series) WHERE tick_ts < minute + INTERVAL 1 MINUTE GROUP BY series, minute, poller)
SELECT series, minute, count(*) AS pollers, median(rate) AS rate, min(rate) AS low, max(rate) AS high,
       min(tick_ts) AS oldest_at
FROM l GROUP BY series, minute
"""
