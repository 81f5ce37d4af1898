"""Jobs over shop sensor posts: parsing, stored readings, commands, alerts and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import sensors as S
from rivulet.session import work_path
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import sensors as SS


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_payloads(read_table(spark, root, "sensor_posts"))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, de-duplicated readings with their running presence count per site."""
    return S.stored_readings(S.accepted_readings(_parsed(spark, root)))


def sensor_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).drop("received_at")


def actuator_commands(spark: SparkSession, root: str) -> DataFrame:
    return S.actuator_commands(S.accepted_readings(_parsed(spark, root)))


def humidity_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.humidity_alerts(S.accepted_readings(_parsed(spark, root)))


def critical_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.critical_temperature_alerts(S.accepted_readings(_parsed(spark, root)))


def deadman_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.deadman_alerts(S.accepted_readings(_parsed(spark, root))).drop("gap_minutes")


def presence_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.presence_surge_alerts(S.accepted_readings(_parsed(spark, root)))


def presence_surge_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each site was crowded: spells with more than two presences within a minute, wherever it begins."""
    return S.presence_surge_spells(S.accepted_readings(_parsed(spark, root)))


def alert_table(spark: SparkSession, root: str) -> DataFrame:
    """The four store alerts computed as one batch job over the stored posts."""
    return S.alert_table(S.accepted_readings(_parsed(spark, root)))


def sensor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose payload was rejected, with the reason."""
    return _parsed(spark, root).filter("error IS NOT NULL").select("post_id", "site", "device_id", "received_at",
                                                                      "error")


def storeroom_excursions(spark: SparkSession, root: str) -> DataFrame:
    """When each storeroom board was too hot, cold, humid or dry, for how long and how badly."""
    return S.excursions(S.accepted_readings(_parsed(spark, root)))


def sudden_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for storeroom boards whose temperature or humidity jumps within an hour, as a door left open makes it."""
    return S.sudden_changes(S.accepted_readings(_parsed(spark, root)))


def sensor_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    return S.sensor_points(readings(spark, root))


# --- SQL statements of the same results (DuckDB dialect) ---

_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _measure_sql(name: str) -> str:
    t = f"json_extract_string(p, '$.{name}')"
    ty = f"json_type(p, '$.{name}')"
    return (f"CASE WHEN {ty} IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR') AND regexp_full_match({t}, '{_DECIMAL_RE}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN coalesce(CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DOUBLE), round(TRY_CAST({t} AS DOUBLE), 2)) END")


SENSOR_PAYLOAD_PARSE_SQL = rf"""
WITH d AS (SELECT DISTINCT ON (post_id) * FROM sensor_posts),
c AS (SELECT *, regexp_replace(payload, '(:\s*)[+-]?[nN][aA][nN](\s*[,}}])', '\1null\2', 'g') AS p0 FROM d),
j AS (SELECT *, coalesce(CASE WHEN json_valid(p0) THEN json_type(p0) = 'OBJECT' END, false) AS ok FROM c),
o AS (SELECT post_id, site, device_id, seq, coalesce(sampled_at, received_at) AS ts, received_at,
             {_measure_sql('temperature').replace('p,', 'p0,')} AS temperature,
             {_measure_sql('pressure').replace('p,', 'p0,')} AS pressure,
             {_measure_sql('humidity').replace('p,', 'p0,')} AS humidity,
             coalesce(CASE WHEN list_contains(json_keys(p0), 'presence')
                           THEN json_type(p0, '$.presence') = 'VARCHAR' AND json_extract_string(p0, '$.presence') = 'True'
                           ELSE json_type(p0, '$.presencia') = 'VARCHAR' AND json_extract_string(p0, '$.presencia') = 'True' END,
                      false) AS presence,
             CAST(NULL AS VARCHAR) AS error
      FROM j WHERE ok)
SELECT * FROM o
UNION ALL
SELECT post_id, site, device_id, seq, coalesce(sampled_at, received_at), received_at, NULL, NULL, NULL, false, 'bad_json'
FROM j WHERE NOT ok
"""

READINGS_SQL = f"""
WITH p AS ({SENSOR_PAYLOAD_PARSE_SQL}), a AS (SELECT * FROM p WHERE error IS NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, seq ORDER BY received_at, post_id) AS rn
                     FROM a WHERE seq IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT *, 1 FROM a WHERE seq IS NULL)
SELECT post_id, site, device_id, seq, ts, received_at, temperature, pressure, humidity, presence,
       CAST(sum(CAST(presence AS BIGINT)) OVER (PARTITION BY site ORDER BY ts, device_id, seq NULLS FIRST, post_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS presences
FROM k
"""

STORED_READINGS_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT post_id, site, device_id, seq, ts, temperature, pressure, humidity, presence, presences FROM r
"""

ACTUATOR_COMMANDS_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT post_id, site, ts, 'T' AS command, 1 AS rule FROM r WHERE temperature > 25
UNION ALL SELECT post_id, site, ts, 'L', 2 FROM r WHERE temperature < 20
UNION ALL SELECT post_id, site, ts, 'P', 3 FROM r WHERE presence
UNION ALL SELECT post_id, site, ts, 'H', 4 FROM r WHERE humidity > 45
"""

HUMIDITY_ALERTS_SQL = f"""
WITH r AS ({READINGS_SQL}) SELECT post_id, site, ts, humidity FROM r WHERE humidity < 20 OR humidity > 60
"""

CRITICAL_TEMPERATURE_ALERTS_SQL = f"""
WITH r AS ({READINGS_SQL}) SELECT post_id, site, ts, temperature FROM r WHERE temperature > 30
"""

DEADMAN_ALERTS_SQL = f"""
WITH r AS ({READINGS_SQL}), t AS (SELECT DISTINCT site, received_at FROM r),
e AS (SELECT max(received_at) AS as_of FROM r),
l AS (SELECT site, received_at, coalesce(lead(received_at) OVER (PARTITION BY site ORDER BY received_at), (SELECT as_of FROM e)) AS nxt FROM t)
SELECT site, received_at AS last_seen, received_at + INTERVAL 1 HOUR AS alert_at FROM l
WHERE nxt - received_at > INTERVAL 1 HOUR
"""

PRESENCE_SURGE_ALERTS_SQL = f"""
WITH r AS ({READINGS_SQL}),
w AS (SELECT site, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, presence FROM r)
SELECT site, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) FILTER (WHERE presence) AS presences
FROM w GROUP BY site, window_start HAVING count(*) FILTER (WHERE presence) > 2
"""


PRESENCE_SURGE_SPELLS_SQL = f"""
WITH r AS (SELECT site, ts, post_id FROM ({READINGS_SQL}) WHERE presence),
s AS (SELECT *, lead(ts, 2) OVER w - ts < INTERVAL 1 MINUTE AS surge FROM r WINDOW w AS (PARTITION BY site ORDER BY ts, post_id)),
j AS (SELECT *, coalesce(lag(surge) OVER w, false) OR coalesce(lag(surge, 2) OVER w, false) AS joined
      FROM s WINDOW w AS (PARTITION BY site ORDER BY ts, post_id)),
n AS (SELECT *, count(*) FILTER (WHERE NOT joined) OVER (PARTITION BY site ORDER BY ts, post_id ROWS UNBOUNDED PRECEDING) AS spell
      FROM j WHERE surge OR joined)
SELECT site, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS presences FROM n GROUP BY site, spell
"""

STOREROOM_EXCURSIONS_SQL = f"""
WITH r AS ({READINGS_SQL}),
m AS (SELECT *, 'hot' AS kind, temperature AS value, temperature > 25 AS breach FROM r
      UNION ALL SELECT *, 'cold', temperature, temperature < 20 FROM r
      UNION ALL SELECT *, 'humid', humidity, humidity > 60 FROM r
      UNION ALL SELECT *, 'dry', humidity, humidity < 20 FROM r),
n AS (SELECT *, count(*) FILTER (WHERE NOT breach) OVER (PARTITION BY site, device_id, kind ORDER BY ts, post_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
      FROM m WHERE value IS NOT NULL)
SELECT arg_min(post_id, (ts, post_id)) AS first_post_id, kind, site, device_id, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS readings,
       CASE WHEN kind IN ('hot', 'humid') THEN max(value) ELSE min(value) END AS worst
FROM n WHERE breach GROUP BY site, device_id, kind, spell
"""


SUDDEN_CHANGE_ALERTS_SQL = f"""
WITH r AS ({READINGS_SQL}),
m AS (SELECT post_id, site, device_id, ts, 'temperature' AS measure, temperature AS value, 5 AS most FROM r
      UNION ALL SELECT post_id, site, device_id, ts, 'humidity', humidity, 40 FROM r),
e AS (SELECT *, round(value - min(value) OVER w, 2) AS rise, round(value - max(value) OVER w, 2) AS fall
      FROM m WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY site, device_id, measure ORDER BY ts
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
c AS (SELECT *, CASE WHEN rise >= -fall THEN rise ELSE fall END AS change FROM e),
s AS (SELECT *, coalesce(abs(change) > most, false) AS sudden FROM c),
p AS (SELECT *, lag(sudden, 1, false) OVER (PARTITION BY site, device_id, measure ORDER BY ts, post_id) AS lasting FROM s)
SELECT post_id, measure, site, device_id, ts, value, change FROM p WHERE sudden AND NOT lasting
"""

STOREROOM_DASHBOARD_SQL = f"""
WITH r AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM ({READINGS_SQL})),
m AS (SELECT *, 'temperature' AS series, temperature AS value FROM r UNION ALL SELECT *, 'humidity', humidity FROM r
      UNION ALL SELECT *, 'pressure', pressure FROM r)
SELECT site, series, window_start, count(value) AS readings, min(value) AS low, max(value) AS high, avg(value) AS mean,
       arg_max(value, (ts, post_id)) FILTER (WHERE value IS NOT NULL) AS last, count(*) FILTER (WHERE presence) AS presences
FROM m GROUP BY site, series, window_start HAVING count(value) > 0
"""


# --- Streaming replays ---

def _replay(spark: SparkSession, root: str, *outputs: str) -> str:
    """Replay the posts table through the sensor stream, with these outputs, and return the folder that holds them."""
    out = work_path(spark, "sensor-stream")
    query = SS.start_sensor_stream(stream_table(spark, root, "sensor_posts"), out, f"{out}/_checkpoint",
                                   available_now=True, outputs=outputs)
    query.awaitTermination()
    return out


def sensor_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings after replaying the post stream (running presences per site)."""
    out = _replay(spark, root, "counters_ts", "points", "commands", "quarantine")
    return SS.read_readings(spark, out).drop("received_at")


def sensor_commands_stream(spark: SparkSession, root: str) -> DataFrame:
    """The actuator commands sent while replaying the post stream."""
    return SS.read_commands(spark, _replay(spark, root, "commands"))


def pharmacy_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """The alerts sent by email and chat while replaying the post stream."""
    return SS.read_alerts(spark, _replay(spark, root, "alerts"))


def live_presence_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its site's presence counter, as shown when it arrived and as late readings correct it."""
    return SS.read_presence(spark, _replay(spark, root, "counters_ts", "counters_received_at"))


def storeroom_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring dashboard's hourly series per storeroom, read from the stream's stored readings."""
    return SS.read_dashboard(spark, _replay(spark, root))


def silence_revision_stream(spark: SparkSession, root: str) -> DataFrame:
    """Dead-man alerts, taken back where late readings show that the boards had kept measuring."""
    return SS.read_silences(spark, _replay(spark, root, "silences"))


def silence_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The same revised alerts in one batch job over the stored posts."""
    return S.silence_revisions(S.accepted_readings(_parsed(spark, root)))


PHARMACY_ALERT_STREAM_SQL = f"""
WITH r AS ({READINGS_SQL}),
t AS (SELECT DISTINCT site, received_at FROM r),
e AS (SELECT max(received_at) AS as_of FROM r),
l AS (SELECT site, received_at, coalesce(lead(received_at) OVER (PARTITION BY site ORDER BY received_at), (SELECT as_of FROM e)) AS nxt FROM t),
w AS (SELECT site, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws, presence FROM r)
SELECT site, 'deadman' AS kind, 'email' AS channel, received_at + INTERVAL 1 HOUR AS alert_time,
       60.0 AS value, CAST(NULL AS BIGINT) AS ref
FROM l WHERE nxt - received_at > INTERVAL 1 HOUR
UNION ALL SELECT site, 'critical_temperature', 'email', ts, temperature, post_id FROM r WHERE temperature > 30
UNION ALL SELECT site, 'humidity', 'chat', ts, humidity, post_id FROM r WHERE humidity < 20 OR humidity > 60
UNION ALL SELECT site, 'presence_surge', 'chat', ws + INTERVAL 1 MINUTE, count(*) FILTER (WHERE presence), NULL
FROM w GROUP BY site, ws HAVING count(*) FILTER (WHERE presence) > 2
"""

SENSOR_COMMANDS_STREAM_SQL = ACTUATOR_COMMANDS_SQL
SENSOR_INGEST_STREAM_SQL = STORED_READINGS_SQL
ALERT_TABLE_SQL = PHARMACY_ALERT_STREAM_SQL

SENSOR_QUARANTINE_SQL = f"""
WITH p AS ({SENSOR_PAYLOAD_PARSE_SQL}) SELECT post_id, site, device_id, received_at, error FROM p WHERE error IS NOT NULL
"""


LIVE_PRESENCE_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT post_id, site, ts, received_at, presences,
       count(*) FILTER (WHERE presence) OVER (PARTITION BY site ORDER BY received_at, post_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shown
FROM r
"""

SILENCE_REVISIONS_SQL = f"""
WITH r AS ({READINGS_SQL}), t AS (SELECT DISTINCT site, received_at FROM r),
l AS (SELECT site, received_at AS last_seen, lead(received_at) OVER (PARTITION BY site ORDER BY received_at) AS resumed_at FROM t),
a AS (SELECT *, coalesce(resumed_at, (SELECT max(received_at) FROM r)) AS ended_at FROM l),
s AS (SELECT * FROM a WHERE ended_at - last_seen > INTERVAL 1 HOUR),
p AS (SELECT site, last_seen, last_seen AS seen, 0 AS n FROM s
      UNION ALL SELECT site, last_seen, ended_at, 0 FROM s
      UNION ALL SELECT s.site, last_seen, ts, 1 FROM s JOIN r ON r.site = s.site AND ts > last_seen AND ts < ended_at),
g AS (SELECT *, seen - lag(seen) OVER (PARTITION BY site, last_seen ORDER BY seen) AS gap FROM p),
w AS (SELECT site, last_seen, CAST(sum(n) AS BIGINT) AS readings, max(gap) <= INTERVAL 1 HOUR AS withdrawn FROM g GROUP BY ALL)
SELECT site, last_seen, last_seen + INTERVAL 1 HOUR AS alert_at, resumed_at, readings, withdrawn FROM s JOIN w USING (site, last_seen)
"""
