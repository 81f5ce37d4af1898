import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.operators import sensors as S
from rivulet.plans import sensors as P


@pytest.mark.parametrize("job,sql", [
    (P.sensor_payload_parse, P.SENSOR_PAYLOAD_PARSE_SQL),
    (P.stored_readings, P.STORED_READINGS_SQL),
    (P.actuator_commands, P.ACTUATOR_COMMANDS_SQL),
    (P.humidity_alerts, P.HUMIDITY_ALERTS_SQL),
    (P.critical_temperature_alerts, P.CRITICAL_TEMPERATURE_ALERTS_SQL),
    (P.deadman_alerts, P.DEADMAN_ALERTS_SQL),
    (P.presence_surge_alerts, P.PRESENCE_SURGE_ALERTS_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _posts(spark, payloads, seqs=None):
    rows = []
    for i, p in enumerate(payloads):
        seq = seqs[i] if seqs else i
        rows.append((i, "s1", "d1", seq, f"2025-06-02 10:00:{i:02d}", f"2025-06-02 10:00:{i:02d}", p))
    df = spark.createDataFrame(rows, "post_id long, site string, device_id string, seq long, sampled_at string, "
                                     "received_at string, payload string")
    return df.withColumn("sampled_at", F.to_timestamp("sampled_at")).withColumn("received_at", F.to_timestamp("received_at"))


def test_parse_edge_cases(spark):
    payloads = ['{"temperature": 2.675, "pressure": "1013.456", "humidity": nan, "presence": "True"}',
                '{"temperature": null, "presencia": "True"}',
                '{"temperature": "abc", "presence": null, "presencia": "True"}',
                '{"temperature": 20.1234',
                '',
                '{"humidity": "nan", "presence": true}']
    got = {r.post_id: r for r in S.parse_payloads(_posts(spark, payloads)).collect()}
    assert got[0].temperature in (2.67, 2.68) and got[0].pressure == 1013.46 and got[0].humidity is None
    assert got[0].presence is True and got[0].error is None
    assert got[1].temperature is None and got[1].presence is True
    assert got[2].temperature is None and got[2].presence is False
    assert got[3].error == "bad_json" and got[4].error == "bad_json" and got[3].presence is False
    assert got[5].humidity is None and got[5].presence is False and got[5].error is None


def test_commands_and_bounds(spark):
    temps = [19.99, 20, 25, 25.004, 25.01]
    payloads = [f'{{"temperature": {t}, "humidity": 30, "presence": "False"}}' for t in temps]
    payloads.append('{"temperature": 26, "humidity": 46, "presence": "True"}')
    readings = S.accepted_readings(S.parse_payloads(_posts(spark, payloads)))
    got = sorted((r.post_id, r.command, r.rule) for r in S.actuator_commands(readings).collect())
    assert got == [(0, "L", 2), (4, "T", 1), (5, "H", 4), (5, "P", 3), (5, "T", 1)]


def test_alert_bounds(spark):
    hums = [19.99, 20, 60, 60.01]
    payloads = [f'{{"temperature": 30, "humidity": {h}}}' for h in hums] + ['{"temperature": 30.01, "humidity": 40}']
    readings = S.accepted_readings(S.parse_payloads(_posts(spark, payloads)))
    assert sorted(r.post_id for r in S.humidity_alerts(readings).collect()) == [0, 3]
    assert [r.post_id for r in S.critical_temperature_alerts(readings).collect()] == [4]


def test_retries_and_running_count(spark):
    payloads = ['{"presence": "True"}'] * 4
    # Posts 0 and 1 repeat one reading (same device and seq); post 3 has no seq.
    readings = S.accepted_readings(S.parse_payloads(_posts(spark, payloads, seqs=[7, 7, 8, None])))
    stored = S.stored_readings(readings)
    got = sorted((r.post_id, r.presences) for r in stored.collect())
    assert got == [(0, 1), (2, 2), (3, 3)]


def test_running_count_matches_plain_window_across_buckets(spark):
    rows = [(i % 3, i, (i * 7919) % 1000, (i * 31) % 5 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id long, t long, flag boolean")
    got = S.running_count(df, "k", ["t", "id"], "flag", "n", (F.col("t") / 37).cast("long"))
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w))
    a = sorted((r.id, r.n) for r in got.collect())
    b = sorted((r.id, r.n) for r in want.collect())
    assert a == b


def test_deadman_exact_hour_and_trailing(spark):
    times = ["2025-06-02 10:00:00", "2025-06-02 11:00:00", "2025-06-02 12:00:01", "2025-06-02 12:30:00"]
    rows = [("a", t) for t in times] + [("b", "2025-06-02 10:30:00")]
    r = spark.createDataFrame(rows, "site string, received_at string").withColumn("received_at", F.to_timestamp("received_at"))
    got = sorted((x.site, str(x.last_seen), str(x.alert_at)) for x in S.deadman_alerts(r).collect())
    assert got == [("a", "2025-06-02 11:00:00", "2025-06-02 12:00:00"),
                   ("b", "2025-06-02 10:30:00", "2025-06-02 11:30:00")]


def test_line_protocol_parses_back(spark, root):
    stored = {r.post_id: r for r in P.readings(spark, root).collect()}
    lines = P.sensor_line_protocol(spark, root).collect()
    assert len(lines) == len(stored)
    for row in lines[:2000]:
        src = stored[row.post_id]
        head, fields, ts = row.line.rsplit(" ", 2)
        assert head == "datos,localizacion=" + src.site.replace(" ", "\\ ").replace(",", "\\,").replace("=", "\\=")
        kv = {k: float(v) for k, v in (f.split("=") for f in fields.split(","))}
        want = {"temperature": src.temperature, "pressure": src.pressure, "humidity": src.humidity,
                "Detecciones": float(src.presences)}
        assert kv == {k: v for k, v in want.items() if v is not None}
        assert int(ts) % 1000 == 0


def test_excursions_against_sql(spark, root, duck):
    assert_same(P.storeroom_excursions(spark, root), duck, P.STOREROOM_EXCURSIONS_SQL)


def test_board_payloads_read_back(spark):
    # Made-up samples; the second lacks a temperature.
    samples = spark.createDataFrame([(1, 21.5, 101325.0, 40.0, 1.0), (2, None, 99000.0, 35.25, 0.0)],
                                    "post_id long, t double, p double, h double, m double")
    payload = S.encode_reading(*[F.col(c) for c in "tphm"])
    posts = samples.select("post_id", F.lit("s").alias("site"), F.lit("d").alias("device_id"),
                           F.col("post_id").alias("seq"), F.current_timestamp().alias("sampled_at"),
                           F.current_timestamp().alias("received_at"), payload.alias("payload"))
    assert [list(json.loads(r.payload)) for r in posts.collect()] == [["temperature", "pressure", "humidity",
                                                                       "presence"]] * 2
    rows = S.parse_payloads(posts).orderBy("post_id").select("temperature", "pressure", "humidity", "presence", "error")
    assert [tuple(r) for r in rows.collect()] == [(21.5, 1013.25, 40.0, True, None), (None, 990.0, 35.25, False, None)]


def test_overlapping_windows_and_spells(spark, root, duck):
    import random
    from collections import Counter
    rng = random.Random(6)
    base = 1_748_833_200.0  # a full hour
    times = [("a", base + rng.choice([0, 3590, 7195]) + rng.randrange(200) * rng.choice([1, 10]) / 2, rng.random() < 0.7) for _ in range(160)] + [("b", base, True)] * 3
    rows = [(i, s, t, p) for i, (s, t, p) in enumerate(times)]
    readings = spark.createDataFrame(rows, "post_id long, site string, t double, presence boolean").withColumn("ts", F.timestamp_micros((F.col("t") * 1_000_000).cast("long")))
    windows = Counter((s, int(t // 20) * 20 - back) for s, t, p in times if p for back in (0, 20, 40))
    got = {(r.site, int(r.window_start.timestamp())): r.presences for r in S.presence_surge_alerts(readings, 60, 2, 20).collect()}
    assert got == {k: n for k, n in windows.items() if n > 2}

    spells = []
    for site in "ab":
        seen = sorted((t, i) for i, s, t, p in rows if p and s == site)
        surges = [set(range(i, i + 3)) for i in range(len(seen) - 2) if seen[i + 2][0] - seen[i][0] < 60]
        while surges:
            spell = surges.pop(0)
            while surges and spell & surges[0]:
                spell |= surges.pop(0)
            spells.append((site, seen[min(spell)][0], seen[max(spell)][0], len(spell)))
    found = [(r.site, r.started_at.timestamp(), r.ended_at.timestamp(), r.presences) for r in S.presence_surge_spells(readings).collect()]
    assert len(spells) > 5 and sorted(found) == sorted(spells)
    assert_same(P.presence_surge_spells(spark, root), duck, P.PRESENCE_SURGE_SPELLS_SQL)
    assert_same(P.presence_surge_alerts(spark, root), duck, P.PRESENCE_SURGE_ALERTS_SQL)


def test_sudden_changes(spark, root, duck):
    assert_same(P.sudden_change_alerts(spark, root), duck, P.SUDDEN_CHANGE_ALERTS_SQL)
    import random
    rng = random.Random(3)
    base, level, made = 1_748_833_200, 2000, []
    for i in range(600):  # made-up hundredths of a degree, with jumps and ties in time, over two days
        level = rng.choice([level, level, level + rng.randrange(-300, 300), 2000, 2500])
        made.append((i, rng.choice(["a", None]), "d", base + 300 * rng.randrange(576), None if rng.random() < 0.1 else level / 100))
    readings = spark.createDataFrame(made, "post_id long, site string, device_id string, t long, temperature double").withColumn("ts", F.timestamp_seconds("t"))
    want = []
    for site in ("a", None):
        lasting, board = False, sorted((t, i, round(v * 100)) for i, s, _, t, v in made if s == site and v is not None)
        for t, i, v in board:
            moves = [v - w for u, _, w in board if t - 3600 <= u < t]
            change = max(moves, key=lambda m: (abs(m), m), default=0)
            if abs(change) > 500 and not lasting:
                want.append((i, change / 100))
            lasting = abs(change) > 500
    got = S.sudden_changes(readings, {"temperature": 5.0}).collect()
    assert len(want) > 20 and sorted((r.post_id, r.change) for r in got) == sorted(want)
