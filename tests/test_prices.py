import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.operators import ticks
from rivulet.plans import prices as P
from rivulet.plans import sensors as sensor_plans
from rivulet.streaming.jobs import read_topic_archive, start_topic_archive


@pytest.mark.parametrize("job,sql", [
    (P.tick_parse_quarantine, P.TICK_PARSE_QUARANTINE_SQL),
    (P.cross_rates, P.CROSS_RATES_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql, digits=12)


def test_streams_against_sql(spark, root, duck):
    assert_same(P.exchange_rate_stream(spark, root), duck, P.EXCHANGE_RATE_STREAM_SQL, digits=12)
    assert_same(P.rate_keyed_upsert(spark, root), duck, P.RATE_KEYED_UPSERT_SQL, digits=12)


def _msgs(spark, values):
    rows = [("p", v, "price-ticks", 0, i, "2025-06-02 00:00:00") for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "key string, value string, topic string, kafka_partition int, "
                                        "kafka_offset long, kafka_ts string")
            .withColumn("kafka_ts", F.to_timestamp("kafka_ts")))


def test_edge_cases(spark):
    values = ['{"timestamp": "2025-06-02 10:00:00", "omg_eur": 4, "omg_usd": 5}',
              '{"timestamp": "2025-06-02 10:00:01.5", "omg_eur": "4.5", "omg_usd": 2}',
              '{"timestamp": "2025-06-02 10:00:02", "omg_eur": 0, "omg_usd": 2}',
              '{"timestamp": "2025-06-02T10:00:03Z", "omg_eur": 1, "omg_usd": 2}',
              '{"timestamp": "2025-06-02 10:00:04", "omg_eur": null, "omg_usd": 2}',
              '{"timestamp": "2025-06-02 10:00:05", "omg_eur": "abc", "omg_usd": 2}',
              '{"omg_eur": 1, "omg_usd": 2}',
              '{"timestamp": "2025-06-02 10:00:0',
              '[1, 2]', None]
    got = {r.kafka_offset: r for r in ticks.parse_ticks(_msgs(spark, values)).collect()}
    assert [got[i].error for i in range(10)] == [None, None, None, "bad_time", "bad_price", "bad_price",
                                                 "bad_time", "bad_json", "bad_json", "bad_json"]
    assert got[1].omg_eur == 4.5 and got[1].tick_ts.microsecond == 500000
    rates = {r.kafka_offset: r for r in ticks.accepted_rates(_msgs(spark, values)).collect()}
    assert rates[0].eur_usd == 1.25 and rates[0].usd_eur == 0.8
    assert rates[2].eur_usd is None and rates[2].usd_eur == 0.0


def test_points_parse_back(spark, root):
    lines = P.rate_series_points(spark, root)
    rates = {(r.kafka_partition, r.kafka_offset): r for r in P.cross_rates(spark, root).collect()}
    n = 0
    for r in lines.collect():
        head, fields, ts = r.line.split(" ")
        assert head == "cambios-divisas"
        kv = dict(f.split("=") for f in fields.split(","))
        src = rates[(r.kafka_partition, r.kafka_offset)]
        want = {"omgtoeur": src.omg_eur, "omgtousd": src.omg_usd, "eurtousd": src.eur_usd, "usdtoeur": src.usd_eur}
        assert {k: float(v) for k, v in kv.items()} == {k: v for k, v in want.items() if v is not None}
        assert list(kv) == [k for k in ["omgtoeur", "omgtousd", "eurtousd", "usdtoeur"] if want[k] is not None]
        assert int(ts) == int(src.tick_ts.timestamp() * 1_000_000) * 1000 or abs(int(ts) - src.tick_ts.timestamp() * 1e9) < 1000
        n += 1
    assert n == len(rates)


def test_stream_replay_gives_same_table(spark, tmp_path, root):
    from rivulet.sources.tables import read_table
    msgs = read_table(spark, root, "tick_messages")
    src = tmp_path / "src"
    # Three files delivered in three batches, the last one repeating the first (a redelivery).
    parts = msgs.randomSplit([1.0, 1.0], seed=3)
    parts[0].write.parquet(str(src / "tick_messages.parquet" / "a"))
    parts[1].write.parquet(str(src / "tick_messages.parquet" / "b"))
    parts[0].write.parquet(str(src / "tick_messages.parquet" / "c"))
    spark.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "1")
    from rivulet.sources.tables import stream_table
    from rivulet.streaming import jobs
    from rivulet.streaming.sinks import read_keyed
    out = str(tmp_path / "out")
    s = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(str(src / "tick_messages.parquet"))
    q = jobs.start_exchange_rates(s, out, out + "/_ck", available_now=True)
    q.awaitTermination()
    # A restart with nothing new changes nothing.
    q = jobs.start_exchange_rates(s, out, out + "/_ck", available_now=True)
    q.awaitTermination()
    table = read_keyed(spark, out + "/rates", P.RATE_ROW, ticks.RECORD_KEY).drop("kafka_ts")
    expect = P.cross_rates(spark, root)
    got = sorted(tuple(r) for r in table.select(*expect.columns).collect())
    want = sorted(tuple(r) for r in expect.collect())
    assert got == want


def test_tick_quarantine_against_sql(spark, root, duck):
    assert_same(P.tick_quarantine(spark, root), duck, P.TICK_QUARANTINE_SQL)


def test_dashboard_against_sql(spark, root, duck):
    assert_same(P.exchange_rate_dashboard(spark, root), duck, P.EXCHANGE_RATE_DASHBOARD_SQL)


def test_market_rates(spark, root, duck):
    assert_same(P.market_rate_series(spark, root), duck, P.MARKET_RATE_SERIES_SQL, digits=9)
    # Made-up rates: a poller without a name, one that falls silent for years and one with a single price.
    made = [("a", "1999-01-01 00:00:10", 1.0, 9.0), ("a", "1999-01-01 00:00:50", 2.0, None),
            (None, "2025-06-02 10:00:00", 6.0, None), ("b", "2025-06-02 10:01:59", 4.0, None)]
    rates = spark.createDataFrame(made, "poller string, t string, omg_eur double, omg_usd double").select(
        "poller", F.to_timestamp("t").alias("tick_ts"), "omg_eur", "omg_usd",
        F.lit(None).cast("double").alias("eur_usd"), F.lit(None).cast("double").alias("usd_eur"))
    rows = ticks.market_rates(rates).orderBy("series", "minute").collect()
    assert [(r.series, r.minute.minute, r.pollers, r.rate, r.low, r.high, r.oldest_at.year) for r in rows] == [
        ("omgtoeur", 0, 1, 2.0, 2.0, 2.0, 1999), ("omgtoeur", 0, 2, 4.0, 2.0, 6.0, 1999),
        ("omgtoeur", 1, 3, 4.0, 2.0, 6.0, 1999), ("omgtousd", 0, 1, 9.0, 9.0, 9.0, 1999)]
    assert ticks.market_rates(rates.limit(0)).count() == 0


def test_archive_keeps_every_record_once(spark, tmp_path):
    time = datetime.datetime(2025, 6, 2)
    # Made-up records: a redelivery, a tombstone, an empty text and one place taken by both feeds.
    made = [("a", 0, 0, time, b"k", " Ж ".encode(), 0), ("a", 0, 0, time, b"k", " Ж ".encode(), 0),
            ("a", 0, 1, time, None, None, 0), ("a", 0, 2, time, b"", b"", 1),
            ("a", 0, 3, time, b"k", b"second", 1), ("a", 0, 3, time, b"k", b"first", 0)]
    schema = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, key binary, value binary, "
              "feed int")
    records = spark.createDataFrame(made, schema)
    records.write.parquet(str(tmp_path / "in"))
    for _ in range(2):  # the second run finds nothing new
        start_topic_archive(spark.readStream.schema(records.schema).parquet(str(tmp_path / "in")),
                            str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    rows = read_topic_archive(spark, str(tmp_path / "out")).orderBy("kafka_offset").collect()
    assert [(r.key, r.value) for r in rows] == [("k", " Ж "), (None, None), ("", ""), ("k", "first")]


def test_each_message_is_parsed_once(spark, root):
    for job in (P.cross_rates, sensor_plans.actuator_commands):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
