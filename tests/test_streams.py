import datetime

from rivulet.operators import ticks
from rivulet.sources.streams import console_sink, file_stream, message_rows
from rivulet.sources.tables import SCHEMAS

TIME = datetime.datetime(2025, 6, 2, 10, tzinfo=datetime.timezone.utc)
KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_records_become_ticks(spark):
    # Made-up records in the columns that the Kafka source delivers.
    value = '{"timestamp": "2025-06-02 09:59:59", "omg_eur": 4, "omg_usd": 5}'
    records = spark.createDataFrame([(b"poller", value.encode(), "ticks", 3, 17, TIME, 0), (None, None, "ticks", 3, 18, TIME, 0)], KAFKA)
    rows = message_rows(records)
    assert {f.name: f.dataType for f in rows.schema} == {f.name: f.dataType for f in SCHEMAS["tick_messages"]}
    rates = ticks.accepted_rates(rows).collect()
    assert [(r.poller, r.kafka_partition, r.kafka_offset, r.eur_usd) for r in rates] == [("poller", 3, 17, 1.25)]
    assert [r.error for r in ticks.parse_ticks(rows).collect()] == [None, "bad_json"]


def test_console_prints_every_batch(spark, tmp_path):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(30)], "value string")
    lines.coalesce(1).write.parquet(str(tmp_path / "in"))
    query = console_sink(file_stream(spark, str(tmp_path / "in"), lines.schema), trigger="1 second", rows=3)
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 30
    finally:
        query.stop()
