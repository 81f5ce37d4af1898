import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from rivulet.operators import sensors as S
from rivulet.plans import sensors as P
from rivulet.sources.streams import file_stream
from rivulet.sources.tables import SCHEMAS, read_table
from rivulet.streaming import sensors as SS


def drain(spark, folder, *outputs):
    stream = file_stream(spark, f"{folder}/posts", SCHEMAS["sensor_posts"], max_files_per_trigger=1)
    SS.start_sensor_stream(stream, f"{folder}/out", f"{folder}/checkpoint", available_now=True,
                           outputs=outputs or SS.OUTPUTS).awaitTermination()
    return f"{folder}/out"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_replay_equals_batch(spark, root, duck):
    assert_same(P.sensor_ingest_stream(spark, root), duck, P.SENSOR_INGEST_STREAM_SQL)


def test_alert_replay_against_sql(spark, root, duck):
    assert_same(P.pharmacy_alert_stream(spark, root), duck, P.PHARMACY_ALERT_STREAM_SQL)


def test_commands_of_a_replay_against_sql(spark, root, duck):
    assert_same(P.sensor_commands_stream(spark, root), duck, P.SENSOR_COMMANDS_STREAM_SQL)


@pytest.mark.parametrize("order", [(2, 0, 1)])
def test_every_order_of_slices_with_restarts(spark, small_root, tmp_path, order):
    posts = read_table(spark, small_root, "sensor_posts")
    edges = posts.select(F.percentile_approx(F.unix_micros("received_at"), [0.33, 0.67])).first()[0]
    part = sum((F.unix_micros("received_at") > e).cast("int") for e in edges)
    for n in order:
        # Each slice is a file of its own; the stream stops after it and goes on from its checkpoint.
        posts.where(part == n).coalesce(1).write.mode("append").parquet(str(tmp_path / "posts"))
        out = drain(spark, tmp_path)
    columns = ["post_id", "ts", "presences"]
    assert rows(SS.read_readings(spark, out), *columns) == rows(P.stored_readings(spark, small_root), *columns)
    columns = ["post_id", "site", "ts", "command", "rule"]
    assert rows(SS.read_commands(spark, out), *columns) == rows(P.actuator_commands(spark, small_root), *columns)
    columns = ["site", "kind", "channel", "alert_time", "value", "ref"]
    assert rows(SS.read_alerts(spark, out), *columns) == rows(P.alert_table(spark, small_root), *columns)
    silences = S.silence_revisions(S.accepted_readings(S.parse_payloads(posts)))
    assert rows(SS.read_silences(spark, out), *silences.columns) == rows(silences, *silences.columns)
    assert_same(SS.read_presence(spark, out), duck_for(small_root), P.LIVE_PRESENCE_SQL)
    assert_same(SS.read_dashboard(spark, out), duck_for(small_root), P.STOREROOM_DASHBOARD_SQL)


def test_dashboard_of_a_replay_against_sql(spark, root, duck):
    assert_same(P.storeroom_dashboard(spark, root), duck, P.STOREROOM_DASHBOARD_SQL)


def test_revised_silences_against_sql(spark, root, duck):
    assert_same(P.silence_revisions(spark, root), duck, P.SILENCE_REVISIONS_SQL)


def test_revisions_and_counters_of_a_replay(spark, root, duck):
    assert_same(P.silence_revision_stream(spark, root), duck, P.SILENCE_REVISIONS_SQL)
    assert_same(P.live_presence_stream(spark, root), duck, P.LIVE_PRESENCE_SQL)


def post(spark, tmp_path, outputs, *items):
    """Made-up posts, (post_id, site, seq, minute of arrival), through a stream with these outputs."""
    start = datetime.datetime(2025, 6, 2, tzinfo=datetime.timezone.utc)
    made = [(i, site, f"board-{site}", seq, None, start + datetime.timedelta(minutes=minute),
             '{"temperature": 26, "pressure": 1000, "humidity": 40, "presence": "True"}')
            for i, site, seq, minute in items]
    spark.createDataFrame(made, SCHEMAS["sensor_posts"]).coalesce(1).write.mode("append").parquet(
        str(tmp_path / "posts"))
    return drain(spark, tmp_path, *outputs)


def test_one_email_for_a_long_silence(spark, tmp_path):
    post(spark, tmp_path, ["alerts"], (1, "quiet", 1, 0), (2, "busy", 1, 0))
    for n in range(1, 6):
        out = post(spark, tmp_path, ["alerts"], (10 + n, "busy", 1 + n, 40 * n))
    out = post(spark, tmp_path, ["alerts"], (99, "quiet", 2, 230))
    mails = spark.read.parquet(f"{out}/alerts_email").where("kind = 'deadman'").collect()
    assert [(m.site, m.alert_time.hour, m.value, m.correction) for m in mails] == [("quiet", 1, 60.0, False)]


def test_a_retry_sends_nothing_again(spark, tmp_path):
    post(spark, tmp_path, ["commands", "counters_ts"], (1, "a", 7, 10))
    out = post(spark, tmp_path, ["commands", "counters_ts"], (1, "a", 7, 10), (2, "a", 7, 3000))
    assert rows(spark.read.parquet(f"{out}/commands"), "post_id", "command") == [(1, "P"), (1, "T")]
    # A post that had been delayed on its way turns out to be the reading's first.
    out = post(spark, tmp_path, ["commands", "counters_ts"], (3, "a", 7, 5))
    sent = spark.read.parquet(f"{out}/commands").where("not correction")
    assert rows(sent, "post_id", "command") == [(1, "P"), (1, "T")]
    assert rows(SS.read_commands(spark, out), "post_id", "command") == [(3, "P"), (3, "T")]
    assert rows(SS.read_readings(spark, out), "post_id", "presences") == [(3, 1)]


def test_rejected_posts_are_quarantined_once(spark, root, tmp_path):
    posts = read_table(spark, root, "sensor_posts")
    for _ in range(2):
        posts.coalesce(1).write.mode("append").parquet(str(tmp_path / "posts"))
    out = drain(spark, tmp_path, "quarantine")
    want = S.parse_payloads(posts).where("error IS NOT NULL")
    assert rows(spark.read.parquet(f"{out}/quarantine"), "post_id", "error") == rows(want, "post_id", "error")
