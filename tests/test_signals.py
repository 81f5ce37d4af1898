import pytest

from compare import assert_same
from rivulet.operators import signals as S
from rivulet.plans import signals as P


@pytest.mark.parametrize("job,sql", [
    (P.numeric_tokens_stream, P.NUMERIC_TOKENS_STREAM_SQL),
    (P.digit_strings_stream, P.DIGIT_STRINGS_STREAM_SQL),
    (P.root_log_filter_stream, P.ROOT_LOG_FILTER_STREAM_SQL),
    (P.prime_last_digit_stream, P.PRIME_LAST_DIGIT_STREAM_SQL),
    (P.doubled_value_upsert, P.DOUBLED_VALUE_UPSERT_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_numeric_tokens_edge_cases(spark):
    rows = [("s", 0, "22 -3 4.5 007 a1 ²  9\t8 ١٢")]
    df = spark.createDataFrame(rows, "source string, line_no long, value string")
    got = [(r.token_pos, r.token) for r in S.numeric_tokens(df).orderBy("token_pos").collect()]
    assert got == [(0, "22"), (3, "007")]
    d = S.extract_digits(spark.createDataFrame([("s", 0, "a1b²2 ١"), ("s", 1, "none")],
                                               "source string, line_no long, value string")).collect()
    assert [r.numbers for r in d] == ["12", ""]


def test_prime_and_sine(spark):
    rows = [(0, i, v) for i, v in enumerate(["13", "12a", "", None, "4.0", "-7", "x"])]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string") \
        .selectExpr("*", "timestamp'2025-06-02 00:00:00' as kafka_ts")
    assert [r.digit for r in S.prime_last_digit(df).orderBy("kafka_offset").collect()] == ["3", "7"]
    rows = [(0, i, v) for i, v in enumerate(["-0.5", "-1e-05", " 0.25 ", "junk", "nan", "1e999", None])]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string") \
        .selectExpr("*", "timestamp'2025-06-02 00:00:00' as kafka_ts")
    got = [(r.value_abs, r.line) for r in S.signal_points(S.rectify_signal(df)).orderBy("kafka_offset").collect()]
    assert [g[0] for g in got] == [0.5, 0.00001, 0.25]
    for value, line in got:
        head, field, ts = line.split(" ")
        assert head == "sine-wave" and float(field.split("=")[1]) == value and ts == "1748822400000000000"


def test_sine_points_job(spark, root):
    rows = P.sine_wave_points(spark, root).collect()
    assert rows and all(r.value_abs >= 0 for r in rows)
    keys = {(r.kafka_partition, r.kafka_offset) for r in rows}
    assert len(keys) == len(rows)
