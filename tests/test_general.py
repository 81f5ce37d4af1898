from pyspark.sql import functions as F

from rivulet.operators import general as G


def test_total_order_ignores_input_order(spark):
    rows = [(1, "alpha"), (2, "alpha"), (2, "beta"), (3, "alpha"), (1, "epsilon"), (1, "delta")]
    a = spark.createDataFrame(rows, "k int, v string")
    b = spark.createDataFrame(list(reversed(rows)), "k int, v string").repartition(3)
    assert [tuple(r) for r in G.total_order(a, ["k"]).collect()] == [tuple(r) for r in G.total_order(b, ["k"]).collect()]
    assert [tuple(r) for r in G.total_order(a, ["k"]).collect()][:3] == [(1, "alpha"), (1, "delta"), (1, "epsilon")]


def test_row_counts_and_append(spark):
    df = spark.createDataFrame([(1,), (5,), (7,)], "x int")
    r = G.row_counts(df, {"big": F.col("x") > 4}).first()
    assert (r.rows, r.big) == (3, 2)
    both = G.append_rows(df, df)
    assert G.row_counts(both).first().rows == 6
    assert [r.x for r in G.first_rows(both, 2, [F.desc("x")]).collect()] == [7, 7]


def test_rate_stream_rows(spark, tmp_path):
    from rivulet.sources.streams import rate_stream
    from rivulet.operators.signals import scale_value
    s = scale_value(rate_stream(spark, 50))
    q = s.writeStream.format("memory").queryName("rate_rows").start()
    import time
    deadline = time.time() + 30
    while time.time() < deadline and spark.sql("select count(*) from rate_rows").first()[0] < 5:
        time.sleep(0.5)
    q.stop()
    rows = spark.sql("select * from rate_rows").collect()
    assert rows and all(r.doubled == 2 * r.value for r in rows)
