from collections import Counter

from rivulet.streaming.sinks import MergedTable, live_folders, newest, read_batches


def folders(path):
    return sorted(p.name for p in path.iterdir())


def stored(spark, path, schema):
    return Counter(tuple(r) for r in read_batches(spark, str(path), schema).collect())


def test_many_batches_leave_few_folders(spark, tmp_path):
    table = MergedTable(str(tmp_path), fan=3)
    schema = spark.range(1).schema
    for n in range(40):
        table(spark.range(n, n + 2).coalesce(1), n)
        assert len(folders(tmp_path)) <= 3 * 4 + 3
    assert live_folders(spark, str(tmp_path)) == [(0, 26), (27, 35), (36, 38), (39, 39)]
    assert stored(spark, tmp_path, schema) == Counter((i,) for n in range(40) for i in (n, n + 1))


def test_stopped_and_repeated_batches(spark, tmp_path):
    schema = spark.range(1).schema
    first = MergedTable(str(tmp_path), fan=2)
    for n in range(3):
        first(spark.range(n, n + 1).coalesce(1), n)
    # A merge that was cut short has no mark of success and does not count.
    spark.range(0, 99).write.parquet(str(tmp_path / "batches=0-3"))
    (tmp_path / "batches=0-3" / "_SUCCESS").unlink()
    again = MergedTable(str(tmp_path), fan=2)
    for n in (2, 3, 3, 1):
        again(spark.range(n, n + 1).coalesce(1), n)
        assert stored(spark, tmp_path, schema) == Counter((i,) for i in range(max(n, 2 if n == 2 else 3) + 1))
    assert live_folders(spark, str(tmp_path)) == [(0, 3)]
    assert "batches=0-1" in folders(tmp_path)  # another run wrote it


def test_merging_keeps_the_latest_rows_of_a_key(spark, tmp_path):
    table = MergedTable(str(tmp_path), keep=lambda rows: newest(rows, ["k"]), fan=2)
    for n in range(4):
        table(spark.createDataFrame([(n % 2, n), (n % 2, n)], "k int, batch_id long").coalesce(1), n)
    assert stored(spark, tmp_path, spark.createDataFrame([], "k int, batch_id long").schema) == {(0, 2): 2, (1, 3): 2}
