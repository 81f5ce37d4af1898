from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.sources.points import PointSource


@pytest.fixture
def write(spark, tmp_path):
    ship_package(spark)
    spark.dataSource.register(PointSource)

    def run(points, batch):
        points.write.format("points").option("path", str(tmp_path)).option("batch", batch).mode("append").save()

    return run


def lines(path):
    return Counter(x for f in path.glob("batch-*/*.lp") for x in f.read_text().splitlines())


def test_a_failed_and_repeated_batch_writes_each_point_once(spark, tmp_path, write):
    points = spark.range(40).repartition(4).select(F.concat(F.lit("rate value="), "id").alias("line"))
    broken = points.select(F.when(F.col("line") == "rate value=39", F.raise_error(F.lit("made to fail"))).otherwise(F.col("line")).alias("line"))
    with pytest.raises(Exception, match="made to fail"):
        write(broken, 7)
    assert not lines(tmp_path)
    for _ in range(2):
        write(points, 7)
    assert lines(tmp_path) == {f"rate value={i}": 1 for i in range(40)}
    write(points, 8)
    assert set(lines(tmp_path).values()) == {2} and {p.name for p in tmp_path.iterdir() if p.name.startswith("batch")} == {"batch-7", "batch-8"}


def test_stream_of_points(spark, tmp_path, write):
    (tmp_path / "in").mkdir()
    for run in range(2):
        spark.createDataFrame([(f"m v={run}",)], "line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("line string").parquet(str(tmp_path / "in"))
        stream.writeStream.format("points").option("path", str(tmp_path)).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start().awaitTermination()
    assert lines(tmp_path) == {"m v=0": 1, "m v=1": 1}
