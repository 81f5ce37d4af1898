"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that can reach a smaller one: ``id``, ``component``.

    ``edges`` has the bigint columns ``a`` and ``b``. Each pass points the
    larger neighbours of an id, then the smaller ones, to their minimum, until
    the edges stay the same. That takes about log(n) passes; each is written
    to the shared work folder, so a lost executor costs one pass at most.
    """
    spark = edges.sparkSession
    path = work_path(spark, "edges")
    edges.select("a", "b").where("a <> b").write.parquet(path)
    edges, before = spark.read.parquet(path), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _point_to_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(_point_to_minimum(both).where("b < a and least = b").select("a", "b")).distinct()
        small = _point_to_minimum(large.where("a > b"))
        path = work_path(spark, "components")
        small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).where("a <> b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def _point_to_minimum(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest id among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return edges.join(least, "a")
