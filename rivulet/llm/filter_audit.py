"""How filters of a cleaning sequence overlap, for every order in which they can run.

Each document gets a mask of the filters that it fails. For a mask and an
order, the step that removes the document is the least position of any filter
in the mask: a min-plus product of the mask matrix (0 where the filter fails,
infinite elsewhere) and the matrix of positions, the inverse of each order.
Both matrices depend on the filters alone. So documents are counted once per
part and mask, and every figure of every order is a weighted sum of these counts.

Defined cases: a null text counts as empty, a null part as the empty string. A
document without an id never repeats an earlier one, and its copies don't
repeat it. Rows with the same id and text don't repeat each other. A document
is good or toxic if any of its label rows says so. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.quality_rules import SPACE, let
from rivulet.session import work_path

#: Letter and meaning of each filter; its place is its bit in a mask. The last one compares documents.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65% of the words are distinct",
    "C": "over 5% of the code points are capitals",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a smaller id",
}
_OWN = "ABCD"


def _bit(letter: str) -> int:
    return 1 << list(FILTERS).index(letter)


def _own_failures(text: Column) -> Column:
    """The bits of the filters that look at one text only."""
    def bits(words: Column) -> Column:
        n = F.size(words)
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        fails = {"A": n < 50, "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * n.cast("long"),
                 "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"), "D": text.rlike(r"[#$%&*|]")}
        return sum((F.when(fails[f], _bit(f)).otherwise(0) for f in _OWN), F.lit(0))

    return let(F.array_remove(F.split(text, SPACE), ""), bits)


def failure_masks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its source) and ``mask``, the filters that each document fails.

    Texts are read once and kept as digests in the shared work folder. So are
    the smallest ids of repeated texts, which lets Spark split the join with a
    text that very many documents share.
    """
    spark = documents.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = work_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    measured = stored("filter-masks", documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _own_failures(text).alias("own"), digest))
    copies = measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    first = stored("repeated-texts", copies.where("copies > 1").drop("copies"))
    repeats = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return measured.join(first, "digest", "left").select("doc_id", "part", (F.col("own") + F.when(repeats, _bit("E")).otherwise(0)).alias("mask"))


def _failing(mask: str, letter: str) -> Column:
    """1 if the mask holds the bit of the letter, else 0."""
    return F.getbit(F.col(mask), F.instr(F.lit("".join(FILTERS)), F.col(letter)) - 1).cast("int")


def removal_steps(spark: SparkSession) -> DataFrame:
    """For every ``mask``, ``filter_order`` and ``step``: the filter that runs then and the step at which the mask goes.

    ``removed_at`` is one past the last step or more for a mask that passes
    all filters. ``wins`` counts the orders in which the step's filter is the
    one that removes the mask. The size depends on the number of filters alone
    (19,200 rows for five).
    """
    letters, n = list(FILTERS), len(FILTERS)
    orders = spark.range(1).select(F.explode(F.lit(["".join(o) for o in permutations(letters)])).alias("filter_order"))
    positions = orders.select("filter_order", F.posexplode(F.split("filter_order", ""))).toDF("filter_order", "step", "letter").withColumn("step", F.col("step") + 1)
    masks = spark.range(1 << n).select(F.col("id").cast("int").alias("mask"), F.explode(F.lit(letters)).alias("letter"))
    passing = (1 - _failing("mask", "letter")) * n
    ranks = masks.join(positions, "letter").groupBy("mask", "filter_order").agg(F.min(F.col("step") + passing).alias("removed_at"))
    steps = ranks.join(positions, "filter_order")
    won = F.sum((F.col("removed_at") == F.col("step")).cast("long")).over(Window.partitionBy("mask", "letter"))
    return steps.withColumn("wins", won)


def audit(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of documents.

    ``kept`` are left after the step and ``removed`` go at it; ``redundant``
    fail its filter but went before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones so labelled.
    ``shapley`` sums what the filter removes over all orders.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = masks.join(marked, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    now, fails = F.col("removed_at") == F.col("step"), _failing("mask", "letter") == 1
    only = F.bit_count("mask") == 1
    total = lambda condition, weight="n": F.sum(F.when(condition, F.col(weight)).otherwise(0))
    return counts.join(F.broadcast(removal_steps(masks.sparkSession)), "mask").groupBy("part", "filter_order", "step").agg(
        total(F.col("removed_at") > F.col("step")).alias("kept"),
        total(now).alias("removed"),
        total(fails & ~now).alias("redundant"),
        total(fails & only).alias("unique_fails"),
        total(now, "good").alias("good_lost"),
        total(now, "toxic").alias("toxic_lost"),
        F.sum(F.col("n") * F.col("wins")).alias("shapley"),
    )
