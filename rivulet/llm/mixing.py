"""Mix sources to target weights by entropy balancing.

The mix should hold a given number of words of every source while staying as
close as possible to taking each document once. The solution of that convex
problem gives every document the rate ``exp(tilt * size)``, with one tilt for
each source and no rate above a limit. The tilts are found by Newton steps on
the dual for all sources at once: each step sums words and their slope over all
documents. The rates are then rounded into copies of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import work_path

#: Weights given to the sources in code point order, repeated; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Newton steps at most, and how near to its target a source has to come. Five to twelve steps are usual.
NEWTON_STEPS, NEAR = 60, 1e-6
#: Pairs of source and size summed in one task. Most corpora have fewer, so a step needs no shuffle.
PAIRS_PER_TASK = 1_000_000


def text_size(text: Column) -> Column:
    """Number of words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size``, ``target``.

    The sources share ``total`` times all words by weight. No target exceeds
    ``most`` times its source; what is cut there goes to the others by weight.
    With the sources in order of size per weight, those that are cut come
    first, so one running sum finds them all. One row per source is handled
    here, whatever the number of documents.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    tight = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.lit(float(total)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        by_source.withColumn("weight", weight)
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("open", F.col("level") * F.col("weight") < limit)
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target"))
    )


def document_rate(tilt: Column, size: Column, most: float) -> Column:
    """How often a document is taken on average."""
    return F.when(size > 0, F.least(F.exp(tilt * size), F.lit(float(most)))).otherwise(0.0)


def balance(counts: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """Add the ``tilt`` at which each source of ``targets`` gives its target.

    ``counts`` has the ``documents`` of each ``source`` and ``size``; documents of
    one size have one rate, so a source of any length is a short table. A step
    solves for the logarithm of the words, which is nearly straight. Where rates
    reach the limit it may go astray; it then halves the interval known to hold
    the tilt. The tilt of a source without words is 0.
    """
    spark, highest = counts.sparkSession, math.log(most)
    rate = document_rate(F.col("tilt"), F.col("size"), most)
    words = F.col("documents") * F.col("size") * rate
    slope = F.when(F.col("tilt") * F.col("size") < highest, words * F.col("size")).otherwise(0.0)
    limit = F.lit(most * (1 - NEAR)) * F.col("source_size")
    state = targets.withColumns({
        "tilt": F.when((F.col("source_size") > 0) & (F.col("target") >= limit), highest).otherwise(0.0),
        "low": F.lit(None).cast("double"), "high": F.lit(highest)})

    log_gap = F.log(F.try_divide("words", "target"))
    low = F.when(log_gap < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(log_gap > 0, F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - log_gap * F.try_divide(F.col("words"), F.col("slope"))
    middle = F.when(low >= 0, F.sqrt(F.greatest(low, high / 1000) * high)).otherwise((low + high) / 2)
    inside = (newton < high) & (low.isNull() | (newton > low))
    done = F.coalesce(F.abs(log_gap) <= NEAR, F.lit(True))
    for _ in range(NEWTON_STEPS):
        tilts = state.select(F.col("source").alias("of"), "tilt")
        sums = (counts.join(tilts, F.col("source").eqNullSafe(F.col("of"))).groupBy("of")
                .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        step = state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *targets.columns, F.when(done, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), done.alias("done"))
        path = work_path(spark, "mix-tilts")
        step.write.parquet(path)
        state = spark.read.parquet(path)
        if state.where("NOT done").isEmpty():
            break
        state = state.drop("done")
    return state.select(*targets.columns, "tilt")


def taken_documents(documents: DataFrame, total: float = 1.5, most: float = 2.0, grain: float = 0.0005, seed: int = 7) -> DataFrame:
    """Every row of ``documents`` as the struct ``document``, with the columns of ``mix`` beside it."""
    spark, size = documents.sparkSession, text_size(F.col("text")).alias("size")
    path = work_path(spark, "mix-sizes")
    documents.select("source", size).groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).write.parquet(path)
    counts = spark.read.parquet(path)
    counts = counts.coalesce(counts.count() // PAIRS_PER_TASK + 1)
    targets = source_targets(counts.select("source", (F.col("size") * F.col("documents")).alias("size")), total, most)
    tilts = balance(counts, targets, most).withColumnRenamed("source", "of")

    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sized = documents.select(F.struct("*").alias("document"), F.col("source").alias("from"), size, draw.alias("draw"))
    rated = sized.join(tilts, F.col("from").eqNullSafe(F.col("of"))).withColumn("rate", document_rate(F.col("tilt"), F.col("size"), most))
    whole = F.floor(F.col("rate") + F.col("draw")) * F.col("size")
    part = F.floor(F.col("rate") * F.col("size") + F.col("draw"))
    taken = F.least(F.when(F.col("size") > F.lit(grain) * F.col("target"), part).otherwise(whole), F.floor(F.lit(float(most)) * F.col("size")))
    return rated.select("document", "size", "source_size", "target", "rate", taken.cast("long").alias("taken")).withColumn(
        "copies", F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0.0))


def mix(documents: DataFrame, total: float = 1.5, most: float = 2.0, grain: float = 0.0005, seed: int = 7) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target``, ``rate``, ``taken`` words and ``copies``.

    A document is taken in whole copies: the rate is rounded up or down by a
    hash of its id and text, so reruns agree. A document larger than ``grain`` of
    its source's target would make the total jump; of such a document the last
    copy is a leading part. No document is taken more than ``most`` times.
    Null texts have size 0. Ids may be null or repeat: every row counts by itself.
    """
    rows = taken_documents(documents.select("doc_id", "source", "text"), total, most, grain, seed)
    return rows.select("document.doc_id", "document.source", "size", "source_size", "target", "rate", "taken", "copies")
