"""Housing blocks: features, summaries, repeatable splits, minibatches and regressors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import exact_quantiles, global_rank

RAW_FEATURES = ["latitude", "longitude", "housing_median_age", "total_rooms", "total_bedrooms",
                "population", "households", "median_income"]
FEATURES = RAW_FEATURES + ["rooms_per_person"]
TARGET = "target"
QUARTILES = (0.25, 0.5, 0.75)


def housing_features(blocks: DataFrame) -> DataFrame:
    """Eight raw features, rooms per person (null when population is 0 or null), value in thousands."""
    return blocks.select("block_id", *RAW_FEATURES,
                         F.try_divide(F.col("total_rooms"), F.col("population")).alias("rooms_per_person"),
                         (F.col("median_house_value") / F.lit(1000.0)).alias(TARGET))


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.inline(pairs))


def describe_columns(df: DataFrame, cols: Sequence[str], approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column (one row per column).

    Exact quartiles are narrowed down by counting, without sorting the columns;
    ``approx=True`` uses ``percentile_approx`` whose rank error is at most
    1/accuracy of the count.
    """
    long = _long(df, cols)
    stats = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        *([F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q")] if approx else []))
    if approx:
        stats = stats.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])]).drop("_q")
    else:
        q = exact_quantiles(long, "column", "v", QUARTILES)
        wide = q.groupBy("column").pivot("q", [float(x) for x in QUARTILES]).agg(F.first("quantile"))
        wide = wide.select("column", *[F.col(f"`{float(x)}`").alias(n) for x, n in zip(QUARTILES, ["p25", "p50", "p75"])])
        stats = stats.join(wide, "column", "left")
    # A column with no values at all still gets a row, with null statistics.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(stats, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def shuffled_split(df: DataFrame, key: str, head: int = 12000, tail: int = 5000, seed: int = 0,
                   out: str = "part") -> DataFrame:
    """Repeatable shuffle by a seeded hash of ``key``; exact counts from each end.

    The first min(head, N) rows in shuffled order are 'train', the last
    min(tail, N - train) 'validation', the rest 'unused'. Adds ``order`` (0-based).
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    ranked = global_rank(df.withColumn("_h", h), ["_h", key], "order")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(n.withColumn("_k", F.lit(1))), "_k").drop("_k")
    n_train = F.least(F.lit(head), F.col("_n"))
    n_val = F.least(F.lit(tail), F.col("_n") - n_train)
    part = (F.when(F.col("order") < n_train, F.lit("train"))
            .when(F.col("order") >= F.col("_n") - n_val, F.lit("validation"))
            .otherwise(F.lit("unused")))
    return ranked.withColumn(out, part).drop("_h", "_n")


def minibatches(train: DataFrame, key: str, order: str = "order", batch_size: int = 30, epochs: int = 13,
                seed: int = 0) -> DataFrame:
    """Batches cut once from consecutive rows; their visiting order is reshuffled every epoch.

    ``order`` numbers the rows from 0 without gaps.

    Returns one row per (epoch, row): epoch (1-based), key, batch_id, step.
    """
    rows = train.select(key, F.floor(F.col(order) / F.lit(batch_size)).cast("bigint").alias("batch_id"))
    batches = rows.select("batch_id").distinct()
    per_epoch = batches.select("batch_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    shuffle = F.xxhash64(F.lit(seed).cast("bigint"), F.col("epoch"), F.col("batch_id"))
    ranked = global_rank(per_epoch.withColumn("_h", shuffle), ["epoch", "_h", "batch_id"], "_g")
    n_batches = batches.agg(F.count(F.lit(1)).alias("_nb"))
    ranked = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(n_batches.withColumn("_k", F.lit(1))), "_k")
    steps = ranked.select("epoch", "batch_id", (F.col("_g") - (F.col("epoch") - 1) * F.col("_nb")).alias("step"))
    return rows.join(steps, "batch_id").select(F.col("epoch").cast("int").alias("epoch"), key, "batch_id", "step")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def linear_baseline(features: DataFrame, cols: Sequence[str] = RAW_FEATURES, label: str = TARGET):
    """Ordinary least squares of ``label`` on ``cols`` (normal equations, no regularisation).

    Returns (model, one-row DataFrame with rows and rmse on the fitted rows).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = complete_rows(features, list(cols) + [label])
    spark = features.sparkSession
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(data).select("features", label)
    n = assembled.count()
    if n == 0:
        return None, spark.createDataFrame([(0, None)], "rows bigint, rmse double")
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                          standardization=False, solver="normal", fitIntercept=True)
    model = lr.fit(assembled)
    pred = model.transform(assembled)
    out = pred.agg(F.count(F.lit(1)).alias("rows"),
                   F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"))
    return model, out


def linear_error(model, features: DataFrame, cols: Sequence[str] = RAW_FEATURES, label: str = TARGET) -> DataFrame:
    """``squared_error`` of a fitted linear model on each row (null without a model)."""
    if model is None:
        return features.withColumn("squared_error", F.lit(None).cast("double"))
    terms = [F.col(c) * F.lit(float(w)) for c, w in zip(cols, model.coefficients)]
    return features.withColumn("squared_error", F.pow(sum(terms, F.lit(float(model.intercept))) - F.col(label), 2))
