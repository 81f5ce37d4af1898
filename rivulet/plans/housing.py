"""Jobs over housing blocks: features, summaries, splits, minibatches and regressors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import housing as H
from rivulet.operators import mlp
from rivulet.sources.tables import read_table

SUMMARY_COLUMNS = H.FEATURES + [H.TARGET]


def _features(spark: SparkSession, root: str) -> DataFrame:
    return H.housing_features(read_table(spark, root, "housing_blocks"))


def housing_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def housing_describe(spark: SparkSession, root: str) -> DataFrame:
    return H.describe_columns(_features(spark, root), SUMMARY_COLUMNS)


def housing_describe_approx(spark: SparkSession, root: str) -> DataFrame:
    return H.describe_columns(_features(spark, root), SUMMARY_COLUMNS, approx=True)


def housing_shuffled_split(spark: SparkSession, root: str, head: int = 12000, tail: int = 5000,
                           seed: int = 0) -> DataFrame:
    blocks = read_table(spark, root, "housing_blocks").select("block_id")
    return H.shuffled_split(blocks, "block_id", head, tail, seed).select("block_id", "part")


def housing_minibatches(spark: SparkSession, root: str, batch_size: int = 30, epochs: int = 13,
                        seed: int = 0) -> DataFrame:
    blocks = read_table(spark, root, "housing_blocks").select("block_id")
    split = H.shuffled_split(blocks, "block_id", seed=seed)
    train = split.filter(F.col("part") == "train")
    return H.minibatches(train, "block_id", "order", batch_size, epochs, seed)


def housing_linear_baseline(spark: SparkSession, root: str) -> DataFrame:
    return H.linear_baseline(_features(spark, root))[1]


def _train_validation(spark: SparkSession, root: str, seed: int = 0):
    """All complete blocks, 12 of 17 parts for training and the rest for validation."""
    feats = H.complete_rows(_features(spark, root), H.FEATURES + [H.TARGET])
    blocks = read_table(spark, root, "housing_blocks").select("block_id")
    n = blocks.count()
    head = n * 12 // 17
    split = H.shuffled_split(blocks, "block_id", head, n - head, seed=seed)
    joined = feats.join(split.select("block_id", "part"), "block_id")
    return joined.filter(F.col("part") == "train"), joined.filter(F.col("part") == "validation")


def housing_mlp_regression(spark: SparkSession, root: str, steps: int = 5000, rate: float = 0.03) -> DataFrame:
    """Learning curve of the 8-8-8 ReLU network: train and validation RMSE per tenth of training."""
    train, validation = _train_validation(spark, root)
    _, curve = mlp.fit_mlp(train, validation, H.FEATURES, H.TARGET, "block_id", rate=rate, steps=steps)
    return curve


def housing_learning_curve(spark: SparkSession, root: str, steps: int = 5000, rate: float = 0.03,
                           seed: int = 0) -> DataFrame:
    """The regressor's learning curve next to the error of a linear regression fitted to the same rows.

    A block's part depends on its id alone, so it stays where it is as blocks are added.
    """
    rows = H.complete_rows(_features(spark, root), H.FEATURES + [H.TARGET])
    in_train = F.pmod(F.xxhash64(F.lit(seed), F.col("block_id")), F.lit(17)) < 12
    train, validation = rows.where(in_train), rows.where(~in_train)
    _, curve = mlp.fit_mlp(train, validation, H.FEATURES, H.TARGET, "block_id", rate=rate, steps=steps, seed=seed)
    model, _ = H.linear_baseline(train)
    size = F.count(F.lit(1))
    figures = (train.count(), *H.linear_error(model, validation).agg(size, F.sqrt(F.avg("squared_error"))).first())
    return curve.select("period", F.lit(figures[0]).cast("long").alias("train_rows"),
                        F.lit(figures[1]).cast("long").alias("validation_rows"), "train_rmse", "validation_rmse",
                        F.lit(figures[2]).cast("double").alias("baseline_rmse"))


SCORING_SEED = 0
SCORING_TARGET = (200.0, 100.0)  # target mean and deviation (thousands of dollars) the fixed network maps to


def scoring_network(spark: SparkSession, root: str, seed: int = SCORING_SEED) -> mlp.Network:
    """A fixed 8-8-8 network (seeded weights) standardised on the housing features."""
    feats = _features(spark, root)
    stats = feats.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(H.FEATURES)],
                      *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(H.FEATURES)]).first()
    means = [stats[f"m{i}"] or 0.0 for i in range(len(H.FEATURES))]
    stds = [stats[f"s{i}"] or 1.0 for i in range(len(H.FEATURES))]
    return mlp.init_network(H.FEATURES, seed=seed, means=means, stds=stds,
                            target_mean=SCORING_TARGET[0], target_std=SCORING_TARGET[1])


def mlp_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every block scored by a fixed dense network, as one JVM-side expression."""
    net = scoring_network(spark, root)
    return mlp.add_prediction(_features(spark, root), net).select("block_id", "predicted")


# --- SQL statements of the same results (DuckDB dialect) ---

HOUSING_FEATURES_SQL = """
SELECT block_id, latitude, longitude, housing_median_age, total_rooms, total_bedrooms, population, households,
       median_income, total_rooms / nullif(population, 0) AS rooms_per_person, median_house_value / 1000.0 AS target
FROM housing_blocks
"""

HOUSING_DESCRIBE_SQL = f"""
WITH f AS ({HOUSING_FEATURES_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS v FROM f" for c in SUMMARY_COLUMNS)})
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY "column"
"""


def _mlp_scoring_sql() -> str:
    net = mlp.init_network(H.FEATURES, seed=SCORING_SEED, target_mean=SCORING_TARGET[0],
                           target_std=SCORING_TARGET[1])
    stats = ", ".join(f"avg({c}) AS m{i}, coalesce(nullif(stddev_samp({c}), 0), 1.0) AS s{i}"
                      for i, c in enumerate(H.FEATURES))
    expr = mlp.predict_sql(net, [f"st.m{i}" for i in range(len(H.FEATURES))],
                           [f"st.s{i}" for i in range(len(H.FEATURES))])
    return f"""
WITH f AS ({HOUSING_FEATURES_SQL}), st AS (SELECT {stats} FROM f)
SELECT block_id, {expr} AS predicted FROM f, st
"""


MLP_SCORING_SQL = _mlp_scoring_sql()
