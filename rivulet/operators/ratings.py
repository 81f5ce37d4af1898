"""Explicit-rating analytics: cleaning, statistics, rankings, splits and errors.

All operators take and return DataFrames with columns ``user_id``,
``movie_id``, ``rating`` (and ``rated_at`` where relevant). Aggregations are
plain ``groupBy``/``agg`` so Spark combines map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_ratings(raw: DataFrame) -> DataFrame:
    """One current rating per (user, movie): the latest ``rated_at`` wins, then the greater rating.

    One shuffle by (user, movie); both steps are then hash aggregates on
    primitive buffers: the greatest rating per (user, movie, time), and the
    rating at the latest time per (user, movie). (A ``max`` over a struct
    would force sort-based aggregation on the largest table.)
    """
    per_time = (raw.repartition("user_id", "movie_id")
                .groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating")))
    latest = per_time.groupBy("user_id", "movie_id").agg(F.max_by("rating", "rated_at").alias("rating"),
                                                          F.max("rated_at").alias("rated_at"))
    return latest.select("user_id", "movie_id", "rating", "rated_at")


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean rating per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"),
                                           F.avg("rating").alias("mean"))


def attach_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of per-movie figures to the catalogue; unknown movies drop out."""
    return stats.join(movies.select("movie_id", "title"), "movie_id")


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    stats = attach_titles(item_rating_stats(ratings), movies)
    return stats.select("movie_id", "title", "count", "mean")


def top_rated_movies(stats: DataFrame, min_count: int = 500, n: int = 20) -> DataFrame:
    """Best mean rating among movies with strictly more than ``min_count`` ratings.

    Ordered by mean desc, title desc, movie_id asc; ``orderBy().limit()``
    plans as a single TakeOrderedAndProject (top-k per partition, then merge).
    """
    order = [F.col("mean").desc(), F.col("title").desc(), F.col("movie_id").asc()]
    top = stats.filter(F.col("count") > min_count).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movie_id", "title", "count", "mean")


def most_active(ratings: DataFrame, key: str, min_rating: float = 4.0) -> DataFrame:
    """Per measure ('ratings', 'above'), every ``key`` reaching the maximum, ties kept.

    The maxima are a one-row aggregate joined back on equality, so nothing
    is sorted and no unpartitioned window is needed.
    """
    counts = ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(F.col("rating") > F.lit(min_rating)).alias("above"))
    long = counts.select(key, F.inline(F.array(
        F.struct(F.lit("ratings").alias("measure"), F.col("ratings").alias("value")),
        F.struct(F.lit("above").alias("measure"), F.col("above").alias("value")))))
    maxima = long.groupBy("measure").agg(F.max("value").alias("value"))
    best = long.join(F.broadcast(maxima), ["measure", "value"])
    return best.select("measure", key, "value")


def rating_lists(ratings: DataFrame) -> DataFrame:
    """Every rating value of each movie, ascending, one entry per user.

    Ratings take few distinct values, so the list is rebuilt from
    (movie, value, count) triples: a hot movie never ships a long buffer
    through the shuffle, only a handful of counts.
    """
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_value.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("runs"))
    values = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["rating"], r["n"].cast("int"))))
    return grouped.select("movie_id", values.alias("values"))


def binarize_ratings(ratings: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Implicit likes: ratings at or above ``min_rating`` become x = 1.0."""
    return (ratings.filter(F.col("rating") >= F.lit(min_rating))
            .select("user_id", "movie_id", F.lit(1.0).alias("x"), "rated_at"))


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the columns.

    It depends only on the values and the seed, never on partitioning,
    row order or cluster size.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def weighted_split(df: DataFrame, keys: Sequence[str], weights: Sequence[float] = (6, 2, 2),
                   names: Sequence[str] = ("train", "validation", "test"), seed: int = 0,
                   col: str = "split") -> DataFrame:
    """Assign each row to a named split with probability proportional to its weight."""
    total = float(sum(weights))
    u = hash_unit(seed, *keys)
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(col, expr)


def time_split(ratings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Train is rated strictly before ``cutoff`` (UTC text), test the rest."""
    cut = F.to_timestamp(F.lit(cutoff))
    return ratings.filter(F.col("rated_at") < cut), ratings.filter(F.col("rated_at") >= cut)


def rmse(predicted: DataFrame, actual: DataFrame, keys: Sequence[str] = ("user_id", "movie_id"),
         prediction: str = "predicted", label: str = "rating") -> DataFrame:
    """One row: pairs present on both sides (``matched``) and their root mean squared error."""
    joined = predicted.select(*keys, prediction).join(actual.select(*keys, label), list(keys))
    return joined.agg(F.count(F.lit(1)).alias("matched"),
                      F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def mean_baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of always predicting the training mean; the mean stays inside the plan."""
    t = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg("rating").alias("train_mean"))
    s = test.select(F.col("rating").alias("r"))
    # Keep the scalar in the plan: attach the one-row train figure to every test row by a constant key.
    joined = s.withColumn("k", F.lit(1)).join(F.broadcast(t.withColumn("k", F.lit(1))), "k", "right")
    return joined.groupBy("train_rows", "train_mean").agg(
        F.count("r").alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("r") - F.col("train_mean"), 2))).alias("rmse"),
    ).select("train_rows", "test_rows", "train_mean", "rmse")


def movie_mean_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each test rating by its movie's training mean; pairs without one are left out."""
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("predicted"))
    pred = test.select("user_id", "movie_id").join(means, "movie_id")
    return rmse(pred, test)


def rating_row_counts(raw: DataFrame, ratings: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Size figures: raw rows, current rows, distinct users and movies, liked rows."""
    a = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    b = ratings.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("user_id").alias("users"),
                    F.count_distinct("movie_id").alias("movies"),
                    F.count_if(F.col("rating") >= F.lit(min_rating)).alias("liked_rows"))
    return _one_row_join(a, b)


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side-by-side join of two one-row aggregates by a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def unrated_candidates(user_ids: Sequence[int], movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue movie each listed user has not rated, with its rating count.

    The user list is a caller-supplied parameter, so it is expanded per movie
    with ``explode`` (no cartesian join); rated pairs are removed by an
    anti-join against the listed users' ratings only.
    """
    ids = sorted({int(u) for u in user_ids})
    if not ids:
        return movies.sparkSession.createDataFrame([], "user_id bigint, movie_id bigint, count bigint")
    users = F.array(*[F.lit(u).cast("bigint") for u in ids])
    pairs = movies.select("movie_id", F.explode(users).alias("user_id"))
    rated = ratings.filter(F.col("user_id").isin(ids)).select("user_id", "movie_id")
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    out = (pairs.join(rated, ["user_id", "movie_id"], "left_anti")
           .join(counts, "movie_id", "left")
           .select("user_id", "movie_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    return out
