"""Jobs over explicit movie ratings: cleaning, statistics, rankings and simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import ratings as R
from rivulet.sources.tables import read_table

# Test ratings are those at or after this instant (UTC); train is everything before.
RATING_CUTOFF = "2025-06-13 00:00:00"


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings: one row per (user, movie), the latest re-rating winning."""
    return R.dedup_ratings(read_table(spark, root, "ratings"))


def ratings_dedup(spark: SparkSession, root: str) -> DataFrame:
    return load_ratings(spark, root)


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.movie_rating_stats(load_ratings(spark, root), read_table(spark, root, "movies"))


def top_rated_movies(spark: SparkSession, root: str, min_count: int = 500, n: int = 20) -> DataFrame:
    stats = movie_rating_stats(spark, root)
    return R.top_rated_movies(stats, min_count=min_count, n=n)


def rating_row_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "ratings")
    return R.rating_row_counts(raw, R.dedup_ratings(raw))


def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    return R.most_active(load_ratings(spark, root), "user_id")


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    return R.most_active(load_ratings(spark, root), "movie_id")


def movie_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_lists(load_ratings(spark, root))


def liked_interactions(spark: SparkSession, root: str) -> DataFrame:
    return R.binarize_ratings(load_ratings(spark, root))


def rating_splits(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    split = R.weighted_split(load_ratings(spark, root), ["user_id", "movie_id"], (6, 2, 2), seed=seed)
    return split.select("user_id", "movie_id", "rating", "split")


def mean_baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    train, test = R.time_split(load_ratings(spark, root), RATING_CUTOFF)
    return R.mean_baseline_rmse(train, test)


def movie_mean_rmse(spark: SparkSession, root: str) -> DataFrame:
    train, test = R.time_split(load_ratings(spark, root), RATING_CUTOFF)
    return R.movie_mean_rmse(train, test)


def candidate_users(ratings: DataFrame, n_active: int = 3) -> list[int]:
    """A small, data-derived user list: the most active users plus one new id.

    Only ``n_active + 1`` ids reach the driver.
    """
    top = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "user_id").limit(n_active).collect())
    newest = ratings.agg(F.max("user_id")).first()[0]
    ids = [r.user_id for r in top]
    ids.append((newest or 0) + 1)
    return ids


def unrated_candidates(spark: SparkSession, root: str, users: list[int] | None = None) -> DataFrame:
    ratings = load_ratings(spark, root)
    if users is None:
        users = candidate_users(ratings)
    return R.unrated_candidates(users, read_table(spark, root, "movies"), ratings)


# --- SQL statements of the same results (DuckDB dialect, views named after the tables) ---

RATINGS_DEDUP_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings) WHERE rn = 1
"""

MOVIE_RATING_STATS_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL})
SELECT m.movie_id, m.title, count(*) AS count, avg(r.rating) AS mean
FROM r JOIN movies m USING (movie_id) GROUP BY m.movie_id, m.title
"""

TOP_RATED_MOVIES_SQL = f"""
WITH s AS ({MOVIE_RATING_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY mean DESC, title DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, count, mean
FROM s WHERE count > 500 ORDER BY mean DESC, title DESC, movie_id LIMIT 20
"""

RATING_ROW_COUNTS_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL})
SELECT (SELECT count(*) FROM ratings) AS raw_rows, count(*) AS rows,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(*) FILTER (WHERE rating >= 4.0) AS liked_rows
FROM r
"""

MOST_ACTIVE_USERS_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL}),
c AS (SELECT user_id, count(*) AS ratings, count(*) FILTER (WHERE rating > 4.0) AS above FROM r GROUP BY user_id),
l AS (SELECT 'ratings' AS measure, user_id, ratings AS value FROM c
      UNION ALL SELECT 'above', user_id, above FROM c)
SELECT measure, user_id, value FROM l
WHERE value = (SELECT max(value) FROM l l2 WHERE l2.measure = l.measure)
"""

MOST_RATED_MOVIES_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL}),
c AS (SELECT movie_id, count(*) AS ratings, count(*) FILTER (WHERE rating > 4.0) AS above FROM r GROUP BY movie_id),
l AS (SELECT 'ratings' AS measure, movie_id, ratings AS value FROM c
      UNION ALL SELECT 'above', movie_id, above FROM c)
SELECT measure, movie_id, value FROM l
WHERE value = (SELECT max(value) FROM l l2 WHERE l2.measure = l.measure)
"""

MOVIE_RATING_LISTS_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL})
SELECT movie_id, list(rating ORDER BY rating) AS "values" FROM r GROUP BY movie_id
"""

LIKED_INTERACTIONS_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL})
SELECT user_id, movie_id, 1.0::DOUBLE AS x, rated_at FROM r WHERE rating >= 4.0
"""

MEAN_BASELINE_RMSE_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL}),
tr AS (SELECT * FROM r WHERE rated_at < TIMESTAMPTZ '{RATING_CUTOFF}+00'),
te AS (SELECT * FROM r WHERE rated_at >= TIMESTAMPTZ '{RATING_CUTOFF}+00'),
m AS (SELECT count(*) AS train_rows, avg(rating) AS train_mean FROM tr)
SELECT m.train_rows, (SELECT count(*) FROM te) AS test_rows, m.train_mean,
       (SELECT sqrt(avg((te.rating - m.train_mean) ^ 2)) FROM te) AS rmse
FROM m
"""

MOVIE_MEAN_RMSE_SQL = f"""
WITH r AS ({RATINGS_DEDUP_SQL}),
tr AS (SELECT * FROM r WHERE rated_at < TIMESTAMPTZ '{RATING_CUTOFF}+00'),
te AS (SELECT * FROM r WHERE rated_at >= TIMESTAMPTZ '{RATING_CUTOFF}+00'),
mm AS (SELECT movie_id, avg(rating) AS p FROM tr GROUP BY movie_id)
SELECT count(*) AS matched, sqrt(avg((te.rating - mm.p) ^ 2)) AS rmse FROM te JOIN mm USING (movie_id)
"""
