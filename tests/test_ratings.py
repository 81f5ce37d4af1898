import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.operators import ratings as R
from rivulet.plans import ratings as P


@pytest.mark.parametrize("job,sql", [
    (P.ratings_dedup, P.RATINGS_DEDUP_SQL),
    (P.movie_rating_stats, P.MOVIE_RATING_STATS_SQL),
    (P.top_rated_movies, P.TOP_RATED_MOVIES_SQL),
    (P.rating_row_counts, P.RATING_ROW_COUNTS_SQL),
    (P.most_active_users, P.MOST_ACTIVE_USERS_SQL),
    (P.most_rated_movies, P.MOST_RATED_MOVIES_SQL),
    (P.movie_rating_lists, P.MOVIE_RATING_LISTS_SQL),
    (P.liked_interactions, P.LIKED_INTERACTIONS_SQL),
    (P.mean_baseline_rmse, P.MEAN_BASELINE_RMSE_SQL),
    (P.movie_mean_rmse, P.MOVIE_MEAN_RMSE_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_top_rated_low_threshold_has_rows(spark, root, duck):
    df = P.top_rated_movies(spark, root, min_count=25)
    assert df.count() == 20
    sql = P.TOP_RATED_MOVIES_SQL.replace("count > 500", "count > 25")
    assert_same(df, duck, sql)


def test_dedup_latest_then_greater(spark):
    rows = [(1, 10, 3.0, "2025-06-02 00:00:00"), (1, 10, 4.0, "2025-06-03 00:00:00"),
            (1, 10, 2.0, "2025-06-03 00:00:00"), (1, 10, 2.0, "2025-06-03 00:00:00"),
            (2, 10, 5.0, "2025-06-02 00:00:00"), (2, 10, 5.0, "2025-06-02 00:00:00")]
    raw = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at"))
    got = {(r.user_id, r.movie_id): r.rating for r in R.dedup_ratings(raw).collect()}
    assert got == {(1, 10): 4.0, (2, 10): 5.0}


def test_item_stats_literals(spark):
    # Known answers: ratings 1..4 give (4, 2.5); 10, 20, 30 give (3, 20.0); 0..19 give (20, 9.5).
    rows = [(u, 1, float(v)) for u, v in enumerate([1, 2, 3, 4])]
    rows += [(u, 2, float(v)) for u, v in enumerate([10, 20, 30])]
    rows += [(u, 3, float(v)) for u in range(20) for v in [u]]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    got = {r.movie_id: (r["count"], r["mean"]) for r in R.item_rating_stats(df).collect()}
    assert got == {1: (4, 2.5), 2: (3, 20.0), 3: (20, 9.5)}


def test_rmse_literals(spark):
    actual = spark.createDataFrame([(1, 2, 3.0), (1, 3, 5.0), (2, 1, 5.0), (2, 2, 1.0)],
                                   "user_id long, movie_id long, rating double")
    pred = spark.createDataFrame([(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 3.0), (2, 2, 2.0), (2, 3, 4.0)],
                                 "user_id long, movie_id long, predicted double")
    assert abs(R.rmse(pred, actual).first()["rmse"] - 1.22474487139) < 1e-8
    pred2 = spark.createDataFrame([(2, 2, 5.0), (1, 2, 5.0)], "user_id long, movie_id long, predicted double")
    assert abs(R.rmse(pred2, actual).first()["rmse"] - 3.16227766017) < 1e-8
    same = actual.withColumnRenamed("rating", "predicted")
    assert R.rmse(same, actual).first()["rmse"] == 0.0


def test_rmse_nothing_matches_is_null(spark):
    a = spark.createDataFrame([(1, 1, 3.0)], "user_id long, movie_id long, rating double")
    p = spark.createDataFrame([(2, 2, 3.0)], "user_id long, movie_id long, predicted double")
    r = R.rmse(p, a).first()
    assert r["matched"] == 0 and r["rmse"] is None


def test_rating_splits_shares_and_stability(spark, root):
    df = P.rating_splits(spark, root)
    n = df.count()
    shares = {r.split: r["count"] / n for r in df.groupBy("split").count().collect()}
    for name, w in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
        assert abs(shares[name] - w) < 0.02
    again = P.rating_splits(spark, root).repartition(7)
    diff = df.join(again.withColumnRenamed("split", "s2"), ["user_id", "movie_id"]).filter("split != s2")
    assert diff.count() == 0
    other = P.rating_splits(spark, root, seed=1)
    assert df.join(other.withColumnRenamed("split", "s2"), ["user_id", "movie_id"]).filter("split != s2").count() > 0


def test_unrated_candidates(spark, root, duck):
    users = [1, 2, 999999999999]
    df = P.unrated_candidates(spark, root, users=users)
    sql = f"""
    WITH r AS ({P.RATINGS_DEDUP_SQL}), u AS (SELECT unnest([1, 2, 999999999999]) AS user_id),
    c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id)
    SELECT u.user_id, m.movie_id, coalesce(c.n, 0) AS count FROM u, movies m LEFT JOIN c USING (movie_id)
    WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
    """
    assert_same(df, duck, sql)
    n_movies = duck.execute("select count(*) from movies").fetchone()[0]
    assert df.filter("user_id = 999999999999").count() == n_movies
