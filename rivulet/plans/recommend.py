"""Jobs over implicit likes: weightings, neighbourhood models, recommendations and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import neighbours as N
from rivulet.operators import ratings as R
from rivulet.plans.ratings import RATING_CUTOFF, load_ratings


def liked(spark: SparkSession, root: str) -> DataFrame:
    return R.binarize_ratings(load_ratings(spark, root))


def bm25_weights(spark: SparkSession, root: str) -> DataFrame:
    return N.bm25_weights(liked(spark, root))


def cosine_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return N.cosine_neighbours(liked(spark, root), k)


def tfidf_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return N.tfidf_neighbours(liked(spark, root), k)


def bm25_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return N.bm25_neighbours(liked(spark, root), k)


def probe_movies(likes: DataFrame, n: int = 5) -> list[int]:
    """A small data-derived movie list: the n most liked movies plus one id with no likes."""
    top = (likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.desc("c"), "movie_id").limit(n).collect())
    last = likes.agg(F.max("movie_id")).first()[0] or 0
    return [r.movie_id for r in top] + [last + 1]


def probe_users(likes: DataFrame, n: int = 5) -> list[int]:
    """The n users with the most likes plus one id with no likes."""
    top = (likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
           .orderBy(F.desc("c"), "user_id").limit(n).collect())
    last = likes.agg(F.max("user_id")).first()[0] or 0
    return [r.user_id for r in top] + [last + 1]


def similar_movies(spark: SparkSession, root: str, movie_ids: list[int] | None = None, n: int = 20) -> DataFrame:
    likes = liked(spark, root)
    ids = sorted(set(movie_ids if movie_ids is not None else probe_movies(likes)))
    listed = spark.createDataFrame([(int(i),) for i in ids], "movie_id bigint")
    return N.cosine_neighbours(likes, n, items=listed)


def similar_users(spark: SparkSession, root: str, user_ids: list[int] | None = None, n: int = 20) -> DataFrame:
    likes = liked(spark, root)
    ids = user_ids if user_ids is not None else probe_users(likes)
    return N.similar_users(likes, ids, n)


def recommend_from_neighbours(spark: SparkSession, root: str, n: int = 80, exclude_liked: bool = False) -> DataFrame:
    likes = liked(spark, root)
    return N.recommend(likes, N.cosine_neighbours(likes, 20), n, exclude_liked)


def precision_recall_curve(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    train, held = R.time_split(liked(spark, root), RATING_CUTOFF)
    recs = N.recommend(train, N.cosine_neighbours(train, 20), n, exclude_liked=True, users=held)
    return N.precision_recall(recs, held)


def break_even_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return N.break_even(precision_recall_curve(spark, root))


# --- SQL statements of the same results (DuckDB dialect) ---

_LIKED = """
SELECT user_id, movie_id, 1.0::DOUBLE AS x, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings) WHERE rn = 1 AND rating >= 4.0
"""

BM25_WEIGHTS_SQL = f"""
WITH l AS ({_LIKED}),
n AS (SELECT count(DISTINCT movie_id) AS nn FROM l),
d AS (SELECT user_id, count(*) AS df FROM l GROUP BY user_id),
ln_ AS (SELECT movie_id, sum(x) AS len FROM l GROUP BY movie_id),
a AS (SELECT avg(len) AS avg_len FROM ln_)
SELECT l.user_id, l.movie_id,
       5.0 * ln(n.nn / d.df) * l.x * 2.2 / (l.x + 1.2 * (1 - 0.9 + 0.9 * ln_.len / a.avg_len)) AS weight
FROM l JOIN d USING (user_id) JOIN ln_ USING (movie_id), n, a
"""


def _neighbours_sql(weights_cte: str, normalise: bool, k: int = 20, where: str = "") -> str:
    norm = ("v AS (SELECT w.user_id, w.movie_id, w.w / nr.norm AS w FROM w JOIN "
            "(SELECT movie_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY movie_id) nr USING (movie_id) WHERE nr.norm > 0)"
            if normalise else "v AS (SELECT * FROM w WHERE w <> 0)")
    return f"""
WITH {weights_cte},
{norm},
s AS (SELECT a.movie_id, b.movie_id AS neighbour_id, round(sum(a.w * b.w), {N.DIGITS}) AS similarity
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id {where}
      GROUP BY a.movie_id, b.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id) AS rank
      FROM s WHERE similarity > 0)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM r WHERE rank <= {k}
"""


COSINE_NEIGHBOURS_SQL = _neighbours_sql(f"l AS ({_LIKED}), w AS (SELECT user_id, movie_id, x AS w FROM l)", True)

TFIDF_NEIGHBOURS_SQL = _neighbours_sql(
    f"""l AS ({_LIKED}), n AS (SELECT count(DISTINCT movie_id) AS nn FROM l),
d AS (SELECT user_id, count(*) AS df FROM l GROUP BY user_id),
w AS (SELECT l.user_id, l.movie_id, l.x * ln(n.nn / d.df) AS w FROM l JOIN d USING (user_id), n)""", True)

BM25_NEIGHBOURS_SQL = _neighbours_sql(
    f"""l AS ({_LIKED}), n AS (SELECT count(DISTINCT movie_id) AS nn FROM l),
d AS (SELECT user_id, count(*) AS df FROM l GROUP BY user_id),
ln_ AS (SELECT movie_id, sum(x) AS len FROM l GROUP BY movie_id),
a AS (SELECT avg(len) AS avg_len FROM ln_),
w AS (SELECT l.user_id, l.movie_id,
             ln(n.nn / d.df) * l.x * 2.2 / (l.x + 1.2 * (1 - 0.2 + 0.2 * ln_.len / a.avg_len)) AS w
      FROM l JOIN d USING (user_id) JOIN ln_ USING (movie_id), n, a)""", False)


def _recommend_sql(liked_cte: str, n: int, exclude: bool) -> str:
    nb = _neighbours_sql(f"l AS ({liked_cte}), w AS (SELECT user_id, movie_id, x AS w FROM l)", True)
    anti = ("AND NOT EXISTS (SELECT 1 FROM l2 WHERE l2.user_id = sc.user_id AND l2.movie_id = sc.movie_id)"
            if exclude else "")
    return f"""
WITH nb AS ({nb}), l2 AS ({liked_cte}),
sc AS (SELECT l2.user_id, nb.neighbour_id AS movie_id, round(sum(nb.similarity), {N.DIGITS}) AS score
       FROM l2 JOIN nb ON l2.movie_id = nb.movie_id GROUP BY l2.user_id, nb.neighbour_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
      FROM sc WHERE score > 0 {anti})
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM r WHERE rank <= {n}
"""


RECOMMEND_FROM_NEIGHBOURS_SQL = _recommend_sql(_LIKED, 80, False)

_TRAIN_LIKED = f"SELECT * FROM ({_LIKED}) WHERE rated_at < TIMESTAMPTZ '{RATING_CUTOFF}+00'"
_HELD_LIKED = f"SELECT * FROM ({_LIKED}) WHERE rated_at >= TIMESTAMPTZ '{RATING_CUTOFF}+00'"

PRECISION_RECALL_CURVE_SQL = f"""
WITH rec AS ({_recommend_sql(_TRAIN_LIKED, 80, True)}), h AS ({_HELD_LIKED}),
hc AS (SELECT user_id, count(*) AS nh FROM h GROUP BY user_id),
f AS (SELECT rec.user_id, rec.rank, CASE WHEN h.movie_id IS NULL THEN 0 ELSE 1 END AS hit, hc.nh
      FROM rec JOIN hc USING (user_id) LEFT JOIN h ON h.user_id = rec.user_id AND h.movie_id = rec.movie_id),
c AS (SELECT user_id, rank AS k, nh, sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS hits FROM f)
SELECT user_id, CAST(k AS INTEGER) AS k, CAST(hits AS BIGINT) AS hits, hits / k AS precision, hits / nh AS recall FROM c
"""

BREAK_EVEN_CUTOFF_SQL = f"""
WITH c AS ({PRECISION_RECALL_CURVE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(abs(precision - recall), {N.DIGITS}), k) AS rn
      FROM c WHERE hits > 0)
SELECT user_id, k, precision, recall FROM r WHERE rn = 1
"""
