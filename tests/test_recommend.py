import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.plans import recommend as P


@pytest.mark.parametrize("job,sql", [
    (P.bm25_weights, P.BM25_WEIGHTS_SQL),
    (P.cosine_neighbours, P.COSINE_NEIGHBOURS_SQL),
    (P.tfidf_neighbours, P.TFIDF_NEIGHBOURS_SQL),
    (P.bm25_neighbours, P.BM25_NEIGHBOURS_SQL),
    (P.recommend_from_neighbours, P.RECOMMEND_FROM_NEIGHBOURS_SQL),
    (P.precision_recall_curve, P.PRECISION_RECALL_CURVE_SQL),
    (P.break_even_cutoff, P.BREAK_EVEN_CUTOFF_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql, digits=9)


def test_similar_movies_are_cosine_rows(spark, root):
    likes = P.liked(spark, root)
    ids = P.probe_movies(likes, 3)
    sm = P.similar_movies(spark, root, ids + ids[:1]).collect()
    full = P.cosine_neighbours(spark, root).filter(F.col("movie_id").isin(ids)).collect()
    assert sorted(map(tuple, sm)) == sorted(map(tuple, full))
    assert {r.movie_id for r in sm} <= set(ids)


def test_similar_users_brute_force(spark, root):
    likes = P.liked(spark, root).toPandas()
    users = P.probe_users(P.liked(spark, root), 2)
    got = {(r.user_id, r.rank): (r.neighbour_id, round(r.similarity, 9)) for r in P.similar_users(spark, root, users).collect()}
    import math
    sets = likes.groupby("user_id")["movie_id"].apply(set).to_dict()
    for u in users:
        if u not in sets:
            assert not any(k[0] == u for k in got)
            continue
        sims = []
        for v, s in sets.items():
            if v == u:
                continue
            c = len(sets[u] & s)
            if c:
                sims.append((-round(c / math.sqrt(len(sets[u]) * len(s)), 12), v))
        sims.sort()
        want = [(v, round(-s, 9)) for s, v in sims[:20]]
        assert [got[(u, k)] for k in range(1, len(want) + 1)] == want
