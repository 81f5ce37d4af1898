import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from compare import data_dir
from rivulet.operators import housing as H
from rivulet.operators import mlp
from rivulet.plans import housing as P


@pytest.mark.parametrize("job,sql", [
    (P.housing_features, P.HOUSING_FEATURES_SQL),
    (P.housing_describe, P.HOUSING_DESCRIBE_SQL),
    (P.mlp_scoring, P.MLP_SCORING_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_describe_approx_within_rank_error(spark, root, duck):
    approx = {r.column: r for r in P.housing_describe_approx(spark, root).collect()}
    exact = {r.column: r for r in P.housing_describe(spark, root).collect()}
    feats = P.housing_features(spark, root)
    for col, e in exact.items():
        a = approx[col]
        assert (a["count"], round(a.mean, 9), a["min"], a["max"]) == (e["count"], round(e.mean, 9), e["min"], e["max"])
        vals = sorted(r[0] for r in feats.select(col).dropna().collect())
        n = len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            ranks = [i for i, v in enumerate(vals) if v == a[name]]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id long, a double, b double")
    got = {r.column: r for r in H.describe_columns(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 0 and got["a"].mean is None and got["a"].p50 is None
    assert got["b"]["count"] == 1 and got["b"].std is None and got["b"].p25 == 2.0 and got["b"].p75 == 2.0


def test_shuffled_split_counts_and_stability(spark, root):
    n = spark.read.parquet(f"{root}/housing_blocks.parquet").count()
    s = P.housing_shuffled_split(spark, root, head=600, tail=300)
    counts = {r.part: r["count"] for r in s.groupBy("part").count().collect()}
    train = min(600, n)
    assert counts.get("train") == train and counts.get("validation", 0) == min(300, n - train)
    again = P.housing_shuffled_split(spark, root, head=600, tail=300)
    assert s.exceptAll(again).count() == 0
    other = P.housing_shuffled_split(spark, root, head=600, tail=300, seed=1)
    assert s.exceptAll(other).count() > 0


def test_minibatches_laws(spark, root):
    mb = P.housing_minibatches(spark, root, batch_size=30, epochs=3)
    n_train = P.housing_shuffled_split(spark, root).filter("part = 'train'").count()
    assert mb.count() == 3 * n_train
    sizes = mb.filter("epoch = 1").groupBy("batch_id").count().collect()
    full = [r["count"] for r in sizes]
    assert sorted(full)[-1] == 30 and sum(1 for c in full if c != 30) <= 1
    steps = mb.groupBy("epoch").agg(F.sort_array(F.collect_set("step")).alias("s"), F.countDistinct("batch_id").alias("nb")).collect()
    for r in steps:
        assert r.s == list(range(r.nb))
    per = mb.groupBy("block_id", "epoch").count().filter("count > 1").count()
    assert per == 0
    memb = mb.groupBy("block_id").agg(F.countDistinct("batch_id").alias("b")).filter("b > 1").count()
    assert memb == 0


def test_linear_baseline_matches_numpy(spark, root):
    out = P.housing_linear_baseline(spark, root).first()
    feats = H.complete_rows(P.housing_features(spark, root), H.RAW_FEATURES + ["target"]).toPandas()
    x = np.column_stack([np.ones(len(feats)), feats[H.RAW_FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, feats["target"].to_numpy(), rcond=None)
    rmse = float(np.sqrt(np.mean((x @ beta - feats["target"].to_numpy()) ** 2)))
    assert out.rows == len(feats) and abs(out.rmse - rmse) < 1e-6 * max(1.0, rmse)


def test_scoring_expression_matches_numpy(spark, root):
    net = P.scoring_network(spark, root)
    scored = P.mlp_scoring(spark, root).toPandas().set_index("block_id")
    feats = P.housing_features(spark, root).toPandas().set_index("block_id")
    ok = feats[H.FEATURES].notna().all(axis=1)
    want = mlp.forward_numpy(net, feats.loc[ok, H.FEATURES].to_numpy(dtype=float))
    np.testing.assert_allclose(scored.loc[ok, "predicted"].to_numpy(), want, rtol=1e-9, atol=1e-9)
    assert scored.loc[~ok, "predicted"].isna().all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = mlp.init_network(["a", "b", "c"], hidden=(4, 3), seed=2)
    x, y = rng.normal(size=(10, 3)), rng.normal(size=10)
    gws, gbs = mlp._gradients(net, x, y)

    def loss(n):
        h = x
        for k, (w, b) in enumerate(zip(n.weights, n.biases)):
            h = h @ w + b
            if k < len(n.weights) - 1:
                h = np.maximum(h, 0)
        return float(np.mean((h[:, 0] - y) ** 2))
    flat = net.flat()
    analytic = np.concatenate([a.ravel() for pair in zip(gws, gbs) for a in pair])
    eps = 1e-6
    for i in range(0, len(flat), 3):
        d = np.zeros_like(flat); d[i] = eps
        num = (loss(net.with_flat(flat + d)) - loss(net.with_flat(flat - d))) / (2 * eps)
        assert abs(num - analytic[i]) < 1e-5


def test_mlp_learns(spark, root):
    import os
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    curve = P.housing_mlp_regression(spark, big, steps=2000, rate=0.01).collect()
    assert len(curve) == 10
    assert curve[-1].train_rmse < curve[0].train_rmse
    baseline = P.housing_linear_baseline(spark, big).first().rmse
    assert curve[-1].validation_rmse < 1.3 * baseline


def test_scoring_sql_matches_spark(spark, root, duck):
    net = P.scoring_network(spark, root)
    got = P.mlp_scoring(spark, root)
    sql = f"SELECT block_id, {mlp.predict_sql(net)} AS predicted FROM ({P.HOUSING_FEATURES_SQL})"
    assert_same(got, duck, sql, digits=6)


def test_learning_curve_comes_down_to_the_linear_error(spark):
    curve = P.housing_learning_curve(spark, data_dir("sf0.1")).orderBy("period").collect()
    complete = H.complete_rows(P.housing_features(spark, data_dir("sf0.1")), H.FEATURES + [H.TARGET]).count()
    assert [r.period for r in curve] == list(range(1, 11))
    assert all(r.train_rows + r.validation_rows == complete for r in curve)
    assert curve[-1].train_rmse < curve[0].train_rmse
    assert curve[-1].validation_rmse <= 1.01 * curve[-1].baseline_rmse
