import pytest
from pyspark.sql import functions as F

from compare import assert_same
from rivulet.operators import digits as D
from rivulet.plans import digits as P
from rivulet.sources.libsvm import read_libsvm


@pytest.mark.parametrize("job,sql", [
    (P.digit_vectors_load, P.DIGIT_VECTORS_LOAD_SQL),
    (P.pixel_moments, P.PIXEL_MOMENTS_SQL),
    (P.scale_features, P.SCALE_FEATURES_SQL),
])
def test_against_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_quarantine_rules(spark):
    rows = [(1, "train", 3.0, [1, 784], [0.5, 1.0]), (2, "train", 3.0, [785], [0.5]),
            (3, "test", 5.0, [3, 2], [0.1, 0.2]), (4, "test", 5.0, [2, 2], [0.1, 0.2]),
            (5, "test", 5.0, [2], [0.1, 0.2]), (6, "test", 5.0, [], [])]
    df = spark.createDataFrame(rows, "image_id long, split string, label double, indices array<int>, pixels array<double>")
    good, bad = D.load_vectors(df)
    g = {r.image_id: r.features for r in good.collect()}
    assert sorted(g) == [1, 6]
    assert len(g[1]) == 784 and g[1][0] == 0.5 and g[1][783] == 1.0 and sum(g[1]) == 1.5
    assert sorted((r.image_id, r.reason) for r in bad.collect()) == [
        (2, "index_out_of_range"), (3, "indices_not_ascending"), (4, "indices_not_ascending"), (5, "length_mismatch")]


def test_moments_with_one_image_have_null_std(spark):
    df = spark.createDataFrame([(1, "train", 3.0, [1], [0.5])],
                               "image_id long, split string, label double, indices array<int>, pixels array<double>")
    m = {r.position: r for r in D.pixel_moments(df).collect()}
    assert m[0].mean == 0.5 and m[0].std is None and m[5].mean == 0.0


def test_binary_svm_exposes_model(spark, root):
    res = D.binary_svm(D.check_images(spark.read.parquet(f"{root}/digit_images.parquet"))[0])
    row = res.metrics.first()
    assert row.train_rows > 0 and row.test_rows > 0 and 0.0 <= row.accuracy <= 1.0
    assert len(res.coefficients) == 784 and isinstance(res.intercept, float)


def test_svm_quality_at_larger_scale(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    valid = D.check_images(spark.read.parquet(f"{root}/digit_images.parquet"))[0]
    row = D.binary_svm(valid).metrics.first()
    if row.train_rows >= 500:
        assert row.accuracy >= 0.9
    tuned = D.tune_linear_svm(valid).collect()
    assert len(tuned) == 6 and sum(r.chosen for r in tuned) == 1
    chosen = [r for r in tuned if r.chosen][0]
    assert chosen.test_accuracy >= 0.9
    ovr = D.one_vs_rest(valid)
    acc = ovr.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.85
    n_test = valid.filter("split = 'test'").count()
    assert ovr.count() == n_test


def test_libsvm_lines(spark, tmp_path):
    # Made-up lines: two good ones, then a descending, an outside, a broken and an empty one.
    (tmp_path / "a.txt").write_text("5 1:0.5 784:1\n3\n1 4:1 2:1\n1 785:1\n1 x\n\n")
    valid, bad = read_libsvm(spark, str(tmp_path))
    got = {r.label: r.features for r in valid.collect()}
    assert set(got) == {5.0, 3.0} and all(len(v) == 784 for v in got.values())
    assert (got[5.0][0], got[5.0][783], sum(got[5.0]), sum(got[3.0])) == (0.5, 1.0, 1.5, 0.0)
    assert sorted((r.line, r.reason) for r in bad.collect()) == [
        ("", "not_libsvm"), ("1 4:1 2:1", "indices_not_ascending"), ("1 785:1", "index_out_of_range"),
        ("1 x", "not_libsvm")]


def test_constant_pixels_have_no_deviation(spark):
    # 0.1 has no exact binary form, so sums of it and of its squares drift apart.
    rows = spark.range(30011).selectExpr("id as image_id", "'train' as split", "1.0D as label", "array(1, 2) as indices",
                                         "array(0.1D, if(id % 2 = 0, 0.1D, 0.3D)) as pixels").repartition(7)
    got = {r.position: r for r in D.pixel_moments(rows, size=3).collect()}
    assert (got[0].mean, got[0].std) == (0.1, 0.0) and (got[2].mean, got[2].std) == (0.0, 0.0)
    assert abs(got[1].std - 0.1) < 1e-5
