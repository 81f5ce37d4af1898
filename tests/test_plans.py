"""Physical-plan checks: built-in expressions only, top-k without full sorts, pushed filters."""

import pytest

from rivulet.plans import bits, digits, housing, prices, ratings, recommend, sensors, signals, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

RELATIONAL = [ratings.top_rated_movies, ratings.most_active_users, ratings.movie_rating_lists,
              ratings.mean_baseline_rmse, text.top_words, text.greatest_tokens, prices.cross_rates,
              prices.rate_series_points, sensors.stored_readings, sensors.deadman_alerts,
              sensors.sensor_line_protocol, bits.rfid_key_recovery, digits.scale_features,
              housing.housing_describe, housing.mlp_scoring, recommend.cosine_neighbours,
              recommend.precision_recall_curve]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=lambda f: f.__name__)
def test_no_python_in_relational_jobs(spark, root, job):
    p = plan(job(spark, root))
    assert not any(n in p for n in PYTHON_NODES), p


@pytest.mark.parametrize("job", [ratings.top_rated_movies, text.top_words, text.greatest_tokens],
                         ids=lambda f: f.__name__)
def test_top_k_is_take_ordered(spark, root, job):
    assert "TakeOrderedAndProject" in plan(job(spark, root))


def test_neighbour_top_k_limits_before_shuffle(spark, root):
    assert "WindowGroupLimit" in plan(recommend.cosine_neighbours(spark, root))


def test_time_split_filter_is_pushed(spark, root):
    from rivulet.operators import ratings as R
    from rivulet.sources.tables import read_table
    train, _ = R.time_split(read_table(spark, root, "ratings"), ratings.RATING_CUTOFF)
    p = plan(train)
    assert "PushedFilters: [IsNotNull(rated_at), LessThan(rated_at," in p


def test_scan_reads_only_needed_columns(spark, root):
    p = plan(text.line_counts(spark, root))
    assert "ReadSchema: struct<source:string,line_no:bigint,value:string>" in p
    p = plan(ratings.most_rated_movies(spark, root))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:timestamp>" in p
    p = plan(housing.housing_shuffled_split(spark, root))
    # The ranked rows are stored once and read again; a table column that had been read would be among them.
    assert "block_id:bigint" in p and not any(f"{c}:double" in p for c in housing.H.RAW_FEATURES)


@pytest.mark.parametrize("job", [ratings.movie_rating_stats, sensors.stored_readings, bits.combination_bias,
                                 recommend.cosine_neighbours], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, root, job):
    a = sorted(map(repr, job(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sorted(map(repr, job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
