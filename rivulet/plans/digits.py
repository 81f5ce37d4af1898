"""Jobs over labelled digit images: vectors, moments, scaling and linear SVM classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import digits as D
from rivulet.sources.tables import read_table


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return D.check_images(read_table(spark, root, "digit_images"))[0]


def digit_vectors_load(spark: SparkSession, root: str) -> DataFrame:
    return D.load_vectors(read_table(spark, root, "digit_images"))[0]


def digit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return D.load_vectors(read_table(spark, root, "digit_images"))[1]


def pixel_moments(spark: SparkSession, root: str) -> DataFrame:
    return D.pixel_moments(_valid(spark, root))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid(spark, root)
    return D.scale_features(D.to_dense(valid), D.sample_deviations(valid))


def binary_svm_3_vs_5(spark: SparkSession, root: str) -> DataFrame:
    result = D.binary_svm(_valid(spark, root))
    return result.metrics


def one_vs_rest_svm(spark: SparkSession, root: str) -> DataFrame:
    return D.one_vs_rest(_valid(spark, root))


def svm_reg_tuning(spark: SparkSession, root: str) -> DataFrame:
    return D.tune_linear_svm(_valid(spark, root))


# --- SQL statements of the same results (DuckDB dialect) ---

_VALID_IMAGES = """
SELECT * FROM digit_images
WHERE list_bool_and(list_transform(indices, lambda i: i BETWEEN 1 AND 784))
  AND list_sort(indices) = indices AND len(list_distinct(indices)) = len(indices) AND len(indices) = len(pixels)
"""

DIGIT_VECTORS_LOAD_SQL = f"""
SELECT image_id, split, label,
       list_transform(range(1, 785), lambda p: coalesce(pixels[list_position(indices, p)], 0.0)) AS features
FROM ({_VALID_IMAGES})
"""

PIXEL_MOMENTS_SQL = f"""
WITH v AS ({DIGIT_VECTORS_LOAD_SQL}),
e AS (SELECT unnest(features) AS x, unnest(range(0, 784)) AS position FROM v WHERE split = 'train')
SELECT CAST(position AS INTEGER) AS position, avg(x) AS mean, stddev_samp(x) AS std FROM e GROUP BY position
"""

SCALE_FEATURES_SQL = f"""
WITH v AS ({DIGIT_VECTORS_LOAD_SQL}),
m AS ({PIXEL_MOMENTS_SQL}),
s AS (SELECT list(coalesce(std, 0.0) ORDER BY position) AS s FROM m)
SELECT image_id, split, label,
       list_transform(range(1, 785), lambda p: CASE WHEN s.s[p] = 0 THEN 0.0 ELSE features[p] / s.s[p] END) AS scaled
FROM v, s
"""

DIGIT_QUARANTINE_SQL = """
SELECT image_id, split, label, indices, pixels,
       CASE WHEN NOT list_bool_and(list_transform(indices, lambda i: i BETWEEN 1 AND 784)) THEN 'index_out_of_range'
            WHEN NOT (list_sort(indices) = indices AND len(list_distinct(indices)) = len(indices)) THEN 'indices_not_ascending'
            WHEN len(indices) <> len(pixels) THEN 'length_mismatch' END AS reason
FROM digit_images
WHERE NOT (list_bool_and(list_transform(indices, lambda i: i BETWEEN 1 AND 784))
           AND list_sort(indices) = indices AND len(list_distinct(indices)) = len(indices) AND len(indices) = len(pixels))
"""
