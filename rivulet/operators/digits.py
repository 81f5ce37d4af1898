"""Labelled digit images: fixed-size vectors, pixel moments, scaling and linear SVMs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ratings import hash_unit

NUM_FEATURES = 784


def check_images(images: DataFrame, size: int = NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Split sparse images into (valid, quarantine).

    A row is valid when its indices are within 1..size, strictly ascending
    and as many as its pixels. Quarantined rows keep their columns plus ``reason``.
    """
    idx, pix = F.col("indices"), F.col("pixels")
    in_range = F.forall(idx, lambda i: (i >= 1) & (i <= size))
    ascending = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    same_len = F.size(idx) == F.size(pix)
    reason = (F.when(idx.isNull() | pix.isNull(), F.lit("missing"))
              .when(~in_range, F.lit("index_out_of_range"))
              .when(~ascending, F.lit("indices_not_ascending"))
              .when(~same_len, F.lit("length_mismatch")))
    tagged = images.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def to_dense(valid: DataFrame, size: int = NUM_FEATURES) -> DataFrame:
    """``features``: position p holds the pixel of index p + 1, else 0 (indices/pixels kept).

    Indices are checked to be strictly ascending, so the dense array is a
    single merge: before each pixel come as many zeros as the gap from the
    previous index, and the tail is padded to ``size``. Linear in ``size``
    per row and entirely built-in.
    """
    idx, pix = F.col("indices"), F.col("pixels")
    prev = F.slice(F.concat(F.array(F.lit(0)), idx), 1, F.size(idx))
    entries = F.arrays_zip(idx.alias("i"), pix.alias("x"), prev.alias("p"))
    pieces = F.transform(entries, lambda e: F.concat(F.array_repeat(F.lit(0.0), e["i"] - e["p"] - 1),
                                                      F.array(e["x"])))
    last = F.coalesce(F.try_element_at(idx, F.lit(-1)), F.lit(0))
    dense = F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), F.lit(size) - last))
    return valid.withColumn("features", dense)


def load_vectors(images: DataFrame, size: int = NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Sparse images to fixed-size dense vectors; returns (vectors, quarantine)."""
    valid, bad = check_images(images, size)
    return to_dense(valid, size).select("image_id", "split", "label", "features"), bad


def pixel_moments(images: DataFrame, size: int = NUM_FEATURES, split: str = "train") -> DataFrame:
    """Mean and sample deviation of every position over one split, absent pixels counting as 0.

    Works from the sparse (index, pixel) entries: the count, mean and squared
    deviations of a position's entries are merged with those of its absent
    pixels, so no dense matrix is built. No large sums are subtracted, which
    leaves a constant position a deviation of exactly 0 for any number of images.
    """
    good = images.filter(F.col("split") == split)
    n = good.agg(F.count(F.lit(1)).alias("n"))
    entries = good.select(F.inline(F.arrays_zip(F.col("indices").alias("i"), F.col("pixels").alias("x"))))
    sums = entries.groupBy((F.col("i") - 1).cast("int").alias("position")).agg(
        F.count("x").alias("k"), F.avg("x").alias("avg"), F.var_pop("x").alias("var"), F.min("x").alias("low"), F.max("x").alias("high"))
    positions = images.sparkSession.range(size).select(F.col("id").cast("int").alias("position"))
    j = positions.join(sums, "position", "left").withColumn("_k", F.lit(1)).join(
        F.broadcast(n.withColumn("_k", F.lit(1))), "_k").drop("_k")
    cnt, k = F.col("n"), F.coalesce("k", F.lit(0))
    avg = F.coalesce(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("avg")), F.lit(0.0))
    share = F.try_divide(k.cast("double"), cnt.cast("double"))
    squares = F.coalesce("var", F.lit(0.0)) * k + avg * avg * (cnt - k) * share
    return j.select("position", (avg * share).alias("mean"), F.sqrt(F.when(cnt >= 2, squares / (cnt - 1))).alias("std"))


def sample_deviations(valid: DataFrame, split: str = "train", size: int = NUM_FEATURES) -> DataFrame:
    """One row with ``s``: each position's sample deviation over ``split`` (0 when undefined)."""
    m = pixel_moments(valid, size, split)
    arr = F.sort_array(F.collect_list(F.struct("position", F.coalesce("std", F.lit(0.0)).alias("std"))))
    return m.agg(arr.alias("_a")).select(F.transform("_a", lambda x: x["std"]).alias("s"))


def scale_features(vectors: DataFrame, deviations: DataFrame) -> DataFrame:
    """Divide each position by its deviation without centring (0 where the deviation is 0)."""
    # ``deviations`` is one row of ``size`` doubles: a proven-small broadcast.
    j = vectors.withColumn("_k", F.lit(1)).join(F.broadcast(deviations.withColumn("_k", F.lit(1))), "_k")
    scaled = F.zip_with("features", "s", lambda x, s: F.when(s == 0, F.lit(0.0)).otherwise(x / s))
    return j.select("image_id", "split", "label", scaled.alias("scaled"))


def binary_labels(df: DataFrame, positive: float = 3, negative: float = 5) -> DataFrame:
    """Keep two classes and relabel them 1 and 0."""
    return (df.filter(F.col("label").isin(positive, negative))
            .withColumn("label", F.when(F.col("label") == positive, 1.0).otherwise(0.0)))


def _ml_frame(df: DataFrame, col: str = "scaled") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("features", array_to_vector(col))


@dataclass
class SvmResult:
    model: object
    metrics: DataFrame

    @property
    def coefficients(self):
        return self.model.coefficients

    @property
    def intercept(self) -> float:
        return self.model.intercept


def fit_linear_svm(train: DataFrame, max_iter: int = 10, reg: float = 0.1):
    from pyspark.ml.classification import LinearSVC
    svc = LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=True)
    return svc.fit(_ml_frame(train))


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def binary_svm(valid: DataFrame, positive: float = 3, negative: float = 5, max_iter: int = 10,
               reg: float = 0.1) -> SvmResult:
    """Relabel two digits, scale by the kept training rows' deviations, fit an SVM, score test.

    ``valid`` holds checked sparse images (see ``check_images``).
    """
    kept = binary_labels(valid, positive, negative)
    scaled = scale_features(to_dense(kept), sample_deviations(kept)).persist()
    train, test = scaled.filter(F.col("split") == "train"), scaled.filter(F.col("split") == "test")
    model = fit_linear_svm(train, max_iter, reg)
    pred = model.transform(_ml_frame(test))
    counts = scaled.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                        F.count_if(F.col("split") == "test").alias("test_rows"))
    metrics = counts.withColumn("_k", F.lit(1)).join(accuracy(pred).withColumn("_k", F.lit(1)), "_k").drop("_k")
    return SvmResult(model, metrics)


def one_vs_rest(valid: DataFrame, max_iter: int = 10, reg: float = 0.1) -> DataFrame:
    """One SVM per class against the rest; each test image takes the class with the highest margin."""
    from pyspark.ml.classification import LinearSVC, OneVsRest
    scaled = scale_features(to_dense(valid), sample_deviations(valid)).persist()
    train = _ml_frame(scaled.filter(F.col("split") == "train"))
    test = _ml_frame(scaled.filter(F.col("split") == "test"))
    ovr = OneVsRest(classifier=LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=True), parallelism=4)
    model = ovr.fit(train)
    return model.transform(test).select("image_id", "label", F.col("prediction").alias("predicted"))


def tune_linear_svm(valid: DataFrame, regs: Sequence[float] = (10, 1, 0.1, 0.01, 0.001, 0.0001),
                    train_ratio: float = 0.8, seed: int = 0, positive: float = 3, negative: float = 5,
                    max_iter: int = 10) -> DataFrame:
    """Pick the regularisation by validation accuracy on a seeded split of train, refit, score test."""
    kept = binary_labels(valid, positive, negative)
    scaled = scale_features(to_dense(kept), sample_deviations(kept))
    scaled = scaled.withColumn("_u", hash_unit(seed, "image_id")).persist()
    train = scaled.filter(F.col("split") == "train")
    fit_part, val_part = train.filter(F.col("_u") < train_ratio), train.filter(F.col("_u") >= train_ratio)
    test = scaled.filter(F.col("split") == "test")
    scores = []
    for reg in regs:
        model = fit_linear_svm(fit_part, max_iter, reg)
        scores.append(accuracy(model.transform(_ml_frame(val_part))).first()["accuracy"])
    best = max(range(len(regs)), key=lambda i: (scores[i] if scores[i] is not None else -1.0, -i))
    final = fit_linear_svm(train, max_iter, regs[best])
    test_acc = accuracy(final.transform(_ml_frame(test))).first()["accuracy"]
    rows = [(float(r), scores[i], i == best, test_acc if i == best else None) for i, r in enumerate(regs)]
    scaled.unpersist()
    return valid.sparkSession.createDataFrame(
        rows, "reg double, validation_accuracy double, chosen boolean, test_accuracy double")
