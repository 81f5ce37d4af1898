"""A dense ReLU regression network trained on Spark by parameter averaging.

Scoring is a plain Spark expression: with a few hundred weights the whole
forward pass is a tree of multiply-adds and ``greatest(0, x)``, so it runs
inside whole-stage codegen with the weights as literals.

Training follows parallel SGD: rows are hashed into shards, each shard runs
minibatch gradient descent (with gradient-norm clipping) from the current
weights inside ``applyInPandas``, and the driver averages the shard weights
by row count. Only the weights travel to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package


@dataclass
class Network:
    """Layer weights ``W[k]`` (in x out) and biases ``b[k]``; inputs are standardised first."""
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    inputs: list[str]
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)
    target_mean: float = 0.0
    target_std: float = 1.0

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for pair in zip(self.weights, self.biases) for a in pair])

    def with_flat(self, v: np.ndarray) -> "Network":
        ws, bs, i = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(v[i:i + w.size].reshape(w.shape)); i += w.size
            bs.append(v[i:i + b.size].copy()); i += b.size
        return Network(ws, bs, self.inputs, self.means, self.stds, self.target_mean, self.target_std)


def init_network(inputs: Sequence[str], hidden: Sequence[int] = (8, 8, 8), seed: int = 0,
                 means=None, stds=None, target_mean: float = 0.0, target_std: float = 1.0) -> Network:
    """Glorot-uniform weights and zero biases, repeatable from ``seed``."""
    rng = np.random.default_rng(seed)
    sizes = [len(inputs), *hidden, 1]
    ws, bs = [], []
    for a, b in zip(sizes[:-1], sizes[1:]):
        lim = np.sqrt(6.0 / (a + b))
        ws.append(rng.uniform(-lim, lim, size=(a, b)))
        bs.append(np.zeros(b))
    n = len(inputs)
    return Network(ws, bs, list(inputs), list(means or [0.0] * n), list(stds or [1.0] * n), target_mean, target_std)


def add_prediction(df: DataFrame, net: Network, out: str = "predicted") -> DataFrame:
    """Adds the network's prediction, computed layer by layer in projections.

    Each layer is its own projection of a few columns, so every neuron is
    computed once (Spark does not merge projections that would repeat
    non-trivial expressions). Rows with a missing input get null.
    """
    names = [f"_h0_{i}" for i in range(len(net.inputs))]
    df = df.select("*", *[((F.col(c) - F.lit(m)) / F.lit(s or 1.0)).alias(n)
                          for c, m, s, n in zip(net.inputs, net.means, net.stds, names)])
    last = len(net.weights) - 1
    temp = list(names)
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        nxt = []
        for j in range(w.shape[1]):
            acc = F.lit(float(b[j]))
            for i, x in enumerate(names):
                acc = acc + F.col(x) * F.lit(float(w[i, j]))
            nxt.append((acc if k == last else F.greatest(F.lit(0.0), acc)).alias(f"_h{k + 1}_{j}"))
        df = df.select("*", *nxt)
        names = [f"_h{k + 1}_{j}" for j in range(w.shape[1])]
        temp += names
    complete = None
    for c in net.inputs:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    # ``greatest`` skips nulls, so rows with a missing input are scored as null explicitly.
    pred = F.when(complete, F.col(names[0]) * F.lit(net.target_std) + F.lit(net.target_mean))
    return df.withColumn(out, pred).drop(*temp)


def predict_sql(net: Network, means: list[str] | None = None, stds: list[str] | None = None) -> str:
    """The same prediction as a SQL expression (ANSI arithmetic; ``greatest`` for ReLU).

    ``means`` and ``stds`` may replace the network's standardisation
    constants with SQL expressions (for example columns of a statistics row).
    """
    ms = means or [f"({m!r})" for m in net.means]
    ss = stds or [f"({(s or 1.0)!r})" for s in net.stds]
    layer = [f"(({c} - {m}) / {s})" for c, m, s in zip(net.inputs, ms, ss)]
    last = len(net.weights) - 1
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        nxt = []
        for j in range(w.shape[1]):
            acc = f"({float(b[j])!r}" + "".join(f" + {x} * ({float(w[i, j])!r})" for i, x in enumerate(layer)) + ")"
            nxt.append(acc if k == last else f"greatest(0.0, {acc})")
        layer = nxt
    complete = " AND ".join(f"{c} IS NOT NULL" for c in net.inputs)
    return f"(CASE WHEN {complete} THEN {layer[0]} * ({net.target_std!r}) + ({net.target_mean!r}) END)"


def forward_numpy(net: Network, x: np.ndarray) -> np.ndarray:
    h = (x - np.asarray(net.means)) / np.where(np.asarray(net.stds) == 0, 1.0, np.asarray(net.stds))
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        h = h @ w + b
        if k < len(net.weights) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0] * net.target_std + net.target_mean


def _gradients(net: Network, x: np.ndarray, y: np.ndarray):
    """Mean squared error gradients for standardised x and y (backpropagation)."""
    acts, pre = [x], []
    h = x
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        z = h @ w + b
        pre.append(z)
        h = np.maximum(z, 0.0) if k < len(net.weights) - 1 else z
        acts.append(h)
    delta = (acts[-1][:, 0] - y)[:, None] * (2.0 / len(y))
    gws, gbs = [None] * len(net.weights), [None] * len(net.weights)
    for k in range(len(net.weights) - 1, -1, -1):
        gws[k] = acts[k].T @ delta
        gbs[k] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ net.weights[k].T) * (pre[k - 1] > 0)
    return gws, gbs


def local_sgd(net: Network, x: np.ndarray, y: np.ndarray, steps: int, rate: float, batch_size: int,
              clip: float, rng: np.random.Generator) -> Network:
    """``steps`` minibatch gradient steps on standardised data, clipping the gradient norm at ``clip``."""
    ws = [w.copy() for w in net.weights]
    bs = [b.copy() for b in net.biases]
    cur = Network(ws, bs, net.inputs, net.means, net.stds, net.target_mean, net.target_std)
    n = len(y)
    if n == 0:
        return cur
    order = rng.permutation(n)
    pos = 0
    for _ in range(steps):
        if pos + batch_size > n:
            order, pos = rng.permutation(n), 0
        idx = order[pos:pos + batch_size]
        pos += batch_size
        gws, gbs = _gradients(cur, x[idx], y[idx])
        norm = np.sqrt(sum((g * g).sum() for g in gws) + sum((g * g).sum() for g in gbs))
        scale = clip / norm if clip and norm > clip else 1.0
        for k in range(len(ws)):
            ws[k] -= rate * scale * gws[k]
            bs[k] -= rate * scale * gbs[k]
    return cur


def _shard_trainer(net: Network, period: int, key: str, inputs: list[str], label: str, steps: int, rate: float,
                   batch_size: int, clip: float, seed: int):
    """The per-shard step of one round: local SGD from the current weights on that shard's rows."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        x = pdf[inputs].to_numpy(dtype=float)
        x = (x - np.asarray(net.means)) / np.asarray([s or 1.0 for s in net.stds])
        y = (pdf[label].to_numpy(dtype=float) - net.target_mean) / (net.target_std or 1.0)
        shard = int(pdf["_shard"].iloc[0])
        rng = np.random.default_rng([seed, period, shard])
        out = local_sgd(net, x, y, steps, rate, batch_size, clip, rng)
        return pd.DataFrame({"rows": [len(y)], "w": [out.flat().tolist()]})
    return run


def _errors(net: Network, train: DataFrame, validation: DataFrame | None, label: str):
    """Train and validation RMSE of the network in one job (rows tagged by their part)."""
    parts = train.select(F.lit("t").alias("_part"), *net.inputs, label)
    if validation is not None:
        parts = parts.unionByName(validation.select(F.lit("v").alias("_part"), *net.inputs, label))
    scored = add_prediction(parts, net, "_pred")
    rows = {r["_part"]: r["rmse"] for r in scored.groupBy("_part").agg(
        F.sqrt(F.avg(F.pow(F.col(label) - F.col("_pred"), 2))).alias("rmse")).collect()}
    return rows.get("t"), rows.get("v")


def fit_mlp(train: DataFrame, validation: DataFrame | None, inputs: Sequence[str], label: str, key: str,
            hidden: Sequence[int] = (8, 8, 8), rate: float = 0.001, steps: int = 5000, batch_size: int = 30,
            clip: float = 5.0, periods: int = 10, shard_rows: int = 200_000, seed: int = 0):
    """Train by parameter averaging; returns (network, learning curve DataFrame).

    Shards hold about ``shard_rows`` rows each; there are four at least. The
    curve has one row per period: ``period``, ``steps`` done so far and
    the train and validation RMSE in the label's units.
    """
    spark = train.sparkSession
    ship_package(spark)
    inputs = list(inputs)
    # Both parts are read once per period for the learning curve: keep them.
    train = train.select(key, *inputs, label).persist()
    if validation is not None:
        validation = validation.select(key, *inputs, label).persist()
    stats = train.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(inputs)],
                      *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(inputs)],
                      F.avg(label).alias("tm"), F.stddev_samp(label).alias("ts")).first()
    net = init_network(inputs, hidden, seed,
                       [stats[f"m_{i}"] or 0.0 for i in range(len(inputs))],
                       [stats[f"s_{i}"] or 1.0 for i in range(len(inputs))],
                       stats["tm"] or 0.0, stats["ts"] or 1.0)
    shards = max(4, -(-stats["n"] // shard_rows))
    shard_col = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(shards)).cast("int")
    data = train.select(key, *inputs, label).withColumn("_shard", shard_col).persist()
    per_period = max(1, steps // periods)
    curve = []
    done = 0
    for period in range(1, periods + 1):
        run = _shard_trainer(net, period, key, inputs, label, per_period, rate, batch_size, clip, seed)
        parts = data.groupBy("_shard").applyInPandas(run, "rows long, w array<double>").collect()
        if parts:
            net = net.with_flat(np.average([p["w"] for p in parts], axis=0, weights=[p["rows"] for p in parts]))
        done += per_period
        curve.append((period, done, *_errors(net, train, validation, label)))
    data.unpersist()
    train.unpersist()
    if validation is not None:
        validation.unpersist()
    schema = "period int, steps int, train_rmse double, validation_rmse double"
    return net, spark.createDataFrame(curve, schema)
