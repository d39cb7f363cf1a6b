"""A small regression network (one input, one hidden ReLU layer, one linear output) trained
on Spark.

Training runs one Spark job per epoch. Rows are dealt by key hash to shards, one partition each.
Spark sorts a shard into the epoch's random order, spilling what does not fit, and passes it on in
Arrow batches, so a task holds one batch at a time however many rows its shard has. Each shard
runs mini-batch Adam in NumPy from the same weights and optimizer state, and the driver averages
what they return by shard size (model averaging). With one shard this is plain mini-batch Adam.
Only the 193 weights and their moments travel between the driver and the tasks.

Predictions are built-in column expressions with the weights as literals. The held-out loss of
all epochs is one Arrow-batched pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class NetworkConfig:
    hidden: int = 64
    epochs: int = 10
    batch_size: int = 32
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    seed: int = 42
    shards: int = 4


@dataclass
class TrainedNetwork:
    theta: np.ndarray
    config: NetworkConfig
    history: list[tuple[int, float, float]] = field(default_factory=list)


def init_params(cfg: NetworkConfig) -> np.ndarray:
    """Glorot-uniform weights and zero biases, seeded."""
    rng = np.random.default_rng(cfg.seed)
    h = cfg.hidden
    limit = math.sqrt(6.0 / (1 + h))
    w1 = rng.uniform(-limit, limit, h)
    w2 = rng.uniform(-limit, limit, h)
    return np.concatenate([w1, np.zeros(h), w2, np.zeros(1)])


def unpack(theta: np.ndarray, hidden: int):
    return theta[:hidden], theta[hidden:2 * hidden], theta[2 * hidden:3 * hidden], theta[3 * hidden]


def forward(theta: np.ndarray, x: np.ndarray, hidden: int) -> np.ndarray:
    w1, b1, w2, b2 = unpack(theta, hidden)
    return np.maximum(np.outer(x, w1) + b1, 0.0) @ w2 + b2


def loss_and_grad(theta: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int):
    """Mean squared error of a batch and its gradient with respect to all parameters."""
    w1, b1, w2, b2 = unpack(theta, hidden)
    pre = np.outer(x, w1) + b1
    act = np.maximum(pre, 0.0)
    err = act @ w2 + b2 - y
    d = 2.0 * err / len(y)
    g_w2 = act.T @ d
    g_b2 = d.sum()
    d_pre = np.outer(d, w2) * (pre > 0)
    g_w1 = d_pre.T @ x
    g_b1 = d_pre.sum(axis=0)
    return float(np.mean(err * err)), np.concatenate([g_w1, g_b1, g_w2, [g_b2]])


def minibatches(frames: Iterable[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``x`` and ``y`` in runs of ``size`` rows across the borders of the frames; the last run may be shorter."""
    rest = np.empty((2, 0))
    for frame in frames:
        rest = np.concatenate([rest, frame[["x", "y"]].to_numpy(dtype=float).T], axis=1)
        whole = rest.shape[1] // size * size
        yield from (tuple(rest[:, at:at + size]) for at in range(0, whole, size))
        rest = rest[:, whole:]
    if rest.shape[1]:
        yield rest[0], rest[1]


def adam_epoch(theta, m, v, t, batches: Iterable[tuple[np.ndarray, np.ndarray]], cfg: NetworkConfig):
    """One pass of Adam over mini-batches of (x, y): the new state, the number of rows and their summed loss."""
    n, loss_sum = 0, 0.0
    for x, y in batches:
        loss, g = loss_and_grad(theta, x, y, cfg.hidden)
        n += len(y)
        loss_sum += loss * len(y)
        t += 1
        m = cfg.beta1 * m + (1 - cfg.beta1) * g
        v = cfg.beta2 * v + (1 - cfg.beta2) * g * g
        step = cfg.learning_rate * math.sqrt(1 - cfg.beta2 ** t) / (1 - cfg.beta1 ** t)
        theta = theta - step * m / (np.sqrt(v) + cfg.epsilon)
    return theta, m, v, t, n, loss_sum


_SHARD_SCHEMA = "n long, loss_sum double, steps long, theta array<double>, m array<double>, v array<double>"


def _epoch_fn(theta, m, v, t, cfg: NetworkConfig):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        th, mm, vv, steps, n, loss_sum = adam_epoch(theta, m, v, t, minibatches(frames, cfg.batch_size), cfg)
        if n:
            yield pd.DataFrame({"n": [n], "loss_sum": [loss_sum], "steps": [steps],
                                "theta": [th.tolist()], "m": [mm.tolist()], "v": [vv.tolist()]})

    return run


def epoch_order(epoch: int, cfg: NetworkConfig) -> list[Column]:
    """A random order of rows that depends only on their keys, the seed and the epoch; ties are equal rows."""
    return [F.xxhash64("order_key", F.lit(epoch), F.lit(cfg.seed)), F.col("order_key"), F.col("x"), F.col("y")]


def predict_column(theta: np.ndarray, x: Column | str, hidden: int) -> Column:
    """The forward pass as one built-in expression; null input gives null output."""
    xc = F.col(x) if isinstance(x, str) else x
    w1, b1, w2, b2 = unpack(theta, hidden)
    terms = [F.greatest(F.lit(0.0), xc * F.lit(float(a)) + F.lit(float(b))) * F.lit(float(c))
             for a, b, c in zip(w1, b1, w2)]
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return F.when(xc.isNotNull(), terms[0] + F.lit(float(b2)))


def mse_per_theta(df: DataFrame, thetas: list[np.ndarray], hidden: int,
                  x: str = "x", y: str = "y") -> list[float]:
    """Mean squared error of each parameter vector over ``df``, in one pass.

    Each Arrow batch is scored for every vector with NumPy and reduced to sums of squared
    errors; Spark adds the per-batch sums. Weights as expression literals would instead
    compile a new plan for every vector. Rows with a null input or label are skipped.
    """
    if not thetas:
        return []
    stack = [np.asarray(th, dtype=float) for th in thetas]

    def partial_sums(batches):
        for pdf in batches:
            xs = pdf[x].to_numpy(dtype=float, na_value=np.nan)
            ys = pdf[y].to_numpy(dtype=float, na_value=np.nan)
            keep = ~(np.isnan(xs) | np.isnan(ys))
            xs, ys = xs[keep], ys[keep]
            sse = [float(np.dot(e, e)) for e in (forward(th, xs, hidden) - ys for th in stack)]
            yield pd.DataFrame({"i": np.arange(len(stack), dtype="int32"), "sse": sse,
                                "n": np.full(len(stack), len(ys), dtype="int64")})

    sums = (df.select(x, y).mapInPandas(partial_sums, "i int, sse double, n long")
            .groupBy("i").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n")).collect())
    by_epoch = {r.i: (r.sse / r.n if r.n else float("nan")) for r in sums}
    return [by_epoch.get(i, float("nan")) for i in range(len(stack))]


def train(train_rows: DataFrame, test_rows: DataFrame | None, cfg: NetworkConfig = NetworkConfig()) -> TrainedNetwork:
    """Train on ``train_rows`` (columns ``x``, ``y``, ``order_key``, ``shard``).

    After every epoch the held-out loss on ``test_rows`` is measured; it never steers
    training. The order of rows follows from ``order_key``, so training does not depend on partitioning.
    """
    theta = init_params(cfg)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    t = 0
    history = []
    # Shuffle the training rows into their shards once; every epoch then sorts the
    # persisted partitions without another exchange. Lost blocks are recomputed from the
    # inputs, which callers pass in already cut from their lineage.
    shards = (train_rows.select("shard", "order_key", "x", "y").repartitionById(cfg.shards, "shard")
              .persist(StorageLevel.MEMORY_AND_DISK))
    losses, thetas = [], []
    try:
        for epoch in range(1, cfg.epochs + 1):
            ordered = shards.sortWithinPartitions(*epoch_order(epoch, cfg)).select("x", "y")
            results = ordered.mapInPandas(_epoch_fn(theta, m, v, t, cfg), _SHARD_SCHEMA).collect()
            if not results:
                break
            total = sum(r.n for r in results)
            weights = [r.n / total for r in results]
            theta = sum(w * np.asarray(r.theta) for w, r in zip(weights, results))
            m = sum(w * np.asarray(r.m) for w, r in zip(weights, results))
            v = sum(w * np.asarray(r.v) for w, r in zip(weights, results))
            t = max(r.steps for r in results)
            losses.append(sum(r.loss_sum for r in results) / total)
            thetas.append(theta)
    finally:
        shards.unpersist()
    # The held-out loss never steers training, so all epochs are scored in one pass.
    held_out = mse_per_theta(test_rows, thetas, cfg.hidden) if test_rows is not None else [float("nan")] * len(thetas)
    history = [(e + 1, loss, val) for e, (loss, val) in enumerate(zip(losses, held_out))]
    return TrainedNetwork(theta, cfg, history)


def with_shards(df: DataFrame, key: Column, cfg: NetworkConfig) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(cfg.shards)).cast("int"))
