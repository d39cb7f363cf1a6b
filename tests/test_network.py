"""The price network's building blocks: scoring, the forward pass as a column, and training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.models import network as NN


@pytest.fixture(scope="module")
def scored_rows(spark):
    # Made-up rows for the test, with a null input and a null label among them.
    rows = [(float(i) / 50.0, 2.0 * i / 50.0 + 1.0) for i in range(400)] + [(None, 1.0), (0.3, None)]
    return spark.createDataFrame(rows, "x double, y double")


def test_batched_mse_matches_numpy(scored_rows):
    thetas = [NN.init_params(NN.NetworkConfig(seed=s)) for s in range(4)]
    got = NN.mse_per_theta(scored_rows.repartition(3), thetas, 64)
    pdf = scored_rows.toPandas().dropna()
    x, y = pdf["x"].to_numpy(), pdf["y"].to_numpy()
    want = [float(np.mean((NN.forward(th, x, 64) - y) ** 2)) for th in thetas]
    assert np.allclose(got, want, rtol=1e-9)


def test_prediction_column_matches_forward(scored_rows):
    theta = NN.init_params(NN.NetworkConfig(seed=3))
    rows = scored_rows.where(F.col("x").isNotNull()).select(
        "x", NN.predict_column(theta, "x", 64).alias("p")).collect()
    x = np.array([r.x for r in rows])
    assert np.allclose([r.p for r in rows], NN.forward(theta, x, 64), rtol=1e-9, atol=1e-12)
    null_row = scored_rows.where(F.col("x").isNull()).select(NN.predict_column(theta, "x", 64)).first()
    assert null_row[0] is None


def test_training_learns_a_line_on_held_out_rows(spark):
    # Made-up linear data for the test: y = 3x + 1 on a grid, every fifth row held out.
    n = 3000
    data = spark.range(n).select(
        (F.col("id") / F.lit(n / 2.0) - 1.0).alias("x"), F.col("id").cast("string").alias("order_key"))
    data = data.withColumn("y", F.col("x") * 3.0 + 1.0).withColumn("shard", F.lit(0))
    train = data.where(F.col("order_key").cast("long") % 5 != 0)
    test = data.where(F.col("order_key").cast("long") % 5 == 0)
    cfg = NN.NetworkConfig(epochs=5)
    trained = NN.train(train, test, cfg)
    assert [e for e, _, _ in trained.history] == [1, 2, 3, 4, 5]
    held_out = [h for _, _, h in trained.history]
    y_var = float(np.var(np.array([r.y for r in test.collect()])))
    assert held_out[-1] < held_out[0]
    assert held_out[-1] < 0.1 * y_var


def test_one_shard_equals_plain_adam(spark):
    rng = np.random.default_rng(7)
    rows = [(str(k), float(x), float(np.sin(x))) for k, x in enumerate(rng.normal(size=533))]  # made-up data
    data = spark.createDataFrame(rows, "order_key string, x double, y double").withColumn("shard", F.lit(0))
    cfg = NN.NetworkConfig(epochs=3, shards=1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # not a multiple of the mini-batch
    try:
        trained = NN.train(data.repartition(5), None, cfg)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    theta = NN.init_params(cfg)
    m = v = np.zeros_like(theta)
    t = 0
    for epoch in range(1, 4):
        ordered = data.orderBy(*NN.epoch_order(epoch, cfg)).select("x", "y").toPandas().to_numpy()
        for at in range(0, len(ordered), cfg.batch_size):
            _, g = NN.loss_and_grad(theta, *ordered[at:at + cfg.batch_size].T, cfg.hidden)
            t += 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            theta = theta - 0.001 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-7 / np.sqrt(1 - 0.999 ** t))
    assert np.allclose(trained.theta, theta, rtol=1e-9, atol=1e-12)
