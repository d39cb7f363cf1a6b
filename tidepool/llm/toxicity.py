"""Toxicity scores from a logistic regression over hashed words, word pairs and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning rate, and the L1
penalty keeps a weight at exactly zero until the evidence for it is strong. What is left is a
short list of weights that is sent to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.7

_WORD = re.compile(r"\w+")
#: Odd 64-bit multipliers that tell a pair, and a pair with a word between, from a single word.
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Training:
    """Parameters of a fit. ``max_rows`` labelled rows at most are used, chosen by a hash of their id."""

    max_rows: int = 24_000
    epochs: int = 6
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1


@dataclass(frozen=True)
class Weights:
    """The non-zero weights of a fitted model, by hashed feature."""

    bits: int
    bias: float
    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits)
        out[self.features] = self.values
        return out


def hashed_features(text: str | None, bits: int) -> np.ndarray:
    """Distinct hashed features of a text: words, neighbouring words, and words with one between."""
    words = _WORD.findall((text or "").lower())
    h = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    grams = np.concatenate([h, h[:-1] * _PAIR + h[1:], h[:-2] * _SKIP + h[2:]])
    return np.unique((grams * _PAIR) >> np.uint64(64 - bits)).astype(np.int64)


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, p: Training) -> tuple[float, np.ndarray]:
    """Bias and dense weights after ``p.epochs`` passes over the rows in a seeded order.

    Both classes count the same in total, however rare one is, so that a score of 0.5 stays the even point.
    """
    toxic = min(max(float(labels.sum()), 1.0), max(len(labels) - 1.0, 1.0))
    weight = np.where(labels > 0, len(labels) / toxic, len(labels) / max(len(labels) - toxic, 1.0)) / 2
    z, n = np.zeros(1 << p.bits), np.zeros(1 << p.bits)
    z0 = n0 = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - p.l1, 0.0) / ((p.beta + np.sqrt(n)) / p.alpha + p.l2)

    def bias() -> float:
        return -z0 * p.alpha / (p.beta + np.sqrt(n0))

    order = np.random.default_rng(7)
    for _ in range(p.epochs):
        for k in order.permutation(len(rows)):
            at = rows[k]
            zk, nk, b = z[at], n[at], bias()
            w = weights(zk, nk)
            g = (_sigmoid(b + w.sum()) - labels[k]) * weight[k]
            z[at] = zk + g - (np.sqrt(nk + g * g) - np.sqrt(nk)) / p.alpha * w
            n[at] = nk + g * g
            z0 += g - (np.sqrt(n0 + g * g) - np.sqrt(n0)) / p.alpha * b
            n0 += g * g
    return float(bias()), weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, p: Training = Training()) -> Weights:
    """Fit on ``labels(doc_id, toxic)`` joined to ``docs(doc_id, text)``.

    Texts are hashed where they are read; one task then trains on the chosen rows, which
    ``p.max_rows`` bounds. Null labels are left out; a document labelled twice counts as toxic if
    either label says so. Without any labelled row all weights are zero and every score is 0.5.
    """

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_features(t.as_py(), p.bits) for t in texts], pa.list_(pa.int32()))

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        bias, w = ftrl(list(rows["features"]), rows["toxic"].to_numpy(float), p)
        used = np.flatnonzero(w)
        return pd.DataFrame({"feature": np.append(used, -1), "value": np.append(w[used], bias)})

    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(p.max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows pairs of numbers
    hashed = rows.select("doc_id", "toxic", features("text").alias("features"))
    fitted = hashed.groupBy().applyInPandas(train, "feature long, value double").toPandas()
    feature, value = fitted["feature"].to_numpy(np.int64), fitted["value"].to_numpy(float)
    return Weights(p.bits, float(value[feature < 0].sum()), feature[feature >= 0], value[feature >= 0])


def toxicity(spark: SparkSession, text: Column, weights: Weights) -> Column:
    """Probability that a text is toxic; a null or empty text gets the model's base rate."""
    sent = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        w = model.dense()
        for texts in batches:
            sums = [w[hashed_features(t.as_py(), model.bits)].sum() for t in texts]
            yield pa.array(_sigmoid(model.bias + np.array(sums, float)), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels no model sees, so that they can test it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def trained_weights(spark: SparkSession, sf_dir: str) -> Weights:
    """Weights fitted on the labelled rows of ``documents`` that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def keep_civil(spark: SparkSession, docs: DataFrame, weights: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with their columns unchanged."""
    return docs.where(toxicity(spark, docs["text"], weights) < threshold)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and decision for every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    score = toxicity(spark, docs["text"], trained_weights(spark, sf_dir))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
