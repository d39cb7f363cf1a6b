"""Approximate nearest neighbours with balanced posting lists.

A bounded sample is halved again and again into equally large clusters; their centroids form a
graph that every task searches in memory. Each vector goes to the list of its nearest centroid
and, near a boundary, to those of others almost as near. A query reads the lists whose centroids
are not much farther than its nearest one, and more if those hold too few vectors. Distances are exact. Vectors of each length have centroids
and lists of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class Index:
    """Parameters of an index.

    ``sample`` vectors at most are used to place the centroids, ``list_size`` is how many sampled
    vectors share one, and ``block`` is how many vectors of a list are searched in one task.
    A vector is stored in up to ``copies`` lists whose centroid is at most ``store_ratio`` times as
    far as the nearest; a query reads up to ``probes`` lists within ``read_ratio``. Where they hold fewer vectors
    than it asks for, it reads farther ones, in the end all.
    """

    sample: int = 20_000
    list_size: int = 100
    copies: int = 4
    store_ratio: float = 1.15
    probes: int = 72
    read_ratio: float = 1.6
    block: int = 4_000


@dataclass(frozen=True)
class Centroids:
    """Cluster centres and, for each, the numbers of some others: the nearest and a few far ones."""

    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of and distances to about the ``n`` nearest centres, by walking the graph from a few of them."""
        width = min(max(n, 8), len(self.points))
        rows = np.arange(len(vectors))[:, None]
        best = np.tile(np.linspace(0, len(self.points) - 1, width).astype(np.int64), (len(vectors), 1))
        while True:
            seen = np.sort(np.concatenate([best, self.links[best].reshape(len(vectors), -1)], axis=1), axis=1)
            far = ((self.points[seen] - vectors[:, None, :]) ** 2).sum(axis=2)
            far[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf  # seen twice
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            new = seen[rows, order]
            if np.array_equal(np.sort(new, axis=1), np.sort(best, axis=1)):
                return new[:, :n], np.sqrt(far[rows, order])[:, :n]
            best = new


def _halves(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Means of clusters of at most ``size`` points, each cut at the median between two centres."""
    if len(points) <= size:
        yield points.mean(axis=0)
        return
    a, b = points[0], points[((points - points[0]) ** 2).sum(axis=1).argmax()]
    for _ in range(5):
        side = ((points - a) ** 2).sum(axis=1) - ((points - b) ** 2).sum(axis=1)
        order = np.argsort(side, kind="stable")
        left, right = points[order[: len(order) // 2]], points[order[len(order) // 2:]]
        a, b = left.mean(axis=0), right.mean(axis=0)
    yield from _halves(left, size)
    yield from _halves(right, size)


def fit_centroids(sample: np.ndarray, size: int, links: int = 12) -> Centroids:
    """Centres of a sample with their graph."""
    points = np.array(list(_halves(sample, size)))
    near = np.stack([np.argsort(((points - p) ** 2).sum(axis=1), kind="stable")[: links + 1] for p in points])
    far = np.random.default_rng(1).integers(0, len(points), (len(points), 4))
    return Centroids(points, np.concatenate([near, far], axis=1))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null, no infinite or missing component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 10, index: Index = Index()
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found rows for each row that ``queries`` selects.

    ``vectors`` has ``vec_id, embedding``. Ties go to the smaller id, and a row is no neighbour of
    its own. Vectors that cannot be compared take no part, and a row's neighbours are vectors as long
    as its own. Equal vectors are stored once with their k + 1 smallest ids: no more can be among the
    k nearest, so a vector that a third of all rows share costs no more than any other.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    points = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0])
    points = points.checkpoint()
    sample = points.orderBy(F.xxhash64("point")).limit(index.sample).select("embedding").toPandas()["embedding"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_length = {n: np.array(part.tolist(), float) for n, part in sample.groupby(sample.map(len))}
    sent = spark.sparkContext.broadcast({n: fit_centroids(part, index.list_size) for n, part in by_length.items()})

    def lists(ratio: float, most: int, held: dict[int, np.ndarray] | None = None, least: int = 0) -> Column:
        @F.arrow_udf("array<int>")
        def choose(given: pa.Array) -> pa.Array:
            out = [[0]] * len(given)  # a length too rare to be in the sample has one list
            lengths = pc.list_value_length(given).to_numpy()
            for length in set(lengths.tolist()) & set(sent.value):
                rows = np.flatnonzero(lengths == length)
                for part in np.split(rows, range(256, len(rows), 256)):
                    number, far = sent.value[length].nearest(np.array(given.take(pa.array(part)).to_pylist(), float), most)
                    for row, n, f in zip(part, number, far):
                        near = f <= ratio * f[0] + 1e-12
                        if held:
                            near |= np.cumsum(held[length][n]) - held[length][n] < least
                        enough = not held or held[length][n[near]].sum() >= least
                        out[row] = n[near].tolist() if enough else list(range(len(held[length])))
            return pa.array(out, pa.list_(pa.int32()))

        return choose("embedding")

    length = F.size("embedding").alias("length")
    stored = points.select("point", "embedding", "ids", length, F.posexplode(lists(index.store_ratio, index.copies)).alias("copy", "list"))
    stored = stored.checkpoint()
    held = {n: np.zeros(len(c.points), np.int64) for n, c in sent.value.items()}
    for r in stored.where("copy = 0").groupBy("length", "list").count().toLocalIterator():  # one row per centroid or rare length
        if r["length"] in held:
            held[r["length"]][r["list"]] = r["count"]
    blocks = stored.groupBy("length", "list").agg(F.ceil(F.count("*") / index.block).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row per centroid, of which the sample's size allows few, or rare length
    stored = stored.join(blocks, ["length", "list"]).withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))

    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = asked.join(points.select("embedding", "point"), "embedding").checkpoint()
    probes = asked.select("point", "embedding").distinct()
    probes = probes.select("point", "embedding", length, F.explode(lists(index.read_ratio, index.probes, held, k + 1)).alias("list"))
    probes = probes.join(blocks, ["length", "list"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(wanted):
            points = np.array(held["embedding"].tolist(), float)
            for point, q in zip(wanted["point"], wanted["embedding"]):
                far = np.sqrt(((points - np.asarray(q, float)) ** 2).sum(axis=1))
                cut = np.partition(far, k)[k] if len(far) > k else np.inf
                near = np.flatnonzero(far <= cut)
                found = sorted((far[i], v) for i in near for v in held["ids"].iat[i])[: k + 1]
                out += [(point, int(v), float(d)) for d, v in found]
        return pd.DataFrame(out, columns=["point", "vec_id", "score"])

    probes = probes.select(*(F.col(c).alias(c) for c in ("length", "list", "block", "point", "embedding")))  # apart from stored
    keys = ["length", "list", "block"]
    found = stored.groupBy(keys).cogroup(probes.groupBy(keys)).applyInPandas(search, "point long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("point").orderBy("score", "vec_id"))
    best = found.distinct().withColumn("n", rank).where(F.col("n") <= k + 1).drop("n")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.select("query_id", "point").join(best, "point").where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth vector id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(spark, vectors, F.col("vec_id") % 100 == 0)
