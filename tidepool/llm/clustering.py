"""Cluster integer vectors around centroids, found with a vantage-point tree that is rebuilt every round.

A node of the tree has a centroid as its vantage point and splits the others at the median distance
to it. Each vector searches the tree best node first and leaves out the branches that lie farther
than the nearest centroid so far. Those just as far are searched too, so a tie always goes to the
smaller number. All vectors of a batch take their steps together. Distances are exact integers, so
the result does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of 1 that a component is counted in.
SCALE = 64
#: A larger component could make a squared distance too large for a long.
LARGEST = 1 << 27
#: Centroids in a leaf of the tree, which are all compared.
LEAF = 4


@dataclass(frozen=True)
class Tree:
    """A vantage-point tree in arrays, one row per node.

    ``point`` is a node's vantage point, or -1 in a leaf, whose centroids are in ``held``, filled up
    with the last one. ``child`` has the near and far child, and ``low`` and ``high`` the range of
    distances from the vantage point to their centroids.
    """

    centroids: np.ndarray
    point: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    held: np.ndarray


def build_tree(centroids: np.ndarray) -> Tree:
    """The tree over all rows of ``centroids``."""
    point, child, low, high, held = [], [], [], [], []

    def add(numbers: np.ndarray) -> int:
        node = len(point)
        for column, empty in ((point, -1), (child, (-1, -1)), (low, (0.0, 0.0)), (high, (0.0, 0.0)), (held, [numbers[-1]] * LEAF)):
            column.append(empty)
        if len(numbers) <= LEAF:
            held[node] = [*numbers, *[numbers[-1]] * (LEAF - len(numbers))]
            return node
        far = np.sqrt(((centroids[numbers[1:]] - centroids[numbers[0]]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        halves = np.array_split(order, 2)
        point[node] = numbers[0]
        low[node] = tuple(far[h].min() for h in halves)
        high[node] = tuple(far[h].max() for h in halves)
        child[node] = tuple(add(numbers[1:][h]) for h in halves)
        return node

    add(np.arange(len(centroids)))
    return Tree(centroids, *(np.array(c) for c in (point, child, low, high, held)))


def nearest(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each vector; ties go to the smaller number."""
    n = len(vectors)
    best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(tree.centroids))
    bound = np.full((n, len(tree.point)), np.inf)  # least possible distance to what is below a waiting node
    bound[:, 0] = 0

    def compare(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        far = ((vectors[rows] - tree.centroids[candidates]) ** 2).sum(axis=1)
        closer = (far < best[rows]) | ((far == best[rows]) & (candidates < number[rows]))
        best[rows[closer]], number[rows[closer]] = far[closer], candidates[closer]
        return far

    active = np.arange(n)
    while len(active):
        node = bound[active].argmin(axis=1)
        least = bound[active, node]
        # Rounding must not shut out a tie, so the radius is a little wider than the distance.
        searched = (least <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6) & np.isfinite(least)
        active, node, least = active[searched], node[searched], least[searched]
        bound[active, node] = np.inf
        leaf = tree.point[node] < 0
        for k in range(LEAF):
            compare(active[leaf], tree.held[node[leaf], k])
        rows, inner = active[~leaf], node[~leaf]
        far = np.sqrt(compare(rows, tree.point[inner]).astype(float))
        for side in (0, 1):
            gap = np.maximum(far - tree.high[inner, side], tree.low[inner, side] - far)
            bound[rows, tree.child[inner, side]] = np.maximum(gap, least[~leaf])
    return number, best


def whole_steps(vector: Column, size: int) -> Column:
    """Each component as a whole number of 1/64 steps, rounded down; null for a vector that takes no part.

    That is one that is null, has another length than ``size`` or a component that is null, not finite or
    beyond ``LARGEST`` steps.
    """
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST))
    return F.when((F.size(vector) == size) & F.coalesce(fits, F.lit(False)), steps)


def _batches(rows: Iterator[pa.RecordBatch], size: int, block: int = 2048) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in rows:
        for at in range(0, len(batch), block):
            part = batch.slice(at, block)
            yield part, part.column("steps").flatten().to_numpy().reshape(-1, size)


def _moved(spark: SparkSession, points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the means of their vectors, rounded down; one without vectors stays.

    A task adds up all its vectors first, so a few rows per task are shuffled, however many vectors a cluster has.
    """
    count, size = centroids.shape
    tree = spark.sparkContext.broadcast(build_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for _, vectors in _batches(batches, size):
            number, _ = nearest(tree.value, vectors)
            np.add.at(total, number, vectors)
            members += np.bincount(number, minlength=count)
        used = np.flatnonzero(members)
        columns = [pa.array(used), pa.array(members[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = points.select("steps").mapInArrow(sums, "cluster long, n long, total array<long>")
    parts = parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
    moved = centroids.copy()
    for r in parts.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).toLocalIterator():
        moved[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return moved


def cluster(vectors: DataFrame, clusters: int, rounds: int, size: int, seed: int = 1) -> DataFrame:
    """Assign vectors to centroids: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    ``vectors`` has ``vec_id, embedding``. The first centroids are the ``clusters`` vectors whose ids have the
    smallest hashes with ``seed``. After each round they move to the means of their vectors. Distances are squared and in
    steps of 1/64; the inertia of a cluster and of all is their sum. ``centroid`` has the final centroid's components. Vectors that
    :func:`whole_steps` leaves out have no row, a repeated row counts each time, and an id may be null. The driver and every task hold the
    centroids, ``clusters * size`` numbers.
    """
    spark = vectors.sparkSession
    points = vectors.select("vec_id", whole_steps(F.col("embedding"), size).alias("steps")).where("steps IS NOT NULL").checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(order, "steps").limit(clusters).select("steps").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r["steps"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(spark, points, centroids)
    tree = spark.sparkContext.broadcast(build_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _batches(batches, size):
            number, far = nearest(tree.value, vectors)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(far)], ["vec_id", "cluster", "distance"])

    found = points.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, i, sum(inertia.values()), centroids[k].tolist()) for k, i in inertia.items()]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows of ``embeddings`` with 64 components in 16 clusters, after three rounds."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = cluster(vectors, clusters=16, rounds=3, size=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")
