"""Clusters and tree searches against comparing each vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tidepool.llm import clustering


@pytest.mark.parametrize("count", [1, 2, 5, 16, 300])
def test_tree_finds_the_nearest_and_the_smaller_number_on_ties(count):
    r = np.random.default_rng(count)
    centroids = r.integers(-3, 4, (count, 3))  # many ties and equal centroids
    vectors = r.integers(-4, 5, (700, 3))
    far = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = clustering.nearest(clustering.build_tree(centroids), vectors)
    assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def plain_clusters(rows, clusters, rounds, size):
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, (d, n) in found if n == k) for k in range(len(centroids))}
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, (d, k) in found), key=str)


def test_clusters_match_brute_force(spark):
    r = random.Random(4)
    rows = [(k, [r.choice([-0.5, 0.0, 0.01, 0.5]) + r.choice([0, 0, 3]) for _ in range(4)]) for k in range(300)]
    rows += [(k, rows[0][1]) for k in range(300, 420)]  # one vector many times
    rows += [(0, rows[0][1]), (None, [0.3] * 4), (None, [9.0] * 4), (500, None), (501, [1.0] * 3), (502, []), (503, [1.0, None, 1.0, 1.0])]
    rows += [(504, [math.nan] * 4), (505, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, cluster int, steps string")
    for clusters in (1, 7, 1000):
        got = clustering.cluster(table.repartition(7), clusters, 3, 4).collect()
        assert sorted((tuple(g) for g in got), key=str) == plain_clusters(rows, clusters, 3, 4)


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, None)], "vec_id long, embedding array<double>")
    assert clustering.cluster(table, 3, 2, 4).count() == 0
    assert clustering.cluster(table.where("vec_id > 5"), 3, 2, 1).count() == 0
