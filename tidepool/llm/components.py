"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node that it is connected to.

    Returns ``node, root``, one row per node; rows with a null end are ignored and an empty
    table gives an empty result. Each round points a node's larger neighbours at its smallest
    neighbour, then does the same among the smaller ones, which turns every component into a
    star in a number of rounds that grows with the logarithm of its diameter. The links never
    outnumber the input's, and each round is checkpointed, so a lost executor costs one round.
    """
    edges = (
        links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_at_smallest(both, larger=True)
        edges = _point_at_smallest(edges, larger=False).checkpoint()
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _point_at_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """For each ``a``, link its neighbours on one side, and itself, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    near = edges.where("b > a") if larger else edges
    moved = near.join(smallest, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    own = smallest.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return moved.unionByName(own).where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links, to see whether a round changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.min("b"), F.max("a")).first())
