"""Merkle manifest of a table: a digest for each group of rows, one for the whole, and a proof for every row.

The rows of a group are the leaves of its tree, in the order of their keys, and every eight
consecutive nodes have a parent. Builders work on aligned runs of 8^4 leaves, each in a task of its
own. A builder appends nodes to its log as soon as they are complete, children before parents, so a
node's position follows from the sizes of the subtrees before it. Proofs are read from the log by
position alone. The builders' roots are the leaves of the next tier, so a tree may have any size.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Children of a node, and the levels that one builder adds above its leaves.
CHILDREN, HEIGHT = 8, 4
BUILDER_LEAVES = CHILDREN**HEIGHT
#: Characters of a SHA-256 digest in hexadecimal.
DIGEST = 64

PATH = "array<struct<place: int, siblings: string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and itself, or as ``-`` if null."""

    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(field(F.col(c) if isinstance(c, str) else c) for c in columns)).cast("binary"), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""

    def parent(node: Column, level: Column) -> Column:
        left = level["place"] * DIGEST
        run = F.concat(F.substr(level["siblings"], F.lit(1), left), node, F.substr(level["siblings"], left + 1))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(path, digest, parent)


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while CHILDREN**height < leaves:
        height += 1
    return height


def completion_log(leaves: list[str], height: int) -> str:
    """The digests of a tree's nodes in the order in which they are complete; the last is the root."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)

    def close(level: int) -> None:
        run = "".join(waiting[level])
        waiting[level].clear()
        add(level + 1, hashlib.sha256(run.encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
        level = 0
        while level < height and len(waiting[level]) == CHILDREN:
            close(level)
            level += 1
    for level in range(height):
        if waiting[level]:
            close(level)
    return "".join(log)


def position(level: int, number: int, leaves: int, height: int) -> int:
    """Place in the log of the node with this number on its level: all nodes complete before it come first."""
    start, end = number * CHILDREN**level, min((number + 1) * CHILDREN**level, leaves)
    earlier = sum(start // CHILDREN**k for k in range(height + 1))
    own = sum(-(-end // CHILDREN**k) - start // CHILDREN**k for k in range(level + 1))
    return earlier + own - 1


def sibling_paths(log: str, leaves: int, height: int, above: list[dict]) -> list[list[dict]]:
    """For each leaf, its place among its siblings and their digests, level by level, followed by ``above``."""
    paths = [above]
    for level in range(height - 1, -1, -1):
        nodes = -(-leaves // CHILDREN**level)
        at = (position(level, k, leaves, height) * DIGEST for k in range(nodes))
        digests = [log[a:a + DIGEST] for a in at]
        below = []
        for k in range(nodes):
            first, place = k - k % CHILDREN, k % CHILDREN
            others = digests[first:k] + digests[k + 1:first + CHILDREN]
            below.append([{"place": place, "siblings": "".join(others)}, *paths[k // CHILDREN]])
        paths = below
    return paths


def placed(leaves: DataFrame, tree: str, key: str) -> DataFrame:
    """Number the leaves: ``tree, key, digest, row, place, leaves``.

    ``leaves`` has a column ``digest``; all its columns stay in ``row``. ``place`` counts from 0 within a tree,
    which has ``leaves`` of them. The tree's name turns into a text that is never null and
    sorts null first. Rows with equal keys are leaves of their own, in the order of their digests. Rows are
    numbered within sorted ranges of all trees, so a tree with most of the rows is spread over many tasks.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    order = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest")]
    row = F.struct(*(F.col(f"`{c}`") for c in leaves.columns))
    rows = leaves.select(name.alias("tree"), F.col(key).alias("key"), "digest", row.alias("row")).checkpoint()
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")).checkpoint()
    ranges = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    ranges = ranges.select("tree", "range", shift.alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _by_builder(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("builder", F.floor(F.col("place") / BUILDER_LEAVES))


def write_log(leaves: DataFrame, path: str) -> int:
    """Write the log of all trees over ``tree, place, leaves, digest`` below ``path`` and return its number of tiers.

    A row holds what one builder appended: ``tree, builder, leaves, held, nodes``, where ``leaves`` counts
    those of the tree in that tier and ``held`` those of the builder.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table["leaves"][0].as_py()
        height = height_of(total) if total <= BUILDER_LEAVES else HEIGHT
        nodes = completion_log(table["digest"].to_pylist(), height)
        row = table.slice(0, 1).select(["tree", "builder", "leaves"])
        return row.append_column("held", pa.array([len(table)], pa.int32())).append_column("nodes", pa.array([nodes]))

    nodes, tier = leaves.select("tree", "place", "leaves", "digest"), 0
    while True:
        groups = _by_builder(nodes).groupBy("tree", "builder")
        groups.applyInArrow(build, "tree string, builder long, leaves long, held int, nodes string").write.parquet(f"{path}/{tier}")
        unfinished = _log(leaves.sparkSession, path, tier).where(F.col("leaves") > BUILDER_LEAVES)
        tier += 1
        if unfinished.isEmpty():
            return tier
        above = F.ceil(F.col("leaves") / BUILDER_LEAVES).alias("leaves")
        nodes = unfinished.select("tree", F.col("builder").alias("place"), above, F.right("nodes", F.lit(DIGEST)).alias("digest"))


def _log(spark: SparkSession, path: str, tier: int) -> DataFrame:
    schema = "tree string, builder long, leaves long, held int, nodes string"
    return spark.read.schema(schema).parquet(f"{path}/{tier}")


def roots(spark: SparkSession, path: str, tiers: int) -> DataFrame:
    """``tree, digest``: the root of every tree in the log."""
    found = [
        _log(spark, path, t).where(F.col("leaves") <= BUILDER_LEAVES).select("tree", F.right("nodes", F.lit(DIGEST)).alias("digest"))
        for t in range(tiers)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def proofs(leaves: DataFrame, path: str, tiers: int, above: DataFrame) -> DataFrame:
    """Add ``path``, the siblings of each leaf and of the nodes above it, read from the log.

    ``above`` has ``tree, path``: what follows after a tree's root. Each tier's paths end in those of the next.
    """
    spark = leaves.sparkSession
    for tier in range(tiers - 1, -1, -1):
        log = _log(spark, path, tier)
        ends = log.where(F.col("leaves") <= BUILDER_LEAVES).join(above, "tree")
        if tier < tiers - 1:
            ends = ends.unionByName(log.join(higher, ["tree", "builder"]))
        nodes = leaves if tier == 0 else _log(spark, path, tier - 1).where(F.col("leaves") > BUILDER_LEAVES).select(
            "tree", F.col("builder").alias("place"))
        found = _with_paths(_by_builder(nodes), ends)
        higher = found.select("tree", F.col("place").alias("builder"), "path")
    return found.drop("builder")


def _with_paths(nodes: DataFrame, log: DataFrame) -> DataFrame:
    schema = T.StructType([*nodes.schema.fields, T.StructField("path", T.DataType.fromDDL(PATH))])
    kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))

    def read(nodes: pa.Table, log: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        run = log.to_pylist()[0]
        height = height_of(run["leaves"]) if run["leaves"] <= BUILDER_LEAVES else HEIGHT
        paths = sibling_paths(run["nodes"], run["held"], height, run["path"])
        return nodes.append_column("path", pa.array(paths, kind))

    keys = ["tree", "builder"]
    return nodes.groupBy(keys).cogroup(log.groupBy(keys)).applyInArrow(read, schema)


def manifest(leaves: DataFrame, tree: str, key: str, path: str) -> DataFrame:
    """Write the logs of all trees below ``path`` and return a proof for each leaf: ``row, subroot, root, path``.

    ``leaves`` has a column ``digest``, and its columns ``tree`` and ``key`` name a leaf's tree and order; ``row``
    holds all its columns. ``subroot`` is the digest of the leaf's tree, ``root`` that of all trees in the order of
    their names, null first. ``path`` has the siblings up to ``root``, for :func:`folded`. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    rows = placed(leaves, tree, key)
    tiers = write_log(rows, f"{path}/rows")
    trees = roots(spark, f"{path}/rows", tiers).withColumn("all", F.lit(""))
    top = placed(trees, "all", "tree")
    top_tiers = write_log(top, f"{path}/trees")
    root = roots(spark, f"{path}/trees", top_tiers).select(F.col("digest").alias("root"))
    end = spark.createDataFrame([("=", [])], f"tree string, path {PATH}")
    subroots = proofs(top, f"{path}/trees", top_tiers, end).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "path")
    subroots = subroots.join(F.broadcast(root)).checkpoint()  # there is one root
    proven = proofs(rows, f"{path}/rows", tiers, subroots.select("tree", "path"))
    return proven.join(subroots.drop("path"), "tree").select("row", "subroot", "root", "path")
