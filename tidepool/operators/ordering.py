"""Positional operators that stay distributed: leads over a global order and top-k per group.

A window without ``partitionBy`` moves every row into one task. ``lead_by_position``
instead cuts the full sort order into ranges at sampled keys, numbers rows inside each range,
and repairs the last ``offset`` rows of every range from the first ``offset`` rows of the
following ranges. A row's range follows from its own key, so every use of it agrees.
The only broadcasts are the per-range counts and those heads: at most
``ranges * (offset + 1)`` rows whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.splits import null_last_key


def _sort_exprs(cols: Sequence[str]):
    return [F.col(c).asc_nulls_last() for c in cols]


def _range_number(df: DataFrame, cols: Sequence[str], ranges: int) -> Column:
    """Number of the range that a row's key falls in; the cuts come from a sample of 50 keys per range.

    The sorted cuts are one constant array, in which each row finds its place by halving: a thousand
    ranges take three steps more than a hundred.
    """
    key = null_last_key(df, cols)
    sample = df.select(key.alias("k")).orderBy(F.rand(7)).limit(ranges * 50)
    keys = [r["cut"] for r in sample.distinct().orderBy("k").select(F.to_json("k").alias("cut")).collect()]
    cuts = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if len(keys) >= ranges else keys
    kind = T.StructType([T.StructField(f.name, f.dataType) for f in sample.schema["k"].dataType])
    sorted_cuts = F.from_json(F.lit(f"[{','.join(cuts)}]"), T.ArrayType(kind))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]

    def place(own: Column) -> Column:
        def further(passed: Column, step: Column) -> Column:
            fits = passed + step <= len(cuts)
            return F.when(fits & (F.get(sorted_cuts, passed + step - 1) <= own), passed + step).otherwise(passed)

        return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), further)

    return F.transform(F.array(key.cast(kind)), place)[0]  # so the key is put together once


def numbered(df: DataFrame, order: Sequence[str], out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the position of each row, from 0, in ascending ``order`` with nulls last.

    Rows are numbered within ranges of their keys, so no task sees them all.
    """
    n_ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_b", _range_number(df, order, n_ranges))
    counts = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_b").orderBy(*_sort_exprs(order))) - 1
    placed = ranged.withColumn("_i", place).join(F.broadcast(starts), "_b")  # one row per range
    return placed.select(*[F.col(c) for c in df.columns], (F.col("_start") + F.col("_i")).alias(out))


def lead_by_position(df: DataFrame, order: Sequence[str], value: str, offset: int, out: str,
                     partition_by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` from the row ``offset`` positions later.

    Rows are ordered by ``partition_by + order`` (ascending, nulls last). With
    ``partition_by`` the later row must share those keys, otherwise ``out`` is null, so the
    last ``offset`` rows of every group get null. Rows tied on every sort column are
    interchangeable, so the result is fixed as a multiset for any partitioning.
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by) + list(order)
    sort = _sort_exprs(keys)
    has_keys = bool(partition_by)
    pkey = F.struct(*[F.col(c) for c in partition_by]) if has_keys else F.lit(None)

    ranged = df.withColumn("_b", _range_number(df, keys, n_ranges))
    w = Window.partitionBy("_b").orderBy(*sort)
    local = (ranged
             .withColumn("_i", F.row_number().over(w) - 1)
             .withColumn("_has", F.lead(F.lit(True), offset).over(w))
             .withColumn("_lv", F.lead(F.col(value), offset).over(w))
             .withColumn("_pk", pkey)
             .withColumn("_lk", F.lead(pkey, offset).over(w) if has_keys else F.lit(None)))

    counts = local.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_start"))
    heads = (local.where(F.col("_i") < offset)
             .join(F.broadcast(starts), "_b")
             .select((F.col("_start") + F.col("_i")).alias("_hp"),
                     F.col(value).alias("_hv"), F.col("_pk").alias("_hk")))

    placed = local.join(F.broadcast(starts), "_b").withColumn("_p", F.col("_start") + F.col("_i"))
    joined = placed.join(F.broadcast(heads),
                         F.col("_has").isNull() & (F.col("_p") + F.lit(offset) == F.col("_hp")),
                         "left")
    local_ok = F.col("_has").isNotNull()
    far_ok = F.col("_hp").isNotNull()
    if has_keys:
        local_ok = local_ok & (F.col("_lk") == F.col("_pk"))
        far_ok = far_ok & (F.col("_hk") == F.col("_pk"))
    result = F.when(local_ok, F.col("_lv")).when(far_ok, F.col("_hv"))
    return joined.select(*[F.col(c) for c in df.columns], result.alias(out))


def top_k_per_group(df: DataFrame, group: Sequence[str], order, k: int, rank: str = "rank",
                    salt_of: str | None = None, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a list of sort expressions).

    With ``salt_of``, a first pass keeps the top k within (group, hash(salt_of) mod salts),
    so a group holding a large share of rows is ranked by many tasks; the second pass ranks
    at most ``k * salts`` candidates per group.
    """
    data = df
    if salt_of is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts))
        w1 = Window.partitionBy(*group, salt).orderBy(*order)
        data = data.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return data.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
