"""Train/test splits that depend only on row keys, never on partitioning or row order.

``hash_split`` buckets each row by a seeded MD5 of its key. ``exact_split`` cuts the
key-hash order at exactly ``ceil(share * n)`` rows without sorting the data: it finds the
cut by refining a histogram of the 32-bit hash (65,536 buckets, then the 65,536 values of
the bucket holding the cut, then the few rows sharing that exact hash), so every pass is a
scan with a partial aggregate and only bounded histograms reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.bars import seeded_hash32

HASH_BUCKETS = 10_000


def hash_split(df: DataFrame, seed: int, key: Sequence[str], train_share: float = 0.7,
               out: str = "split") -> DataFrame:
    """``'train'`` when ``hash32(seed, key) mod 10000 < train_share * 10000``, else ``'test'``.

    Repeated rows share their key and therefore their split.
    """
    cut = int(round(train_share * HASH_BUCKETS))
    h = seeded_hash32(seed, *key)
    return df.withColumn(out, F.when(F.pmod(h, F.lit(HASH_BUCKETS)) < cut, "train").otherwise("test"))


def null_last_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """A struct that orders like ``cols`` ascending with nulls last, and has no null parts."""
    parts = []
    for c in cols:
        parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.struct(*parts)


def _cumulative_pick(hist: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Bucket holding the k-th item (1-based) of a sorted histogram, and k within it."""
    seen = 0
    for bucket, n in hist:
        if seen + n >= k:
            return bucket, k - seen
        seen += n
    raise ValueError("histogram holds fewer items than requested")


def exact_split(df: DataFrame, seed: int, key: Sequence[str], ties: Sequence[str],
                test_share: float = 0.2, out: str = "split") -> DataFrame:
    """The first ``ceil(test_share * n)`` rows in (hash32(seed, key), *ties) order are ``'test'``.

    ``ties`` orders rows with equal hashes (ascending, nulls last); rows equal in hash and
    ties are interchangeable. Three small aggregation jobs find the cut point.
    """
    h = seeded_hash32(seed, *key)
    hashed = df.withColumn("_h", h)
    hist1 = [(r[0], r[1]) for r in hashed.groupBy(F.shiftright("_h", 16).alias("b")).count()
             .orderBy("b").collect()]
    n = sum(c for _, c in hist1)
    share = Fraction(str(test_share))
    k = -((-n * share.numerator) // share.denominator)
    if k <= 0:
        return df.withColumn(out, F.lit("train"))
    if k >= n:
        return df.withColumn(out, F.lit("test"))
    b1, k1 = _cumulative_pick(hist1, k)
    hist2 = [(r[0], r[1]) for r in hashed.where(F.shiftright("_h", 16) == b1)
             .groupBy(F.col("_h").alias("v")).count().orderBy("v").collect()]
    h_cut, k2 = _cumulative_pick(hist2, k1)
    order_key = null_last_key(hashed, ties)
    cut_row = (hashed.where(F.col("_h") == h_cut).select(order_key.alias("_k"))
               .orderBy("_k").limit(k2).agg(F.max("_k").alias("_k")).collect()[0][0])
    fields = hashed.select(order_key.alias("_k")).schema["_k"].dataType
    cut_key = F.struct(*[F.lit(v).cast(f.dataType) for v, f in zip(cut_row, fields.fields)])
    at_cut = (F.col("_h") == h_cut) & (order_key == cut_key)
    before = hashed.where(F.col("_h") == h_cut).agg(F.count_if(order_key < cut_key), F.count_if(at_cut)).first()
    is_test = (F.col("_h") < h_cut) | ((F.col("_h") == h_cut) & (order_key <= cut_key))
    label = F.when(is_test, "test").otherwise("train")
    if before[1] == k2 - before[0]:
        return hashed.withColumn(out, label).drop("_h")
    # Repeated rows lie across the cut: number them and take as many as are still needed.
    number = F.row_number().over(Window.partitionBy("_h").orderBy(F.xxhash64(*df.columns)))
    tied = hashed.where(at_cut).withColumn(out, F.when(number <= k2 - before[0], "test").otherwise("train"))
    return hashed.where(~at_cut).withColumn(out, label).unionByName(tied).drop("_h")
