"""Grouped and global statistics over many columns at once.

Each helper builds one aggregate with a partial (map-side) stage, so at most one shuffle
on the grouping keys happens and only the partial buffers cross it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FUNCS = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def group_stats(df: DataFrame, keys: Sequence[str], func: str, columns: Sequence[str]) -> DataFrame:
    """``func`` of each column per group, named ``<func>_<column>``; nulls are skipped."""
    agg = _FUNCS[func]
    return df.groupBy(*keys).agg(*[agg(c).alias(f"{func}_{c}") for c in columns])


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def column_avg(df: DataFrame, column: str) -> DataFrame:
    """Mean of one column, NaN treated as null."""
    return df.agg(F.avg(F.nanvl(F.col(column), F.lit(None).cast("double"))).alias(f"avg_{column}"))


def all_column_means(df: DataFrame) -> DataFrame:
    """One row with ``avg_<column>`` for every column, in table order.

    Text counts only where it is a plain decimal number; anything else is ignored, so a
    name column averages to null instead of failing under ANSI casts.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.trim(c).rlike(PLAIN_DECIMAL), F.trim(c).try_cast("double"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = F.nanvl(c, F.lit(None).cast("double"))
        elif isinstance(f.dataType, T.NumericType):
            value = c
        else:
            value = F.lit(None).cast("double")
        out.append(F.avg(value).alias(f"avg_{f.name}"))
    return df.agg(*out)
