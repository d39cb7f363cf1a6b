"""Filters, projections and renames used by the reporting jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate given as text, e.g. ``"Year > 2023"``."""
    return df.where(predicate)


def filter_equal_select(df: DataFrame, column: str, value, keep: Sequence[str]) -> DataFrame:
    """Rows where ``column == value``, keeping only ``keep``."""
    return df.where(F.col(column) == F.lit(value)).select(*keep)


def filter_range_and(df: DataFrame, column: str, low, high, key: str, value) -> DataFrame:
    """Rows with ``low <= column <= high`` (both ends included) and ``key == value``."""
    return df.where(F.col(column).between(low, high) & (F.col(key) == F.lit(value)))


def filter_any_of(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (exact, case-sensitive)."""
    return df.where(F.col(column).isin(list(values)))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position; columns past the list get ``_<position>`` (1-based)."""
    full = list(names) + [f"_{i + 1}" for i in range(len(names), len(df.columns))]
    if len(full) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*full)


def select_except(df: DataFrame, *drop: str) -> DataFrame:
    """Every column but ``drop``, in table order; a name that the table lacks is an error."""
    missing = [c for c in drop if c not in df.columns]
    if missing:
        raise ValueError(f"no such column to leave out: {', '.join(missing)}")
    return df.select(*[c for c in df.columns if c not in set(drop)])


def move_first(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` first and keep the others in order."""
    return df.select(column, *[c for c in df.columns if c != column])


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique 64-bit id as the first column (unique, increasing per partition, with gaps)."""
    return move_first(df.withColumn(name, F.monotonically_increasing_id()), name)


def first_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no set order (a preview)."""
    return df.limit(n)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def normalize_nans(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column, so aggregates skip gaps."""
    fixed = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            fixed.append(nan_to_null(field.name).cast(field.dataType).alias(field.name))
        else:
            fixed.append(F.col(field.name))
    return df.select(*fixed)
