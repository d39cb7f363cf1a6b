"""Feature preparation for the panel regression, fitted on train rows.

Numeric columns go through MLlib stages: mean imputation (``Imputer``), assembly (``VectorAssembler``), and
centring and scaling by the sample deviation (``StandardScaler`` with ``withMean``). Entities are numbered by
falling frequency, ties by code point, in a table of their own that is joined by name, so their
number may grow with the data. Each statistic is
fitted on the given fit rows only and then applied to every row. A column that is null on
every fit row cannot be imputed, so it is left out of the vector and reported as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import numbered


def frequency_index(df: DataFrame, column: str, out: str) -> DataFrame:
    """``column, out``: its distinct values numbered from 0.0, the most frequent first, ties by code point; nulls have no number."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg((-F.count("*")).alias("_rarity"))
    return numbered(counts, ["_rarity", column], out).select(column, F.col(out).cast("double").alias(out))


@dataclass
class FittedFeatures:
    """``index`` has the ``categories`` entities of the fit rows with their ``Entity_Index``."""

    model: PipelineModel | None
    columns: list[str]
    used: list[str]
    entity: str
    index: DataFrame
    categories: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_features`` (vector), ``Entity_Index`` and ``x_<column>`` scalars; an unknown entity gets the next free index."""
        out = self.model.transform(_as_double(df, self.used)) if self.used else df
        arr = vector_to_array("scaled_features") if self.used else None
        for c in self.columns:
            x = arr[self.used.index(c)] if c in self.used else F.lit(None).cast("double")
            out = out.withColumn(f"x_{c}", x)
        out = out.drop(*[f"_v_{c}" for c in self.used], *[f"_i_{c}" for c in self.used])
        known = out.join(self.index, self.entity, "left")
        return known.withColumn("Entity_Index", F.coalesce("Entity_Index", F.lit(float(self.categories))))


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_v_{c}") for c in cols])


def columns_with_values(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns of ``cols`` that have at least one non-null value in ``df`` (one aggregate)."""
    if not cols:
        return []
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).collect()[0]
    return [c for c in cols if counts[c] > 0]


def fit_features(fit_rows: DataFrame, columns: Sequence[str], entity: str = "Entity") -> FittedFeatures:
    """Fit imputation, scaling and the entity index on ``fit_rows``."""
    used = columns_with_values(fit_rows, columns)
    model = None
    if used:
        model = Pipeline(stages=[
            Imputer(strategy="mean", inputCols=[f"_v_{c}" for c in used], outputCols=[f"_i_{c}" for c in used]),
            VectorAssembler(inputCols=[f"_i_{c}" for c in used], outputCol="numeric_features"),
            StandardScaler(inputCol="numeric_features", outputCol="scaled_features", withMean=True, withStd=True),
        ]).fit(_as_double(fit_rows, used))
    index = frequency_index(fit_rows, entity, "Entity_Index").checkpoint()
    return FittedFeatures(model, list(columns), used, entity, index, index.count())


def sparse(size: Column | int, indices: Column, entries: Column) -> Column:
    """A sparse vector as plain columns: its length, the places that it holds, from 0 and ascending, and their values."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.struct(size.cast("int").alias("size"), indices.cast("array<int>").alias("indices"), entries.cast("array<double>").alias("entries"))


def one_hot(index: Column, categories: int) -> Column:
    """A category as a vector with one place for each but the last, which is all zeros, as is an unknown one."""
    held = (index >= 0) & (index < categories - 1)
    return sparse(max(categories - 1, 0), F.when(held, F.array(index)).otherwise(F.array()), F.when(held, F.array(F.lit(1.0))).otherwise(F.array()))


def joined_vectors(left: Column, right: Column) -> Column:
    """One sparse vector after the other."""
    moved = F.transform(right["indices"], lambda i: i + left["size"])
    return sparse(left["size"] + right["size"], F.concat(left["indices"], moved), F.concat(left["entries"], right["entries"]))
