"""Regression metrics as one Spark aggregate: row count, mean squared error, R squared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: ``n``, ``mse``, ``r2``.

    R squared is ``1 - SSE / SST`` with SST around the mean label of these rows. For a
    constant label SST is 0: R squared is then 1.0 for a perfect fit and 0.0 otherwise.
    With no rows, mse and r2 are null.
    """
    err = F.col(prediction) - F.col(label)
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(err * err).alias("sse"),
                 (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
                 (F.max(label) == F.min(label)).alias("constant"))
    n = F.col("n")
    mse = F.when(n > 0, F.col("sse") / n)
    r2 = (F.when(n == 0, F.lit(None).cast("double"))
          .when(F.col("constant"), F.when(F.col("sse") == 0, 1.0).otherwise(0.0))
          .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")))
    return agg.select(n.alias("n"), mse.alias("mse"), r2.alias("r2"))
