"""Reading the panel from CSV with a declared schema.

Types are declared, not inferred: inference costs a full extra pass and guesses wrong on
text such as ``08:00``. Inference stays available on request. Empty cells become null,
and NaN is turned into null on load so that aggregates skip gaps instead of returning NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators.relational import normalize_nans
from tidepool.sources.tables import PANEL_SCHEMA


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = PANEL_SCHEMA,
             infer: bool = False) -> DataFrame:
    """A UTF-8, comma-separated file (or folder of files) with a header line; a quote inside a quoted cell is doubled."""
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
    if infer or schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return normalize_nans(reader.csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, nulls as empty cells and text with its outer spaces; refuses an existing path."""
    writer = df.write.mode("errorifexists").option("header", "true").option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
