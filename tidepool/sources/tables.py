"""Declared schemas and readers for the job's Parquet tables.

Every input is read with ``spark.read.parquet`` so that Catalyst can prune columns and
push filters into the scan; callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 14 data columns of a bar file, in the standard header order.
BAR_DATA_COLUMNS = [
    "ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID",
    "Date", "Time", "StartPrice", "MaxPrice", "MinPrice", "EndPrice",
    "NumberOfTrades", "TradedVolume",
]

BAR_TYPES = {
    "ISIN": T.StringType(), "Mnemonic": T.StringType(), "SecurityDesc": T.StringType(),
    "SecurityType": T.StringType(), "Currency": T.StringType(), "SecurityID": T.LongType(),
    "Date": T.StringType(), "Time": T.StringType(), "StartPrice": T.DoubleType(),
    "MaxPrice": T.DoubleType(), "MinPrice": T.DoubleType(), "EndPrice": T.DoubleType(),
    "NumberOfTrades": T.LongType(), "TradedVolume": T.LongType(),
}

BAR_SCHEMA = T.StructType([T.StructField(c, BAR_TYPES[c], True) for c in BAR_DATA_COLUMNS])

# The nine columns the extract keeps, in output order.
EXTRACT_COLUMNS = [
    "ISIN", "Mnemonic", "Date", "Time", "StartPrice", "EndPrice", "MinPrice", "MaxPrice", "TradedVolume",
]

# The seven columns of the morning report, in output order.
REPORT_COLUMNS = ["ISIN", "Date", "Time", "StartPrice", "EndPrice", "std", "EndPrice_MXN"]

REPORT_SCHEMA = T.StructType([
    T.StructField("ISIN", T.StringType()), T.StructField("Date", T.StringType()),
    T.StructField("Time", T.StringType()), T.StructField("StartPrice", T.DoubleType()),
    T.StructField("EndPrice", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("EndPrice_MXN", T.DoubleType()),
])

PANEL_COLUMNS = [
    "Entity", "Code", "Year", "Deaths_estimates", "Deaths_medium", "Births_estimates", "Births_medium",
]
PANEL_MEASURES = ["Deaths_estimates", "Deaths_medium", "Births_estimates", "Births_medium"]

PANEL_SCHEMA = T.StructType([
    T.StructField("Entity", T.StringType()), T.StructField("Code", T.StringType()),
    T.StructField("Year", T.LongType()), T.StructField("Deaths_estimates", T.DoubleType()),
    T.StructField("Deaths_medium", T.DoubleType()), T.StructField("Births_estimates", T.DoubleType()),
    T.StructField("Births_medium", T.DoubleType()),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar lines as delivered: ``object_key``, ``line_no`` and the 14 data columns."""
    return read_table(spark, root, "trade_bars")


def source_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the source bucket: ``object_key``, ``size_bytes``, ``last_modified``, ``header``."""
    return read_table(spark, root, "source_objects")


def demography(spark: SparkSession, root: str) -> DataFrame:
    """The yearly births and deaths panel."""
    return read_table(spark, root, "demography")


def report_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the report bucket: ``object_key``, ``size_bytes``, ``last_modified``."""
    return read_table(spark, root, "report_objects")


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows held in the files of the report bucket: ``row_id``, ``object_key`` and the report's texts and prices."""
    return read_table(spark, root, "report_rows")
