"""An archive of delivered bar files: every line of every object, in one table partitioned by the folder's date.

Each load writes ``rows/v=<n>/folder_date=<date>`` and, before that, the keys of its objects as ``objects/v=<n>``. A load counts once its
rows have their ``_SUCCESS`` marker. One that was stopped is left out as a whole, and the next load takes its objects again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.bars import key_folder_date
from tidepool.sources import files
from tidepool.sources.tables import BAR_DATA_COLUMNS, BAR_SCHEMA

ARCHIVE_SCHEMA = T.StructType([T.StructField("object_key", T.StringType()), T.StructField("folder_date", T.DateType()), *BAR_SCHEMA])


def _loads(spark: SparkSession, table: str) -> tuple[list[int], int]:
    """The numbers of the finished loads, and the next free number."""
    begun = [int(name[2:]) for part in ("objects", "rows") for name, _ in files.list_children(spark, f"{table}/{part}") if name.startswith("v=")]
    return sorted(n for n in set(begun) if files.path_exists(spark, f"{table}/rows/v={n}/_SUCCESS")), max(begun, default=-1) + 1


def load_objects(spark: SparkSession, bucket: str, table: str, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> int:
    """Load the CSV files of the folders dated ``first`` to ``last`` that the table does not have yet; returns their number.

    Columns are found by their names in a file's header, which may be quoted. Quoted cells may hold commas, doubled quotes
    and line breaks, so one task reads a file. Folders whose names are not dates are left out.
    """
    folders = [name for name, day in files.dated_folders(spark, bucket, first) if day <= last]
    if not folders:
        return 0
    finished, number = _loads(spark, table)
    root = files.root_path(spark, bucket)
    census = files.header_census(spark, [f"{bucket.rstrip('/')}/{name}" for name in folders])
    found = census.withColumn("object_key", files.listed_key(F.col("path"), root))
    if finished:
        known = spark.read.schema("object_key string").parquet(*(f"{table}/objects/v={n}" for n in finished))
        found = found.join(known, "object_key", "left_anti")
    found = found.checkpoint()
    groups = files.group_paths_by_header(found)
    if not groups:
        return 0
    found.select("object_key").write.parquet(f"{table}/objects/v={number}")
    lines = files.read_csv_by_header(spark, groups, BAR_DATA_COLUMNS, with_path=True, line_breaks=True)
    key = files.object_key(F.col("file_path"), root)
    rows = lines.select(key.alias("object_key"), *BAR_DATA_COLUMNS).withColumn("folder_date", key_folder_date())
    # The lines of an object have one date, so no shuffle is needed to keep a day in few files.
    rows.write.partitionBy("folder_date").parquet(f"{table}/rows/v={number}")
    return sum(map(len, groups.values()))


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """The lines of all finished loads; a filter on ``folder_date`` reads only the folders of those days."""
    paths = [f"{table}/rows/v={n}" for n in _loads(spark, table)[0]]
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{table}/rows").parquet(*paths).select(*ARCHIVE_SCHEMA.names)
