"""Jobs over bucket listings: which objects a run reads, header census, finished snapshots,
and reconciliation of listed objects against delivered lines.

A listing is a table with one row per object (``object_key`` and, for the source bucket,
``size_bytes``, ``last_modified`` and ``header``). Working on the listing as a DataFrame
keeps these checks distributed however many objects a bucket holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.bars import key_folder_date
from tidepool.sources.files import NoObjectsSelected, cutoff_for
from tidepool.sources.snapshots import latest_finished_in_listing
from tidepool.sources.tables import report_objects, source_objects, trade_bars

RUN_DATE = dt.date(2022, 12, 25)


def select_dated_objects(listing: DataFrame, run_date=RUN_DATE, days_back: int = 1,
                         check_empty: bool = True) -> DataFrame:
    """Objects whose folder is a ``yyyy-MM-dd`` date on or after the run's cutoff.

    There is no upper bound. With ``check_empty`` a run that selects nothing fails and
    names the cutoff (the check reads at most one row).
    """
    cutoff = cutoff_for(run_date, days_back)
    chosen = (listing.withColumn("folder_date", key_folder_date("object_key"))
              .where(F.col("folder_date") >= F.lit(cutoff)))
    if check_empty and chosen.limit(1).count() == 0:
        raise NoObjectsSelected(f"no object in a folder dated on or after the cutoff {cutoff.isoformat()}")
    return chosen


def dated_prefix_scan(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Source objects a run selects, with their folder dates."""
    return select_dated_objects(source_objects(spark, root), run_date).select("object_key", "folder_date")


DATED_PREFIX_SCAN_SQL = """
SELECT object_key, CAST(try_strptime(split_part(object_key, '/', 1), '%Y-%m-%d') AS DATE) AS folder_date
FROM source_objects
WHERE strpos(object_key, '/') > 0 AND regexp_full_match(split_part(object_key, '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(split_part(object_key, '/', 1), '%Y-%m-%d') >= DATE '2022-12-24'
"""


def header_census_of_listing(selected: DataFrame) -> DataFrame:
    """Distinct header texts among selected objects (null for objects without one)."""
    return selected.groupBy("header").agg(F.count(F.lit(1)).alias("n_objects"),
                                          F.min("object_key").alias("first_object_key"))


def csv_schema_probe(spark: SparkSession, root: str, run_date=RUN_DATE) -> DataFrame:
    """Census of CSV headers among the selected source objects."""
    return header_census_of_listing(select_dated_objects(source_objects(spark, root), run_date))


CSV_SCHEMA_PROBE_SQL = f"""
WITH s AS ({DATED_PREFIX_SCAN_SQL.replace('SELECT object_key,', 'SELECT object_key, header,')})
SELECT header, count(*) AS n_objects, min(object_key) AS first_object_key FROM s GROUP BY header
"""


def snapshot_read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished daily report snapshot in the report bucket's listing."""
    return latest_finished_in_listing(report_objects(spark, root))


SNAPSHOT_READ_LATEST_SQL = """
WITH p AS (
  SELECT regexp_extract(object_key, '^(daily_report_([0-9]{8})_([0-9]{6})\\.parquet)/(.+)$', 1) AS snapshot,
         regexp_extract(object_key, '^(daily_report_([0-9]{8})_([0-9]{6})\\.parquet)/(.+)$', 4) AS name
  FROM report_objects),
g AS (SELECT snapshot, count(*) FILTER (WHERE starts_with(name, 'part-')) AS n_files FROM p
      WHERE snapshot <> '' GROUP BY snapshot HAVING bool_or(name = '_SUCCESS'))
SELECT snapshot, strptime(substr(snapshot, 14, 15), '%Y%m%d_%H%M%S') AS run_time, n_files
FROM g ORDER BY snapshot DESC LIMIT 1
"""


def object_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each dated source object with its delivered line count and a status.

    Lines are counted per object first (a partial aggregate, one row per object), so the
    join only meets the listing at object granularity.
    """
    listing = source_objects(spark, root).withColumn("folder_date", key_folder_date("object_key"))
    dated = listing.where(F.col("folder_date").isNotNull())
    counts = trade_bars(spark, root).groupBy("object_key").agg(F.count(F.lit(1)).alias("bar_rows"))
    joined = dated.join(counts, "object_key", "left")
    bar_rows = F.coalesce(F.col("bar_rows"), F.lit(0)).cast("long")
    status = (F.when(F.col("header").isNull(), "empty").when(bar_rows == 0, "header_only")
              .otherwise("rows"))
    return joined.select("object_key", "folder_date", bar_rows.alias("bar_rows"), status.alias("status"))


OBJECT_RECONCILIATION_SQL = """
WITH d AS (
  SELECT object_key, header, CAST(try_strptime(split_part(object_key, '/', 1), '%Y-%m-%d') AS DATE) AS folder_date
  FROM source_objects
  WHERE strpos(object_key, '/') > 0 AND regexp_full_match(split_part(object_key, '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(split_part(object_key, '/', 1), '%Y-%m-%d') IS NOT NULL),
c AS (SELECT object_key, count(*) AS n FROM trade_bars GROUP BY object_key)
SELECT d.object_key, folder_date, coalesce(c.n, 0) AS bar_rows,
       CASE WHEN header IS NULL THEN 'empty' WHEN coalesce(c.n, 0) = 0 THEN 'header_only' ELSE 'rows' END AS status
FROM d LEFT JOIN c USING (object_key)
"""
