"""Jobs over the morning reports that earlier runs saved: one history of all of them, and what changed last.

Successive snapshots overlap, and later ones hold corrected prices. A bar is known by (ISIN, Date, Time) as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.bars import in_morning, report_columns
from tidepool.plans.bars import BAR_KEY
from tidepool.session import partitions_for, work_dir
from tidepool.sources.day_table import merge, read_days
from tidepool.sources.snapshots import DAILY_PREFIX, finished_in_listing
from tidepool.sources.tables import report_objects, report_rows, trade_bars

HISTORY_COLUMNS = ["snapshot", *BAR_KEY, "StartPrice", "EndPrice", "std", "EndPrice_MXN"]


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The report columns of every row in a finished snapshot, with the snapshot's name."""
    finished = finished_in_listing(report_objects(spark, root), DAILY_PREFIX).select("snapshot")
    rows = report_rows(spark, root).withColumn("snapshot", F.substring_index("object_key", "/", 1))
    return rows.join(finished, "snapshot", "left_semi").select("snapshot", *report_columns())


def merge_snapshots(table: str, rows: DataFrame) -> None:
    """Merge whole snapshots into the history at ``table``: a bar has all its rows from the newest snapshot that holds it.

    Snapshots may come in any order, together or again: rows that the history has from them are replaced, not repeated.
    """

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        others = old.join(new.select("snapshot").distinct(), "snapshot", "left_anti").select(*new.columns)
        newest = F.max("snapshot").over(Window.partitionBy(*BAR_KEY))
        return others.unionByName(new).withColumn("newest", newest).where("snapshot = newest").drop("newest")

    merge(table, rows, combine)


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """History of all finished snapshots: those before the newest as a first load, then the newest merged into it."""
    rows = snapshot_rows(spark, root)
    table = f"{work_dir(spark, 'report_history')}/history"
    newest = rows.agg(F.max("snapshot")).first()[0]
    merge_snapshots(table, rows.where(F.col("snapshot") < newest))
    merge_snapshots(table, rows.where(F.col("snapshot") == newest))
    return read_days(spark, table, rows.schema).select(*HISTORY_COLUMNS)


_SNAPSHOT_ROWS_SQL = """
f AS (SELECT DISTINCT split_part(object_key, '/', 1) AS snapshot FROM report_objects
      WHERE regexp_full_match(object_key, 'daily_report_[0-9]{8}_[0-9]{6}\\.parquet/_SUCCESS')),
r AS (SELECT split_part(object_key, '/', 1) AS snapshot, ISIN, Date, Time, StartPrice, EndPrice FROM report_rows
      WHERE snapshot IN (SELECT snapshot FROM f))"""

REPORT_HISTORY_SQL = f"""
WITH {_SNAPSHOT_ROWS_SQL},
n AS (SELECT *, max(snapshot) OVER (PARTITION BY ISIN, Date, Time) AS newest FROM r)
SELECT snapshot, ISIN, Date, Time, StartPrice, EndPrice, abs(StartPrice - EndPrice) / 2 AS std, EndPrice * 19.09e0 AS EndPrice_MXN
FROM n WHERE snapshot = newest
"""


def diff_rows(old: DataFrame, new: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Rows that two tables hold a different number of times: ``key, values, change, n_old, n_new``.

    ``change`` is ``added`` or ``removed`` where only one of them has the key, else ``changed``. Nulls are equal.
    """
    sides = old.select(*key, *values, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new.select(*key, *values, F.lit(0).alias("o"), F.lit(1).alias("n")))
    counts = sides.groupBy(*key, *values).agg(F.sum("o").alias("n_old"), F.sum("n").alias("n_new"))
    same_key = Window.partitionBy(*key)
    change = (F.when(F.sum("n_old").over(same_key) == 0, "added").when(F.sum("n_new").over(same_key) == 0, "removed")
              .otherwise("changed"))
    return counts.withColumn("change", change).where("n_old <> n_new").select(*key, *values, "change", "n_old", "n_new")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the newest finished snapshot added, removed or changed against the one before; nothing if there is only one."""
    listing = finished_in_listing(report_objects(spark, root), DAILY_PREFIX)
    names = [r["snapshot"] for r in listing.orderBy(F.desc("snapshot")).limit(2).collect()]
    new, old = names if len(names) == 2 else (None, None)
    rows = report_rows(spark, root)
    parts = [rows.where(F.col("object_key").startswith(f"{s}/") if s else F.lit(False)) for s in (old, new)]
    return diff_rows(*parts, BAR_KEY, ["StartPrice", "EndPrice"])


SNAPSHOT_DIFF_SQL = f"""
WITH {_SNAPSHOT_ROWS_SQL},
t AS (SELECT snapshot FROM f ORDER BY snapshot DESC LIMIT 2),
s AS (SELECT max(snapshot) AS new, min(snapshot) AS old FROM t HAVING count(*) = 2),
c AS (SELECT ISIN, Date, Time, StartPrice, EndPrice, count(*) FILTER (WHERE snapshot = old) AS n_old, count(*) FILTER (WHERE snapshot = new) AS n_new
      FROM r, s WHERE snapshot IN (old, new) GROUP BY ISIN, Date, Time, StartPrice, EndPrice),
k AS (SELECT *, sum(n_old) OVER (PARTITION BY ISIN, Date, Time) AS o, sum(n_new) OVER (PARTITION BY ISIN, Date, Time) AS n FROM c)
SELECT ISIN, Date, Time, StartPrice, EndPrice, CASE WHEN o = 0 THEN 'added' WHEN n = 0 THEN 'removed' ELSE 'changed' END AS change, n_old, n_new
FROM k WHERE n_old <> n_new
"""


def compare_bars(published: DataFrame, source: DataFrame) -> DataFrame:
    """``ISIN, Date, Time, kind``: how the prices last published for each bar compare with those in the source.

    ``published`` has a column ``snapshot``, and only a bar's newest one counts. ``kind`` is ``same`` or ``changed`` by the
    distinct pairs of start and end price, ``unpublished`` where only the source has the bar and ``withdrawn`` where only
    a snapshot has it. Nulls are equal. Pairs are compared as rows, so a bar with very many of them is no burden.
    """
    prices = [*BAR_KEY, "StartPrice", "EndPrice"]
    both = published.select(*prices, "snapshot", F.lit(False).alias("sourced")).unionByName(
        source.select(*prices, F.lit(None).cast("string").alias("snapshot"), F.lit(True).alias("sourced")))
    # One shuffle by bar serves all that follows.
    pairs = both.repartition(partitions_for(both), *BAR_KEY).groupBy(*prices).agg(F.max("snapshot").alias("snapshot"), F.max("sourced").alias("sourced"))
    newest = F.max("snapshot").over(Window.partitionBy(*BAR_KEY))
    current = F.coalesce(F.col("snapshot") == newest, F.lit(False))
    bars = pairs.select(*BAR_KEY, "sourced", current.alias("current")).where("sourced OR current").groupBy(*BAR_KEY)
    kind = (F.when(F.every(F.col("sourced") & F.col("current")), "same").when(~F.some("current"), "unpublished")
            .when(~F.some("sourced"), "withdrawn").otherwise("changed"))
    return bars.agg(kind.alias("kind"))


def report_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, how many bars are published as the source has them now; all others are written to a table."""
    bars = compare_bars(snapshot_rows(spark, root), trade_bars(spark, root).where(in_morning())).checkpoint()
    bars.where("kind <> 'same'").write.parquet(f"{work_dir(spark, 'report_source_audit')}/differences")
    kinds = ("same", "changed", "unpublished", "withdrawn")
    return bars.groupBy("Date").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds))


REPORT_SOURCE_AUDIT_SQL = f"""
WITH {_SNAPSHOT_ROWS_SQL},
n AS (SELECT *, max(snapshot) OVER (PARTITION BY ISIN, Date, Time) AS newest FROM r),
p AS (SELECT ISIN, Date, Time, list_sort(list(DISTINCT {{'s': StartPrice, 'e': EndPrice}})) AS p FROM n WHERE snapshot = newest GROUP BY ISIN, Date, Time),
s AS (SELECT ISIN, Date, Time, list_sort(list(DISTINCT {{'s': StartPrice, 'e': EndPrice}})) AS s FROM trade_bars
      WHERE Time >= '08:00' AND Time <= '12:00' GROUP BY ISIN, Date, Time),
b AS (SELECT ISIN, Date, Time, max(p) AS p, max(s) AS s FROM (SELECT *, NULL AS s FROM p UNION ALL BY NAME SELECT *, NULL AS p FROM s) GROUP BY ISIN, Date, Time)
SELECT Date, count(*) FILTER (WHERE p = s) AS n_same, count(*) FILTER (WHERE p <> s) AS n_changed,
       count(*) FILTER (WHERE p IS NULL) AS n_unpublished, count(*) FILTER (WHERE s IS NULL) AS n_withdrawn FROM b GROUP BY Date
"""
