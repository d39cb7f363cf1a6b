"""Jobs over delivered bar lines: the morning report and its daily statistics.

Each public job takes ``(spark, root)``, where ``root`` holds the Parquet tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import bars as B
from tidepool.operators.dedup import distinct_with_counts
from tidepool.operators.ordering import lead_by_position, top_k_per_group
from tidepool.operators.splits import exact_split
from tidepool.session import partitions_for, work_dir
from tidepool.sources.day_table import latest_in_days, merge, read_days
from tidepool.sources.tables import BAR_DATA_COLUMNS, BAR_SCHEMA, REPORT_COLUMNS, source_objects, trade_bars

# ---------------------------------------------------------------- report


def morning_report(bars: DataFrame) -> DataFrame:
    """The seven report columns for bars from 08:00 to 12:00 (text), repeats kept, unordered."""
    return bars.where(B.in_morning()).select(*B.report_columns())


def sort_report(report: DataFrame) -> DataFrame:
    """Order by ``Time``; the other columns only break ties, which also lets the range
    partitioner split a busy minute across tasks."""
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in ["Time", "Date", "ISIN", "StartPrice", "EndPrice"]])


def trading_report(spark: SparkSession, root: str) -> DataFrame:
    """Morning report over every bar line, ordered by time of day."""
    return sort_report(morning_report(trade_bars(spark, root)))


TRADING_REPORT_SQL = """
SELECT ISIN, Date, Time, StartPrice, EndPrice,
       abs(StartPrice - EndPrice) / 2 AS std, EndPrice * 19.09e0 AS EndPrice_MXN
FROM trade_bars WHERE Time >= '08:00' AND Time <= '12:00'
"""


def round_half_even(c, places: int = 4):
    """Nearest multiple of 10^-places, halves to even, computed in double (0.03125 -> 0.0312)."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Morning report with every numeric column rounded to four places, halves to even."""
    report = morning_report(trade_bars(spark, root))
    numeric = {"StartPrice", "EndPrice", "std", "EndPrice_MXN"}
    return report.select(*[round_half_even(F.col(c)).alias(c) if c in numeric else F.col(c)
                           for c in REPORT_COLUMNS])


ROUND_NUMERIC_SQL = """
SELECT ISIN, Date, Time,
       round_even(StartPrice * 1e4, 0) / 1e4 AS StartPrice,
       round_even(EndPrice * 1e4, 0) / 1e4 AS EndPrice,
       round_even(abs(StartPrice - EndPrice) / 2 * 1e4, 0) / 1e4 AS std,
       round_even(EndPrice * 19.09e0 * 1e4, 0) / 1e4 AS EndPrice_MXN
FROM trade_bars WHERE Time >= '08:00' AND Time <= '12:00'
"""

# ---------------------------------------------------------------- daily bars

def valid_bar():
    """Non-null ISIN, a valid yyyy-MM-dd Date and an HH:mm Time."""
    return F.col("ISIN").isNotNull() & B.is_iso_date("Date") & B.is_hhmm("Time")


def daily_ohlc_from(bars: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trades per (ISIN, Date) over valid, de-duplicated bars.

    One shuffle: rows are hash-partitioned by (ISIN, Date), which already clusters the
    14-column de-duplication, so both aggregations run without another exchange. A day of
    one instrument holds at most one row per minute and copy, so no group grows with the
    data.
    """
    valid = bars.where(valid_bar()).select(*BAR_DATA_COLUMNS)
    distinct = valid.repartition("ISIN", "Date").dropDuplicates(BAR_DATA_COLUMNS)
    opened = F.when(F.col("StartPrice").isNotNull(), F.struct("Time", "StartPrice"))
    closed = F.when(F.col("EndPrice").isNotNull(), F.struct(F.col("Time"), (-F.col("EndPrice")).alias("n")))
    return (distinct.groupBy("ISIN", "Date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("StartPrice", opened).alias("open"),
        F.max("MaxPrice").alias("high"),
        F.min("MinPrice").alias("low"),
        F.max_by("EndPrice", closed).alias("close"),
        F.sum("TradedVolume").alias("volume"),
        F.sum("NumberOfTrades").alias("trades"),
    ).select("ISIN", F.to_date("Date").alias("Date"), "n_bars", "open", "high", "low", "close",
             "volume", "trades"))


def daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close, volume and trade count per instrument."""
    return daily_ohlc_from(trade_bars(spark, root))


_VALID_BAR_SQL = """ISIN IS NOT NULL
  AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')"""

DAILY_OHLC_SQL = f"""
WITH v AS (
  SELECT DISTINCT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time,
         StartPrice, MaxPrice, MinPrice, EndPrice, NumberOfTrades, TradedVolume
  FROM trade_bars WHERE {_VALID_BAR_SQL}),
g AS (
  SELECT ISIN, Date, count(*) AS n_bars,
         min(Time) FILTER (WHERE StartPrice IS NOT NULL) AS t_open,
         max(Time) FILTER (WHERE EndPrice IS NOT NULL) AS t_close,
         max(MaxPrice) AS high, min(MinPrice) AS low,
         CAST(sum(TradedVolume) AS BIGINT) AS volume, CAST(sum(NumberOfTrades) AS BIGINT) AS trades
  FROM v GROUP BY ISIN, Date),
o AS (SELECT v.ISIN, v.Date, min(v.StartPrice) AS open FROM v JOIN g
        ON v.ISIN = g.ISIN AND v.Date = g.Date AND v.Time = g.t_open GROUP BY v.ISIN, v.Date),
c AS (SELECT v.ISIN, v.Date, min(v.EndPrice) AS close FROM v JOIN g
        ON v.ISIN = g.ISIN AND v.Date = g.Date AND v.Time = g.t_close
        WHERE v.EndPrice IS NOT NULL GROUP BY v.ISIN, v.Date)
SELECT g.ISIN, CAST(g.Date AS DATE) AS Date, n_bars, o.open, high, low, c.close, volume, trades
FROM g LEFT JOIN o ON g.ISIN = o.ISIN AND g.Date = o.Date
       LEFT JOIN c ON g.ISIN = c.ISIN AND g.Date = c.Date
"""

def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average EndPrice per instrument and day over valid, de-duplicated bars.

    A bar weighs its TradedVolume when it has an EndPrice and a positive volume; other bars
    carry no weight, and a day without weighted volume has a null price. The shuffle on
    (ISIN, Date) serves both the de-duplication and the aggregation, as in the daily OHLC.
    """
    valid = trade_bars(spark, root).where(valid_bar()).select(*BAR_DATA_COLUMNS)
    distinct = valid.repartition("ISIN", "Date").dropDuplicates(BAR_DATA_COLUMNS)
    weight = F.when(F.col("EndPrice").isNotNull() & (F.col("TradedVolume") > 0), F.col("TradedVolume"))
    return (distinct.groupBy("ISIN", "Date")
            .agg(F.sum(weight).alias("weighted_volume"),
                 F.sum(weight * F.col("EndPrice")).alias("_value"))
            .select("ISIN", F.to_date("Date").alias("Date"), "weighted_volume",
                    (F.col("_value") / F.col("weighted_volume")).alias("vwap")))


DAILY_VWAP_SQL = f"""
WITH v AS (
  SELECT DISTINCT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time,
         StartPrice, MaxPrice, MinPrice, EndPrice, NumberOfTrades, TradedVolume
  FROM trade_bars WHERE {_VALID_BAR_SQL})
SELECT ISIN, CAST(Date AS DATE) AS Date,
       CAST(sum(TradedVolume) FILTER (WHERE EndPrice IS NOT NULL AND TradedVolume > 0) AS BIGINT)
         AS weighted_volume,
       sum(TradedVolume * EndPrice) FILTER (WHERE EndPrice IS NOT NULL AND TradedVolume > 0)
         / sum(TradedVolume) FILTER (WHERE EndPrice IS NOT NULL AND TradedVolume > 0) AS vwap
FROM v GROUP BY ISIN, Date
"""

# ---------------------------------------------------------------- positional leads

LEAD_OFFSET = 7


def dated_report(bars: DataFrame) -> DataFrame:
    """Report rows with a valid ``yyyy-MM-dd`` Date, parsed to a date."""
    return (bars.where(B.in_morning())
            .select("ISIN", B.parse_iso_date("Date").alias("Date"), "Time", "StartPrice", "EndPrice")
            .where(F.col("Date").isNotNull()))


def report_lead_global_from(bars: DataFrame, offset: int = LEAD_OFFSET) -> DataFrame:
    return lead_by_position(dated_report(bars), ["Date", "Time", "ISIN", "StartPrice", "EndPrice"],
                            "Date", offset, "Objetive")


def report_lead_global(spark: SparkSession, root: str) -> DataFrame:
    """Date of the row seven positions later in the whole date-ordered report."""
    return report_lead_global_from(trade_bars(spark, root))


REPORT_LEAD_GLOBAL_SQL = """
WITH r AS (
  SELECT ISIN, CAST(Date AS DATE) AS Date, Time, StartPrice, EndPrice FROM trade_bars
  WHERE Time >= '08:00' AND Time <= '12:00'
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL)
SELECT ISIN, Date, Time, StartPrice, EndPrice,
       lead(Date, 7) OVER (ORDER BY Date NULLS LAST, Time NULLS LAST, ISIN NULLS LAST,
                           StartPrice NULLS LAST, EndPrice NULLS LAST) AS Objetive
FROM r
"""


def report_lead_by_isin(spark: SparkSession, root: str) -> DataFrame:
    """Date of the report row seven positions later within the same instrument."""
    rows = dated_report(trade_bars(spark, root)).where(F.col("ISIN").isNotNull())
    return lead_by_position(rows, ["Date", "Time", "StartPrice", "EndPrice"], "Date", LEAD_OFFSET,
                            "Objetive", partition_by=["ISIN"])


REPORT_LEAD_BY_ISIN_SQL = """
WITH r AS (
  SELECT ISIN, CAST(Date AS DATE) AS Date, Time, StartPrice, EndPrice FROM trade_bars
  WHERE Time >= '08:00' AND Time <= '12:00' AND ISIN IS NOT NULL
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL)
SELECT ISIN, Date, Time, StartPrice, EndPrice,
       lead(Date, 7) OVER (PARTITION BY ISIN ORDER BY Date NULLS LAST, Time NULLS LAST,
                           StartPrice NULLS LAST, EndPrice NULLS LAST) AS Objetive
FROM r
"""

# ---------------------------------------------------------------- daily report statistics


def morning_volatility_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the k instruments with the highest mean two-price deviation in the morning."""
    bars = trade_bars(spark, root)
    rows = (bars.where(B.in_morning() & F.col("ISIN").isNotNull())
            .select(B.parse_iso_date("Date").alias("Date"), "ISIN", B.two_price_std().alias("std"))
            .where(F.col("Date").isNotNull() & F.col("std").isNotNull()))
    per_isin = rows.groupBy("Date", "ISIN").agg(F.avg("std").alias("mean_std"),
                                                F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k_per_group(per_isin, ["Date"], [F.col("mean_std").desc(), F.col("ISIN").asc()], k,
                             salt_of="ISIN")
    return ranked.select("Date", F.col("rank").cast("int").alias("rank"), "ISIN", "mean_std", "n_rows")


MORNING_VOLATILITY_TOPK_SQL = """
WITH r AS (
  SELECT CAST(Date AS DATE) AS Date, ISIN, abs(StartPrice - EndPrice) / 2 AS std FROM trade_bars
  WHERE Time >= '08:00' AND Time <= '12:00' AND ISIN IS NOT NULL
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
    AND StartPrice IS NOT NULL AND EndPrice IS NOT NULL),
g AS (SELECT Date, ISIN, avg(std) AS mean_std, count(*) AS n_rows FROM r GROUP BY Date, ISIN),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY Date ORDER BY mean_std DESC, ISIN ASC) AS INTEGER) AS rank FROM g)
SELECT Date, rank, ISIN, mean_std, n_rows FROM k WHERE rank <= 10
"""


def report_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Date text of the morning report: rows, distinct instruments, mean and max deviation."""
    report = morning_report(trade_bars(spark, root))
    per_isin = report.groupBy("Date", "ISIN").agg(
        F.count(F.lit(1)).alias("n"), F.sum("std").alias("s"), F.count("std").alias("c"),
        F.max("std").alias("m"))
    return per_isin.groupBy("Date").agg(
        F.sum("n").alias("n_rows"),
        F.count("ISIN").alias("n_isins"),
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_std"),
        F.max("m").alias("max_std"))


REPORT_DAILY_SUMMARY_SQL = """
SELECT Date, count(*) AS n_rows, count(DISTINCT ISIN) AS n_isins,
       avg(abs(StartPrice - EndPrice) / 2) AS avg_std, max(abs(StartPrice - EndPrice) / 2) AS max_std
FROM trade_bars WHERE Time >= '08:00' AND Time <= '12:00' GROUP BY Date
"""


def approx_std_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the deviation per day (rank error 1/accuracy)."""
    report = morning_report(trade_bars(spark, root))
    rows = (report.select(B.parse_iso_date("Date").alias("Date"), "std")
            .where(F.col("Date").isNotNull() & F.col("std").isNotNull()))
    q = F.percentile_approx("std", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "Date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_isin_per_date(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct instruments per valid trading day."""
    bars = trade_bars(spark, root)
    rows = bars.where(F.col("ISIN").isNotNull()).select(B.parse_iso_date("Date").alias("Date"), "ISIN")
    return (rows.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.approx_count_distinct("ISIN", rsd).alias("approx_isins")))

# ---------------------------------------------------------------- minutes of the morning


def minute_of_day() -> Column:
    """Minutes since midnight of an ``HH:mm`` time."""
    return F.substring("Time", 1, 2).cast("int") * 60 + F.substring("Time", 4, 2).cast("int")


def morning_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log return of EndPrice over each minute of the morning, null where the minute before has no bar.

    Rows are matched by their distance in time, not by their position, so no return spans a gap. The one
    shuffle, by instrument and day, serves the choice of a price per minute and the look back.
    """
    bars = trade_bars(spark, root)
    valid = bars.where(valid_bar() & B.in_morning() & (F.col("EndPrice") > 0) & ~F.isnan("EndPrice"))
    per_minute = valid.select("ISIN", "Date", "Time", "EndPrice").repartition(partitions_for(bars), "ISIN", "Date")
    per_minute = per_minute.groupBy("ISIN", "Date", "Time").agg(F.min("EndPrice").alias("EndPrice"))
    minute_before = Window.partitionBy("ISIN", "Date").orderBy(minute_of_day()).rangeBetween(-1, -1)
    before = F.first("EndPrice").over(minute_before)
    return per_minute.select("ISIN", F.to_date("Date").alias("Date"), "Time", "EndPrice", F.ln(F.col("EndPrice") / before).alias("log_return"))


MORNING_RETURNS_SQL = f"""
WITH m AS (
  SELECT ISIN, CAST(Date AS DATE) AS Date, Time, min(EndPrice) AS EndPrice FROM trade_bars
  WHERE {_VALID_BAR_SQL} AND Time >= '08:00' AND Time <= '12:00' AND EndPrice > 0 GROUP BY ISIN, Date, Time)
SELECT a.ISIN, a.Date, a.Time, a.EndPrice, ln(a.EndPrice / b.EndPrice) AS log_return
FROM m a LEFT JOIN m b ON a.ISIN = b.ISIN AND a.Date = b.Date
  AND CAST(a.Time || ':00' AS TIME) = CAST(b.Time || ':00' AS TIME) + INTERVAL 1 MINUTE
"""

MORNING_FROM, MORNING_MINUTES, WORD = 8 * 60, 241, 60


def missing_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of the morning without a bar, per instrument and day that has any valid bar.

    Each group is a bitmap of the 241 minutes in five numbers, which tasks fill before the shuffle. Written out
    as text, its runs of zeros are the gaps.
    """
    minute = minute_of_day() - MORNING_FROM
    valid = trade_bars(spark, root).where(valid_bar()).select("ISIN", "Date", minute.alias("m"))
    words = range(-(-MORNING_MINUTES // WORD))
    bit = F.expr(f"shiftleft(1L, m % {WORD})")
    held = [F.bit_or(F.when(F.col("m").between(k * WORD, min((k + 1) * WORD, MORNING_MINUTES) - 1), bit).otherwise(0)).alias(f"w{k}") for k in words]
    bits = F.substring(F.concat(*(F.reverse(F.lpad(F.bin(f"w{k}"), WORD, "0")) for k in words)), 1, MORNING_MINUTES)
    days = valid.groupBy("ISIN", "Date").agg(*held).select("ISIN", F.to_date("Date").alias("Date"), bits.alias("bits"))
    first = F.instr("bits", "0") - 1 + MORNING_FROM
    return days.select(
        "ISIN", "Date", F.regexp_count("bits", F.lit("0")).cast("long").alias("n_missing"),
        F.regexp_count("bits", F.lit("0+")).cast("long").alias("n_gaps"),
        F.when(F.instr("bits", "0") > 0, F.format_string("%02d:%02d", F.floor(first / 60), first % 60)).alias("first_missing"),
        F.length(F.regexp_extract("bits", "0+", 0)).cast("long").alias("first_gap_minutes"),
    )


MISSING_MINUTES_SQL = f"""
WITH v AS (SELECT DISTINCT ISIN, CAST(Date AS DATE) AS Date, Time FROM trade_bars WHERE {_VALID_BAR_SQL}),
d AS (SELECT DISTINCT ISIN, Date FROM v),
w AS (SELECT ISIN, Date, m, strftime(TIMESTAMP '2000-01-01 08:00:00' + to_minutes(m), '%H:%M') AS Time
      FROM d, (SELECT CAST(unnest(range(241)) AS INTEGER) AS m)),
x AS (SELECT w.*, m - row_number() OVER (PARTITION BY ISIN, Date ORDER BY m) AS gap FROM w ANTI JOIN v USING (ISIN, Date, Time)),
g AS (SELECT ISIN, Date, gap, count(*) AS n, min(Time) AS t FROM x GROUP BY ISIN, Date, gap),
s AS (SELECT ISIN, Date, CAST(sum(n) AS BIGINT) AS n_missing, count(*) AS n_gaps, min(t) AS first_missing, arg_min(n, t) AS first_gap FROM g GROUP BY ISIN, Date)
SELECT d.ISIN, d.Date, coalesce(n_missing, 0) AS n_missing, coalesce(n_gaps, 0) AS n_gaps, first_missing, coalesce(first_gap, 0) AS first_gap_minutes
FROM d LEFT JOIN s USING (ISIN, Date)
"""

# ---------------------------------------------------------------- delivery quality


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered in a folder dated after their own trading day, by folder and bar date."""
    bars = trade_bars(spark, root)
    rows = bars.select(B.key_folder_date("object_key").alias("folder_date"),
                       B.parse_iso_date("Date").alias("bar_date"))
    late = rows.where(F.col("folder_date").isNotNull() & F.col("bar_date").isNotNull()
                      & (F.col("bar_date") < F.col("folder_date")))
    return late.groupBy("folder_date", "bar_date").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "folder_date", "bar_date", "n_rows",
        F.datediff("folder_date", "bar_date").cast("int").alias("lateness_days"))


LATE_BARS_SQL = """
WITH r AS (
  SELECT CASE WHEN strpos(object_key, '/') > 0
               AND regexp_full_match(split_part(object_key, '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(split_part(object_key, '/', 1), '%Y-%m-%d') AS DATE) END AS folder_date,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS bar_date
  FROM trade_bars)
SELECT folder_date, bar_date, count(*) AS n_rows, CAST(folder_date - bar_date AS INTEGER) AS lateness_days
FROM r WHERE folder_date IS NOT NULL AND bar_date IS NOT NULL AND bar_date < folder_date
GROUP BY folder_date, bar_date
"""


def validation_reason():
    """First failed check of a bar line, or null when it passes all of them."""
    return (F.when(~B.is_isin("ISIN"), "isin")
            .when(~B.is_iso_date("Date"), "date")
            .when(~B.is_hhmm("Time"), "time")
            .when(F.col("StartPrice").isNull() | F.col("EndPrice").isNull(), "price"))


def validate_bars(bars: DataFrame, path: str) -> DataFrame:
    """Write clean lines to ``path/outcome=clean`` and failing ones, with a reason, to ``path/outcome=quarantine``.

    The two are written one after the other: a single write by outcome would sort all lines. Returns the failing lines.
    """
    tagged = bars.withColumn("reason", validation_reason())
    tagged.where("reason IS NULL").write.parquet(f"{path}/outcome=clean")
    tagged.where("reason IS NOT NULL").write.parquet(f"{path}/outcome=quarantine")
    return bars.sparkSession.read.schema(tagged.schema).parquet(f"{path}/outcome=quarantine").select("object_key", "line_no", "reason")


def bars_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine bar lines failing the report's checks; the clean lines go to their own table."""
    return validate_bars(trade_bars(spark, root), f"{work_dir(spark, 'bars_validate')}/lines")


BARS_VALIDATE_SQL = """
SELECT object_key, line_no, CASE
  WHEN ISIN IS NULL OR NOT regexp_full_match(ISIN, '[A-Z0-9]{12}') THEN 'isin'
  WHEN Date IS NULL OR NOT regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(Date, '%Y-%m-%d') IS NULL THEN 'date'
  WHEN Time IS NULL OR NOT regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'time'
  WHEN StartPrice IS NULL OR EndPrice IS NULL THEN 'price' END AS reason
FROM trade_bars WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- copies and merges


def bars_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bar lines (all 14 data columns, nulls equal) with their number of copies,
    written as a table and read back."""
    distinct = distinct_with_counts(trade_bars(spark, root), BAR_DATA_COLUMNS)
    path = f"{work_dir(spark, 'bars_dedup')}/distinct_bars"
    distinct.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BARS_DEDUP_SQL = """
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice,
       MaxPrice, MinPrice, EndPrice, NumberOfTrades, TradedVolume, count(*) AS n_copies
FROM trade_bars
GROUP BY ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice,
         MaxPrice, MinPrice, EndPrice, NumberOfTrades, TradedVolume
"""

DELIVERY_ORDER = ["last_modified", "object_key", "line_no"]
BAR_KEY = ["ISIN", "Date", "Time"]


def with_delivery_time(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach each line's object upload time; the listing is broadcast only when it is small."""
    return bars.join(listing.select("object_key", "last_modified"), "object_key", "left")


def upsert_bars(table: str, bars: DataFrame) -> None:
    """Merge bar lines into the table at ``table``, keyed by (ISIN, Date, Time); the latest delivery wins.

    Lines with a null key part are rejected. ``bars`` carries ``last_modified``. The winner does not depend on which
    lines come together or first, so a delivery that is merged again changes nothing.
    """
    valid = bars.where(F.col("ISIN").isNotNull() & F.col("Date").isNotNull() & F.col("Time").isNotNull())
    rows = valid.select(*BAR_DATA_COLUMNS, "object_key", "line_no", "last_modified")
    merge(table, rows, lambda old, new: latest_in_days(old.unionByName(new), BAR_KEY, DELIVERY_ORDER))


#: End of the first delivery that the keyed table is built from; what was uploaded later is merged into it.
FIRST_LOAD_UNTIL = dt.datetime(2023, 1, 1)


def bars_upsert(spark: SparkSession, root: str, loaded_until: dt.datetime = FIRST_LOAD_UNTIL) -> DataFrame:
    """Keyed bar table after a first load and a merge of everything uploaded since; written and read back."""
    bars = with_delivery_time(trade_bars(spark, root), source_objects(spark, root))
    table = f"{work_dir(spark, 'bars_upsert')}/bars_by_minute"
    later = F.coalesce(F.col("last_modified") >= F.lit(loaded_until), F.lit(False))
    upsert_bars(table, bars.where(~later))
    upsert_bars(table, bars.where(later))
    return read_keyed_bars(spark, table)


def read_keyed_bars(spark: SparkSession, table: str) -> DataFrame:
    """One row per key, with the object and line it came from."""
    schema = T.StructType([*BAR_SCHEMA, T.StructField("object_key", T.StringType()), T.StructField("line_no", T.LongType())])
    return read_days(spark, table, schema)


BARS_UPSERT_SQL = """
WITH d AS (SELECT b.*, s.last_modified FROM trade_bars b LEFT JOIN source_objects s USING (object_key)
           WHERE ISIN IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ISIN, Date, Time
                                   ORDER BY last_modified DESC NULLS LAST, object_key DESC, line_no DESC) AS k FROM d)
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice,
       MinPrice, EndPrice, NumberOfTrades, TradedVolume, object_key, line_no FROM r WHERE k = 1
"""


def instrument_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per instrument: latest attributes, first and last valid trading day, day count.

    Two aggregations: first per (ISIN, day), whose groups are bounded by minutes in a day,
    then per ISIN over at most one row per day, so a very active instrument never lands in
    one task with all its lines.
    """
    bars = with_delivery_time(trade_bars(spark, root).where(F.col("ISIN").isNotNull()),
                              source_objects(spark, root))
    attrs = ["SecurityID", "Mnemonic", "SecurityDesc", "SecurityType", "Currency"]
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    per_day = (bars.withColumn("d", B.parse_iso_date("Date"))
               .groupBy("ISIN", "d")
               .agg(F.max_by(F.struct(*attrs), order).alias("a"), F.max(order).alias("o")))
    per_isin = per_day.groupBy("ISIN").agg(
        F.max_by("a", "o").alias("a"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count("d").alias("n_days"))
    return per_isin.select("ISIN", *[F.col(f"a.{c}").alias(c) for c in attrs],
                           "first_date", "last_date", "n_days")


INSTRUMENT_MASTER_SQL = """
WITH d AS (SELECT b.*, s.last_modified,
                  CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d
           FROM trade_bars b LEFT JOIN source_objects s USING (object_key) WHERE ISIN IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ISIN
                                   ORDER BY last_modified DESC NULLS LAST, object_key DESC, line_no DESC) AS k FROM d),
a AS (SELECT ISIN, SecurityID, Mnemonic, SecurityDesc, SecurityType, Currency FROM r WHERE k = 1),
g AS (SELECT ISIN, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS n_days FROM d GROUP BY ISIN)
SELECT a.*, first_date, last_date, n_days FROM a JOIN g USING (ISIN)
"""

# ---------------------------------------------------------------- splits


def split_exact(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded split of bar lines with exactly ceil(test_share * n) test rows."""
    lines = trade_bars(spark, root).select("object_key", "line_no")
    return exact_split(lines, seed, ["object_key", "line_no"], ["object_key", "line_no"], test_share)


SPLIT_EXACT_SQL = """
WITH h AS (SELECT object_key, line_no,
                  CAST(concat('0x', substr(md5(concat('42:', object_key, '|', CAST(line_no AS VARCHAR))), 1, 8)) AS UBIGINT) AS h
           FROM trade_bars),
r AS (SELECT *, row_number() OVER (ORDER BY h, object_key, line_no) AS pos, count(*) OVER () AS n FROM h)
SELECT object_key, line_no, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

