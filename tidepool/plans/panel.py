"""Jobs over the yearly births and deaths panel: filters, grouped statistics and checks.

Each public job takes ``(spark, root)`` and returns a lazy DataFrame; the ``*_SQL``
constants state the same results in plain SQL over a table named ``demography``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import aggregates as A
from tidepool.operators import relational as R
from tidepool.operators.splits import hash_split
from tidepool.sources.tables import PANEL_COLUMNS, PANEL_MEASURES, demography

# The three entities compared side by side.
NORTH_AMERICA = ["United States", "Canada", "Mexico"]

# Names applied by position to the first five panel columns.
POSITIONAL_NAMES = ["Entity", "Deaths_estimates", "Deaths_medium", "Births_estimates", "Births_medium"]

SPLIT_SEED = 42
PANEL_KEY = ["Entity", "Year"]


def filter_greater(spark: SparkSession, root: str, predicate: str = "Year > 2023") -> DataFrame:
    """Panel rows after a year, given as SQL text."""
    return R.filter_sql(demography(spark, root), predicate)


FILTER_GREATER_SQL = "SELECT * FROM demography WHERE Year > 2023"


def filter_equal_select(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Entity and projected deaths for one year."""
    return R.filter_equal_select(demography(spark, root), "Year", year, ["Entity", "Deaths_medium"])


FILTER_EQUAL_SELECT_SQL = "SELECT Entity, Deaths_medium FROM demography WHERE Year = 2023"


def filter_range_and(spark: SparkSession, root: str, entity: str = "Mexico",
                     first: int = 2013, last: int = 2023) -> DataFrame:
    """One entity's rows for a closed range of years."""
    return R.filter_range_and(demography(spark, root), "Year", first, last, "Entity", entity)


FILTER_RANGE_AND_SQL = "SELECT * FROM demography WHERE Year BETWEEN 2013 AND 2023 AND Entity = 'Mexico'"


def filtered_group_max(spark: SparkSession, root: str, entities=tuple(NORTH_AMERICA)) -> DataFrame:
    """Column-wise maxima of every numeric column for a few entities."""
    panel = R.filter_any_of(demography(spark, root), "Entity", entities)
    return A.group_stats(panel, ["Entity"], "max", ["Year"] + PANEL_MEASURES)


FILTERED_GROUP_MAX_SQL = """
SELECT Entity, max(Year) AS max_Year, max(Deaths_estimates) AS max_Deaths_estimates,
       max(Deaths_medium) AS max_Deaths_medium, max(Births_estimates) AS max_Births_estimates,
       max(Births_medium) AS max_Births_medium
FROM demography WHERE Entity IN ('United States', 'Canada', 'Mexico') GROUP BY Entity
"""


def rename_positional(spark: SparkSession, root: str) -> DataFrame:
    """The panel with five names applied by position; later columns become ``_6``, ``_7``."""
    return R.rename_positional(demography(spark, root), POSITIONAL_NAMES)


RENAME_POSITIONAL_SQL = """
SELECT Entity, Code AS Deaths_estimates, Year AS Deaths_medium, Deaths_estimates AS Births_estimates,
       Deaths_medium AS Births_medium, Births_estimates AS _6, Births_medium AS _7 FROM demography
"""


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per-entity sums of the four measures (the year is left out by name)."""
    return A.group_stats(demography(spark, root), ["Entity"], "sum", PANEL_MEASURES)


GROUP_SUM_SQL = """
SELECT Entity, sum(Deaths_estimates) AS sum_Deaths_estimates, sum(Deaths_medium) AS sum_Deaths_medium,
       sum(Births_estimates) AS sum_Births_estimates, sum(Births_medium) AS sum_Births_medium
FROM demography GROUP BY Entity
"""


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity."""
    return A.group_count(demography(spark, root), ["Entity"])


GROUP_COUNT_SQL = "SELECT Entity, count(*) AS count FROM demography GROUP BY Entity"


def group_mean_by_measure(spark: SparkSession, root: str, key: str = "Deaths_estimates") -> DataFrame:
    """Means of every numeric column, the key included, grouped by the value of a measure."""
    panel = demography(spark, root)
    return A.group_stats(panel, [key], "avg", A.numeric_columns(panel))


GROUP_MEAN_BY_MEASURE_SQL = """
SELECT Deaths_estimates, avg(Year) AS avg_Year, avg(Deaths_estimates) AS avg_Deaths_estimates,
       avg(Deaths_medium) AS avg_Deaths_medium, avg(Births_estimates) AS avg_Births_estimates,
       avg(Births_medium) AS avg_Births_medium
FROM demography GROUP BY Deaths_estimates
"""


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Per-entity maxima of the four measures (the year is left out by name)."""
    return A.group_stats(demography(spark, root), ["Entity"], "max", PANEL_MEASURES)


GROUP_MAX_SQL = """
SELECT Entity, max(Deaths_estimates) AS max_Deaths_estimates, max(Deaths_medium) AS max_Deaths_medium,
       max(Births_estimates) AS max_Births_estimates, max(Births_medium) AS max_Births_medium
FROM demography GROUP BY Entity
"""


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return A.count_rows(demography(spark, root))


COUNT_ROWS_SQL = "SELECT count(*) AS count FROM demography"


def column_avg(spark: SparkSession, root: str, column: str = "Births_estimates") -> DataFrame:
    """Mean of one measure over the whole panel; NaN counts as missing."""
    return A.column_avg(demography(spark, root), column)


COLUMN_AVG_SQL = "SELECT avg(CASE WHEN isnan(Births_estimates) THEN NULL ELSE Births_estimates END) AS avg_Births_estimates FROM demography"


def all_column_means(spark: SparkSession, root: str) -> DataFrame:
    """One row with the mean of every column, text columns included (null unless numeric text)."""
    return A.all_column_means(demography(spark, root))


_PLAIN = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
ALL_COLUMN_MEANS_SQL = f"""
SELECT avg(CASE WHEN regexp_matches(trim(Entity), {_PLAIN}) THEN CAST(trim(Entity) AS DOUBLE) END) AS avg_Entity,
       avg(CASE WHEN regexp_matches(trim(Code), {_PLAIN}) THEN CAST(trim(Code) AS DOUBLE) END) AS avg_Code,
       avg(Year) AS avg_Year, avg(Deaths_estimates) AS avg_Deaths_estimates,
       avg(Deaths_medium) AS avg_Deaths_medium, avg(Births_estimates) AS avg_Births_estimates,
       avg(Births_medium) AS avg_Births_medium
FROM demography
"""


def row_id(spark: SparkSession, root: str) -> DataFrame:
    """The panel with a unique 64-bit ``id`` first."""
    return R.with_row_id(demography(spark, root))


def first_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A preview of up to ``n`` panel rows."""
    return R.first_rows(demography(spark, root), n)


def split_weighted(spark: SparkSession, root: str, seed: int = SPLIT_SEED, train_share: float = 0.7) -> DataFrame:
    """Seeded 70/30 split by (Entity, Year); independent of partitioning and row order."""
    panel = demography(spark, root).select("Entity", "Year")
    return hash_split(panel, seed, PANEL_KEY, train_share)


SPLIT_WEIGHTED_SQL = """
SELECT Entity, Year,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', Entity, '|', CAST(Year AS VARCHAR))), 1, 8)) AS UBIGINT) % 10000 < 7000
            THEN 'train' ELSE 'test' END AS split
FROM demography
"""


def panel_natural_increase(spark: SparkSession, root: str) -> DataFrame:
    """Births minus deaths per (Entity, Year): recorded values where present, else projected.

    Repeated rows are exact copies, so one aggregate keyed by (Entity, Year) both drops
    them and carries the value, with a map-side partial stage.
    """
    panel = demography(spark, root)
    births = F.coalesce("Births_estimates", "Births_medium")
    deaths = F.coalesce("Deaths_estimates", "Deaths_medium")
    return panel.groupBy("Entity", "Year").agg(F.max(births - deaths).alias("natural_increase"))


PANEL_NATURAL_INCREASE_SQL = """
SELECT DISTINCT Entity, Year,
       coalesce(Births_estimates, Births_medium) - coalesce(Deaths_estimates, Deaths_medium) AS natural_increase
FROM demography
"""


def panel_entity_peak_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Year of the highest projected deaths per entity, the earliest year on ties."""
    panel = demography(spark, root).where(F.col("Deaths_medium").isNotNull())
    best = F.struct(F.col("Deaths_medium"), (-F.col("Year")).alias("y"))
    return panel.groupBy("Entity").agg(F.max_by("Year", best).alias("peak_year"),
                                       F.max("Deaths_medium").alias("peak_deaths"))


PANEL_ENTITY_PEAK_DEATHS_SQL = """
WITH r AS (SELECT Entity, Year, Deaths_medium,
                  row_number() OVER (PARTITION BY Entity ORDER BY Deaths_medium DESC, Year ASC) AS k
           FROM demography WHERE Deaths_medium IS NOT NULL)
SELECT Entity, Year AS peak_year, Deaths_medium AS peak_deaths FROM r WHERE k = 1
"""


def panel_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(Entity, Year) keys held by several rows, with how many distinct versions they have.

    Rows are clustered once by (Entity, Year); the full-row grouping and the per-key
    grouping both reuse that clustering, so there is a single shuffle.
    """
    panel = demography(spark, root).repartition(*PANEL_KEY)
    versions = panel.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*PANEL_KEY).agg(F.sum("n").alias("n_rows"),
                                               F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1)


PANEL_DUPLICATES_SQL = """
WITH v AS (SELECT Entity, Code, Year, Deaths_estimates, Deaths_medium, Births_estimates, Births_medium,
                  count(*) AS n FROM demography
           GROUP BY Entity, Code, Year, Deaths_estimates, Deaths_medium, Births_estimates, Births_medium)
SELECT Entity, Year, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM v
GROUP BY Entity, Year HAVING sum(n) > 1
"""


def select_except(spark: SparkSession, root: str) -> DataFrame:
    """The panel's model columns: all but the entity's name and code, further columns included."""
    return R.select_except(spark.read.parquet(f"{root}/demography.parquet"), "Entity", "Code")


SELECT_EXCEPT_SQL = "SELECT * EXCLUDE (Entity, Code) FROM demography"


def _between_known(value: str) -> Column:
    """A value where it is known, else the point on the line between the nearest known years; null outside them."""
    years = Window.partitionBy("Entity").orderBy("Year")
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("Year"), F.col(value).alias("v")))
    before = F.last(known, ignorenulls=True).over(years.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(known, ignorenulls=True).over(years.rowsBetween(1, Window.unboundedFollowing))
    share = (F.col("Year") - before["Year"]) / (after["Year"] - before["Year"])
    return F.coalesce(F.col(value), before["v"] + (after["v"] - before["v"]) * share)


def panel_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and births of every entity for each year from its first to its last, with gaps between known years filled.

    Recorded values come before projected ones. The years between one row and the next are generated from the
    two, without a calendar to join.
    """
    rows = demography(spark, root).groupBy("Entity", "Year").agg(
        *(F.max(F.coalesce(f"{m}_estimates", f"{m}_medium")).alias(m.lower()) for m in ("Deaths", "Births")))
    following = F.lead("Year", 1).over(Window.partitionBy("Entity").orderBy("Year"))
    years = rows.select("Entity", "deaths", "births", F.col("Year").alias("own"), F.coalesce(following - 1, "Year").alias("until"))
    spine = years.select("Entity", "deaths", "births", "own", F.explode(F.sequence("own", "until")).alias("Year"))
    spine = spine.select("Entity", "Year", *(F.when(F.col("Year") == F.col("own"), F.col(c)).alias(c) for c in ("deaths", "births")))
    filled = spine.select("Entity", "Year", *(x for c in ("deaths", "births") for x in (F.col(c).alias(f"{c}_known"), _between_known(c).alias(c))))
    was_filled = [(F.col(f"{c}_known").isNull() & F.col(c).isNotNull()).alias(f"{c}_filled") for c in ("deaths", "births")]
    return filled.select("Entity", "Year", "deaths", "births", *was_filled)


PANEL_GAP_FILL_SQL = """
WITH d AS (SELECT Entity, Year, max(coalesce(Deaths_estimates, Deaths_medium)) AS deaths, max(coalesce(Births_estimates, Births_medium)) AS births
           FROM demography GROUP BY Entity, Year),
y AS (SELECT Entity, unnest(range(min(Year), max(Year) + 1)) AS Year FROM d GROUP BY Entity),
s AS (SELECT Entity, Year, deaths, births FROM y LEFT JOIN d USING (Entity, Year)),
n AS (SELECT s.*, (SELECT max_by({'y': k.Year, 'v': k.deaths}, k.Year) FROM d k WHERE k.Entity = s.Entity AND k.Year < s.Year AND k.deaths IS NOT NULL) AS d0,
             (SELECT min_by({'y': k.Year, 'v': k.deaths}, k.Year) FROM d k WHERE k.Entity = s.Entity AND k.Year > s.Year AND k.deaths IS NOT NULL) AS d1,
             (SELECT max_by({'y': k.Year, 'v': k.births}, k.Year) FROM d k WHERE k.Entity = s.Entity AND k.Year < s.Year AND k.births IS NOT NULL) AS b0,
             (SELECT min_by({'y': k.Year, 'v': k.births}, k.Year) FROM d k WHERE k.Entity = s.Entity AND k.Year > s.Year AND k.births IS NOT NULL) AS b1
      FROM s),
f AS (SELECT *, d0.v + (d1.v - d0.v) * (Year - d0.y) / (d1.y - d0.y) AS df, b0.v + (b1.v - b0.v) * (Year - b0.y) / (b1.y - b0.y) AS bf FROM n)
SELECT Entity, Year, coalesce(deaths, df) AS deaths, coalesce(births, bf) AS births,
       deaths IS NULL AND df IS NOT NULL AS deaths_filled, births IS NULL AND bf IS NOT NULL AS births_filled FROM f
"""


def panel_natural_decline(spark: SparkSession, root: str) -> DataFrame:
    """Year from which each entity's deaths exceed its births for good, and in how many years they do at all."""
    rows = demography(spark, root)
    born, died = (F.coalesce(f"{m}_estimates", f"{m}_medium") for m in ("Births", "Deaths"))
    declines = F.sort_array(F.collect_set(F.when(died > born, F.col("Year"))))
    years = rows.groupBy("Entity").agg(declines.alias("years"), F.max(F.when(died <= born, F.col("Year"))).alias("grew"))
    lasting = F.filter("years", lambda y: F.col("grew").isNull() | (y > F.col("grew")))
    return years.select("Entity", F.get(lasting, F.lit(0)).alias("decline_from"), F.size("years").cast("long").alias("n_decline_years"))


PANEL_NATURAL_DECLINE_SQL = """
WITH d AS (SELECT DISTINCT Entity, Year, coalesce(Births_estimates, Births_medium) AS b, coalesce(Deaths_estimates, Deaths_medium) AS d FROM demography),
k AS (SELECT * FROM d WHERE b IS NOT NULL AND d IS NOT NULL),
f AS (SELECT Entity, min(Year) AS decline_from FROM k
      WHERE NOT EXISTS (SELECT 1 FROM k AS l WHERE l.Entity = k.Entity AND l.Year >= k.Year AND l.d <= l.b) GROUP BY Entity),
n AS (SELECT Entity, count(DISTINCT Year) AS n FROM k WHERE d > b GROUP BY Entity)
SELECT e.Entity, decline_from, coalesce(n, 0) AS n_decline_years FROM (SELECT DISTINCT Entity FROM demography) e LEFT JOIN f USING (Entity) LEFT JOIN n USING (Entity)
"""


#: Years whose recorded deaths a trend is fitted on.
TREND_YEARS = (2002, 2021)


def panel_deaths_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Projected deaths beside the exponential trend of each entity's recorded deaths.

    The trend is a least-squares line through the logarithms of the recorded deaths, which projected values never
    change. It is null with fewer than two recorded years.
    """
    rows = demography(spark, root).groupBy(*PANEL_KEY).agg(F.max("Deaths_estimates").alias("recorded"), F.max("Deaths_medium").alias("Deaths_medium"))
    logs = rows.withColumn("log", F.when(F.col("Year").between(*TREND_YEARS) & (F.col("recorded") > 0), F.ln("recorded")))
    entity = Window.partitionBy("Entity")  # one row per year
    fitted = logs.select(
        *PANEL_KEY, "Deaths_medium", F.count("log").over(entity).alias("n_fit"), F.regr_slope("log", "Year").over(entity).alias("slope"),
        F.avg("log").over(entity).alias("level"), F.avg(F.when(F.col("log").isNotNull(), F.col("Year"))).over(entity).alias("middle"),
    )
    trend = F.when(F.col("n_fit") > 1, F.exp(F.col("level") + F.col("slope") * (F.col("Year") - F.col("middle"))))
    return fitted.where("Deaths_medium IS NOT NULL").select(
        *PANEL_KEY, "Deaths_medium", "n_fit", trend.alias("trend_deaths"), (F.col("Deaths_medium") / trend).alias("ratio"))


PANEL_DEATHS_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT Entity, Year, Deaths_estimates AS e, Deaths_medium FROM demography),
f AS (SELECT Entity, count(*) AS n, regr_slope(ln(e), Year) AS b, regr_intercept(ln(e), Year) AS a FROM d
      WHERE e > 0 AND Year BETWEEN 2002 AND 2021 GROUP BY Entity),
t AS (SELECT Entity, Year, Deaths_medium, coalesce(n, 0) AS n_fit, CASE WHEN n > 1 THEN exp(a + b * Year) END AS trend_deaths FROM d LEFT JOIN f USING (Entity))
SELECT *, Deaths_medium / trend_deaths AS ratio FROM t WHERE Deaths_medium IS NOT NULL
"""
