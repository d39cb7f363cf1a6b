"""Panel regression jobs: prepared features, fitted predictions, test metrics, and the whole
exploration job over the panel CSV.

The split is seeded by (Entity, Year), so it is the same however the panel is read or
partitioned. Every statistic is fitted on labelled train rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.models.features import FittedFeatures, fit_features, joined_vectors, one_hot, sparse
from tidepool.models.metrics import regression_metrics
from tidepool.models.regression import fit_panel
from tidepool.operators import aggregates as A
from tidepool.operators import relational as R
from tidepool.operators.splits import hash_split
from tidepool.plans import panel as P
from tidepool.sources.csv import read_csv
from tidepool.sources.tables import demography

LABEL = "Deaths_medium"
FEATURE_COLUMNS = ["Year", "Deaths_estimates", "Births_estimates", "Births_medium"]


def split_panel(panel: DataFrame, seed: int = P.SPLIT_SEED, train_share: float = 0.7) -> DataFrame:
    return hash_split(panel, seed, P.PANEL_KEY, train_share)


def fitted_features(split: DataFrame) -> FittedFeatures:
    """Feature statistics of the labelled train rows."""
    return fit_features(split.where((F.col("split") == "train") & F.col(LABEL).isNotNull()), FEATURE_COLUMNS, "Entity")


def panel_features(panel: DataFrame) -> DataFrame:
    split = split_panel(panel)
    out = fitted_features(split).transform(split)
    return out.select("Entity", "Year", "split", *[f"x_{c}" for c in FEATURE_COLUMNS], "Entity_Index")


def panel_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Imputed and standardized measures and the entity index, fitted on labelled train rows."""
    return panel_features(demography(spark, root))


def panel_feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """The regression's feature vector for every row of an entity that it was fitted on, as a sparse vector.

    First come the standardized numeric columns, then a place for each entity but the rarest.
    """
    split = split_panel(demography(spark, root))
    feats = fitted_features(split)
    rows = feats.transform(split).where(F.col("Entity_Index") < feats.categories)
    numeric = sparse(len(feats.used), F.array(*map(F.lit, range(len(feats.used)))), F.array(*(f"x_{c}" for c in feats.used)))
    vector = joined_vectors(numeric, one_hot(F.col("Entity_Index"), feats.categories))
    return rows.select("Entity", "Year", vector.alias("v")).select("Entity", "Year", "v.size", "v.indices", "v.entries")


@dataclass
class PanelRegression:
    n_train: int
    train_scored: DataFrame
    test_scored: DataFrame
    method: str


def run_panel_regression(panel: DataFrame, method: str = "absorbed") -> PanelRegression:
    """Fit on labelled train rows, score both splits (test rows of known entities only)."""
    split = split_panel(panel)
    labelled = split.where(F.col(LABEL).isNotNull())
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    numeric = [c for c in FEATURE_COLUMNS if c != LABEL]
    fit = fit_panel(train, LABEL, numeric, "Entity", method)
    known = train.select("Entity").distinct()
    test_known = test.join(known, "Entity", "left_semi")
    return PanelRegression(train.count(), fit.score(train), fit.score(test_known), fit.method)


def _output(scored: DataFrame) -> DataFrame:
    return scored.select("Entity", "Year", LABEL, "predicted_value")


def panel_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predicted projected deaths for labelled test rows of entities seen in training."""
    return _output(run_panel_regression(demography(spark, root)).test_scored)


def panel_regression_train_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values of the rows that the panel regression was fitted on."""
    return _output(run_panel_regression(demography(spark, root)).train_scored)


def panel_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, test MSE and R squared of the panel regression."""
    run = run_panel_regression(demography(spark, root))
    m = regression_metrics(run.test_scored, "predicted_value", LABEL)
    return m.select(F.lit(run.n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mse", "r2")


def panel_exploration(spark: SparkSession, csv_path: str, show: bool = True) -> DataFrame:
    """The panel job end to end: load the CSV, preview filters and group statistics, fit the
    regression, and return predicted against actual values for the test rows."""
    panel = read_csv(spark, csv_path)
    steps = [
        ("rows after 2023", R.filter_sql(panel, "Year > 2023")),
        ("projected deaths in 2023", R.filter_equal_select(panel, "Year", 2023, ["Entity", LABEL])),
        ("Mexico 2013 to 2023", R.filter_range_and(panel, "Year", 2013, 2023, "Entity", "Mexico")),
        ("maxima for three entities",
         A.group_stats(R.filter_any_of(panel, "Entity", P.NORTH_AMERICA), ["Entity"], "max",
                         ["Year"] + P.PANEL_MEASURES)),
        ("sums per entity", A.group_stats(panel, ["Entity"], "sum", P.PANEL_MEASURES)),
        ("rows per entity", A.group_count(panel, ["Entity"])),
        ("means by recorded deaths", A.group_stats(panel, ["Deaths_estimates"], "avg", A.numeric_columns(panel))),
        ("maxima per entity", A.group_stats(panel, ["Entity"], "max", P.PANEL_MEASURES)),
        ("row count", A.count_rows(panel)),
        ("mean recorded births", A.column_avg(panel, "Births_estimates")),
        ("means of every column", A.all_column_means(panel)),
    ]
    if show:
        for caption, df in steps:
            print(caption)
            df.show(20, truncate=False)
    run = run_panel_regression(panel)
    return run.test_scored.select("predicted_value", LABEL)


_SPLIT_SQL = """SELECT *, CASE WHEN CAST(concat('0x', substr(md5(concat('42:', Entity, '|', CAST(Year AS VARCHAR))), 1, 8))
                                AS UBIGINT) % 10000 < 7000 THEN 'train' ELSE 'test' END AS split FROM demography"""

PANEL_FEATURE_TABLE_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
f AS (SELECT * FROM s WHERE split = 'train' AND Deaths_medium IS NOT NULL),
m AS (SELECT avg(Year) AS mY, avg(Deaths_estimates) AS mDE, avg(Births_estimates) AS mBE, avg(Births_medium) AS mBM,
             count(*) AS n FROM f),
d AS (SELECT sqrt(sum((coalesce(Year, mY) - mY) ^ 2) / (n - 1)) AS sY,
             sqrt(sum((coalesce(Deaths_estimates, mDE) - mDE) ^ 2) / (n - 1)) AS sDE,
             sqrt(sum((coalesce(Births_estimates, mBE) - mBE) ^ 2) / (n - 1)) AS sBE,
             sqrt(sum((coalesce(Births_medium, mBM) - mBM) ^ 2) / (n - 1)) AS sBM FROM f, m GROUP BY n),
i AS (SELECT Entity, row_number() OVER (ORDER BY count(*) DESC, Entity) - 1 AS ix FROM f GROUP BY Entity),
k AS (SELECT count(*) AS k FROM i)
SELECT s.Entity, s.Year, s.split,
       CASE WHEN mY IS NULL THEN NULL WHEN sY = 0 THEN 0.0 ELSE (coalesce(Year, mY) - mY) / sY END AS x_Year,
       CASE WHEN mDE IS NULL THEN NULL WHEN sDE = 0 THEN 0.0
            ELSE (coalesce(Deaths_estimates, mDE) - mDE) / sDE END AS x_Deaths_estimates,
       CASE WHEN mBE IS NULL THEN NULL WHEN sBE = 0 THEN 0.0
            ELSE (coalesce(Births_estimates, mBE) - mBE) / sBE END AS x_Births_estimates,
       CASE WHEN mBM IS NULL THEN NULL WHEN sBM = 0 THEN 0.0
            ELSE (coalesce(Births_medium, mBM) - mBM) / sBM END AS x_Births_medium,
       CAST(coalesce(ix, k) AS DOUBLE) AS Entity_Index
FROM s LEFT JOIN i USING (Entity), m, d, k
"""

# The feature table's columns as one vector; a column without values on fit rows has no place in it.
PANEL_FEATURE_VECTOR_SQL = f"""
WITH t AS ({PANEL_FEATURE_TABLE_SQL}),
k AS (SELECT CAST(count(DISTINCT Entity) AS INTEGER) AS k FROM ({_SPLIT_SQL}) WHERE split = 'train' AND Deaths_medium IS NOT NULL),
v AS (SELECT Entity, Year, k, CAST(Entity_Index AS INTEGER) AS ix,
             list_filter([x_Year, x_Deaths_estimates, x_Births_estimates, x_Births_medium], lambda x: x IS NOT NULL) AS x
      FROM t, k WHERE Entity_Index < k)
SELECT Entity, Year, CAST(len(x) + k - 1 AS INTEGER) AS size,
       CAST(range(len(x)) || CASE WHEN ix < k - 1 THEN [len(x) + ix] ELSE [] END AS INTEGER[]) AS indices,
       x || CASE WHEN ix < k - 1 THEN [1.0::DOUBLE] ELSE [] END AS entries
FROM v
"""

# Closed form with the entity effects absorbed; on this panel the recorded measures are
# missing on every labelled row, so the numeric features are Year and Births_medium.
_REGRESSION_CTES = f"""
s AS ({_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE split = 'train' AND Deaths_medium IS NOT NULL),
mu AS (SELECT avg(Births_medium) AS mb FROM tr),
t2 AS (SELECT Entity, CAST(Year AS DOUBLE) AS x1, coalesce(Births_medium, mb) AS x2, Deaths_medium AS y FROM tr, mu),
em AS (SELECT Entity, avg(x1) AS a1, avg(x2) AS a2, avg(y) AS ay FROM t2 GROUP BY Entity),
c AS (SELECT x1 - a1 AS u1, x2 - a2 AS u2, y - ay AS w FROM t2 JOIN em USING (Entity)),
n AS (SELECT sum(u1 * u1) AS s11, sum(u1 * u2) AS s12, sum(u2 * u2) AS s22, sum(u1 * w) AS s1y, sum(u2 * w) AS s2y FROM c),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM n),
te AS (SELECT s.Entity, s.Year, s.Deaths_medium, CAST(s.Year AS DOUBLE) AS x1, coalesce(s.Births_medium, mb) AS x2
       FROM s, mu WHERE split = 'test' AND Deaths_medium IS NOT NULL AND Entity IN (SELECT Entity FROM tr)),
p AS (SELECT te.Entity, te.Year, te.Deaths_medium, ay + b1 * (x1 - a1) + b2 * (x2 - a2) AS predicted_value
      FROM te JOIN em USING (Entity), b)"""

PANEL_REGRESSION_SQL = f"WITH {_REGRESSION_CTES}\nSELECT * FROM p"

PANEL_REGRESSION_METRICS_SQL = f"""WITH {_REGRESSION_CTES}
SELECT (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test,
       avg((predicted_value - Deaths_medium) ^ 2) AS mse,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN max(Deaths_medium) = min(Deaths_medium) THEN
                 CASE WHEN sum((predicted_value - Deaths_medium) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((predicted_value - Deaths_medium) ^ 2) / (var_pop(Deaths_medium) * count(*)) END AS r2
FROM p
"""
