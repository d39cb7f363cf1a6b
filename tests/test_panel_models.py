"""Panel feature preparation and regression against closed forms in SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.plans import panel_models as M
from oracle import check_against_sql, duck


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_feature_table(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    check_against_sql(M.panel_feature_table(spark, root), root, M.PANEL_FEATURE_TABLE_SQL, rel=1e-7)


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_feature_vector(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    got = {(r[0], r[1]): tuple(r) for r in M.panel_feature_vector(spark, root).collect()}
    want = {(r[0], r[1]): r for r in duck(root).execute(M.PANEL_FEATURE_VECTOR_SQL).fetchall()}
    assert got and got.keys() == want.keys()
    for key, (_, _, size, indices, entries) in got.items():
        assert (size, indices) == want[key][2:4] and entries == pytest.approx(want[key][4], rel=1e-7, abs=1e-9)


def test_one_hot_vectors(spark):
    from tidepool.models.features import joined_vectors, one_hot, sparse

    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "i double")
    two = sparse(2, F.array(F.lit(0), F.lit(1)), F.array(F.lit(5.0), F.lit(0.0)))
    got = [tuple(r[0]) for r in rows.select(joined_vectors(two, one_hot(F.col("i"), 3))).collect()]
    assert got == [(4, [0, 1, 2], [5.0, 0.0, 1.0]), (4, [0, 1, 3], [5.0, 0.0, 1.0]), (4, [0, 1], [5.0, 0.0]), (4, [0, 1], [5.0, 0.0])]
    assert tuple(rows.select(one_hot(F.col("i"), 1)).first()[0]) == (0, [], [])


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_regression(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    check_against_sql(M.panel_regression(spark, root), root, M.PANEL_REGRESSION_SQL, rel=1e-6)


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_regression_metrics(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    check_against_sql(M.panel_regression_metrics(spark, root), root, M.PANEL_REGRESSION_METRICS_SQL, rel=1e-6)


def test_absorbed_fit_matches_mllib(spark, sf001):
    panel = spark.read.parquet(f"{sf001}/demography.parquet")
    a = M.run_panel_regression(panel, "mllib").test_scored.select("Entity", "Year", "predicted_value")
    b = M.run_panel_regression(panel, "absorbed").test_scored.select("Entity", "Year", F.col("predicted_value").alias("q"))
    worst = a.join(b, ["Entity", "Year"]).agg(F.max(F.abs(F.col("predicted_value") - F.col("q")) /
                                                    F.greatest(F.abs("q"), F.lit(1.0)))).collect()[0][0]
    assert worst < 1e-6


def test_line_fit_recovers_slope(spark):
    from tidepool.models.regression import fit_panel

    df = spark.createDataFrame([("e", float(x), 2.0 * x + 1) for x in range(5)], "Entity string, x double, y double")
    fit = fit_panel(df, "y", ["x"], "Entity", "mllib")
    got = sorted(r.predicted_value for r in fit.score(df).collect())
    assert all(abs(g - e) < 1e-9 for g, e in zip(got, [1.0, 3.0, 5.0, 7.0, 9.0]))


def test_imputer_and_indexer_use_train_statistics(spark):
    from tidepool.models.features import fit_features

    train = spark.createDataFrame([("b", 1.0), ("b", float("nan")), ("c", 3.0), ("a", None)], "Entity string, v double")
    test = spark.createDataFrame([("z", None), ("b", 100.0)], "Entity string, v double")
    feats = fit_features(train, ["v"], "Entity")
    rows = {r.Entity: r for r in feats.transform(train.unionByName(test)).collect()}
    assert rows["b"].Entity_Index == 0.0 and rows["a"].Entity_Index == 1.0 and rows["c"].Entity_Index == 2.0
    assert rows["z"].Entity_Index == 3.0
    assert rows["a"].x_v == 0.0 and rows["z"].x_v == 0.0
