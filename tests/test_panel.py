"""Panel jobs against their SQL statements, on the regular and the irregular tables."""

from __future__ import annotations

import pytest

from tidepool.plans import panel as P
from oracle import check_against_sql

CASES = [
    (P.filter_greater, P.FILTER_GREATER_SQL),
    (P.filter_equal_select, P.FILTER_EQUAL_SELECT_SQL),
    (P.filter_range_and, P.FILTER_RANGE_AND_SQL),
    (P.filtered_group_max, P.FILTERED_GROUP_MAX_SQL),
    (P.rename_positional, P.RENAME_POSITIONAL_SQL),
    (P.group_sum, P.GROUP_SUM_SQL),
    (P.group_count, P.GROUP_COUNT_SQL),
    (P.group_mean_by_measure, P.GROUP_MEAN_BY_MEASURE_SQL),
    (P.group_max, P.GROUP_MAX_SQL),
    (P.count_rows, P.COUNT_ROWS_SQL),
    (P.column_avg, P.COLUMN_AVG_SQL),
    (P.all_column_means, P.ALL_COLUMN_MEANS_SQL),
    (P.split_weighted, P.SPLIT_WEIGHTED_SQL),
    (P.panel_natural_increase, P.PANEL_NATURAL_INCREASE_SQL),
    (P.panel_entity_peak_deaths, P.PANEL_ENTITY_PEAK_DEATHS_SQL),
    (P.panel_duplicates, P.PANEL_DUPLICATES_SQL),
    (P.panel_gap_fill, P.PANEL_GAP_FILL_SQL),
    (P.panel_natural_decline, P.PANEL_NATURAL_DECLINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, job, sql):
    root = request.getfixturevalue(table_set)
    check_against_sql(job(spark, root), root, sql)


def test_row_id_unique_and_first(spark, odd):
    df = P.row_id(spark, odd)
    assert df.columns[0] == "id"
    rows = df.select("id").collect()
    assert len(rows) == len({r.id for r in rows}) == spark.read.parquet(f"{odd}/demography.parquet").count()


def test_first_rows_is_a_subset(spark, odd):
    df = P.first_rows(spark, odd)
    rows = df.collect()
    assert len(rows) == 20
    panel = spark.read.parquet(f"{odd}/demography.parquet")
    assert df.exceptAll(panel).count() == 0


def test_split_ignores_partitioning(spark, sf001):
    a = P.split_weighted(spark, sf001)
    b = P.split_weighted(spark, sf001)
    b = b.repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positional_rename_pads_names(spark):
    from tidepool.operators.relational import rename_positional

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_positional(df, ["x"]).columns == ["x", "_2", "_3"]


def test_column_avg_skips_nan(spark):
    from tidepool.operators.aggregates import column_avg

    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "v double")
    assert column_avg(df, "v").collect()[0][0] == 2.0


def test_text_means_never_fail(spark):
    from tidepool.operators.aggregates import all_column_means

    df = spark.createDataFrame([("a", "1.5"), ("b", "x")], "s string, t string")
    row = all_column_means(df).collect()[0]
    assert row.avg_s is None and row.avg_t == 1.5


def test_gaps_are_filled_between_known_years(spark, tmp_path):
    # A made-up entity: no row for 2001 and 2002, births never known at the ends.
    rows = [("A", 2000, 10.0, None, None, None), ("A", 2003, None, 40.0, None, 4.0), ("A", 2003, None, 40.0, None, 4.0),
            ("A", 2004, None, None, None, None), ("A", 2005, 20.0, 99.0, 8.0, None), ("A", 2006, None, None, None, None), ("B", 1999, None, None, None, None)]
    schema = "Entity string, Year long, Deaths_estimates double, Deaths_medium double, Births_estimates double, Births_medium double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/demography.parquet")
    got = [tuple(r) for r in P.panel_gap_fill(spark, str(tmp_path)).orderBy("Entity", "Year").collect()]
    assert got == [("A", 2000, 10.0, None, False, False), ("A", 2001, 20.0, None, True, False), ("A", 2002, 30.0, None, True, False),
                   ("A", 2003, 40.0, 4.0, False, False), ("A", 2004, 30.0, 6.0, True, True), ("A", 2005, 20.0, 8.0, False, False),
                   ("A", 2006, None, None, False, False), ("B", 1999, None, None, False, False)]
