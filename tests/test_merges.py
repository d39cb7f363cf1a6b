"""Merging into written tables: any order of deliveries, and the same one again, give the same table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.plans import bars as J
from tidepool.plans import history as H
from tidepool.sources.tables import BAR_SCHEMA

DAYS = ["2023-01-02", "2023-01-03", None, "02.01.2023"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up bar lines of four files, the later ones with other prices for some minutes."""
    lines = [
        (isin, day, f"09:0{m}", float(f), f"2023-01-0{f}/a.csv", m, dt.datetime(2023, 1, f))
        for f in range(1, 5) for isin in ("A", "B", None) for day in DAYS for m in range(3) if (m + f) % 3
    ]
    df = spark.createDataFrame(lines, "ISIN string, Date string, Time string, EndPrice double, object_key string, line_no long, last_modified timestamp")
    missing = {c.name: F.lit(None).cast(c.dataType) for c in BAR_SCHEMA if c.name not in df.columns}
    return df.withColumns(missing).cache()


def test_upsert_into_an_existing_table(spark, deliveries, tmp_path):
    files = [deliveries.where(F.dayofmonth("last_modified") == f) for f in range(1, 5)]
    J.upsert_bars(f"{tmp_path}/once", deliveries)
    want = rows_of(J.read_keyed_bars(spark, f"{tmp_path}/once"))
    assert len(want) == 2 * 3 * 3 and all(r[-2] > "2023-01-02" for r in want)
    for k, order in enumerate([(0, 1, 2, 3), (3, 1, 0, 2, 2), (2, 3, 0, 1, 0, 3)]):
        for f in order:
            J.upsert_bars(f"{tmp_path}/{k}", files[f])
        assert rows_of(J.read_keyed_bars(spark, f"{tmp_path}/{k}")) == want


def test_differences_add_up(spark, sf001):
    diff = H.snapshot_diff(spark, sf001)
    rows = H.snapshot_rows(spark, sf001).groupBy("snapshot").count().orderBy(F.desc("snapshot")).take(2)
    assert diff.agg(F.sum(F.col("n_new") - F.col("n_old"))).first()[0] == rows[0]["count"] - rows[1]["count"]
    assert diff.where("change = 'changed'").count() > 0
