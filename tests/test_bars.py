"""Bar jobs against their SQL statements, plus properties that SQL cannot state."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidepool.plans import bars as J
from tidepool.plans import forecasts as C
from tidepool.plans import history as H
from oracle import check_against_sql, duck

CASES = [
    (J.trading_report, J.TRADING_REPORT_SQL),
    (J.round_numeric, J.ROUND_NUMERIC_SQL),
    (J.daily_ohlc, J.DAILY_OHLC_SQL),
    (J.daily_vwap, J.DAILY_VWAP_SQL),
    (J.report_lead_global, J.REPORT_LEAD_GLOBAL_SQL),
    (J.report_lead_by_isin, J.REPORT_LEAD_BY_ISIN_SQL),
    (J.morning_volatility_topk, J.MORNING_VOLATILITY_TOPK_SQL),
    (J.report_daily_summary, J.REPORT_DAILY_SUMMARY_SQL),
    (J.late_bars, J.LATE_BARS_SQL),
    (J.bars_validate, J.BARS_VALIDATE_SQL),
    (J.bars_dedup, J.BARS_DEDUP_SQL),
    (J.bars_upsert, J.BARS_UPSERT_SQL),
    (J.instrument_master, J.INSTRUMENT_MASTER_SQL),
    (J.split_exact, J.SPLIT_EXACT_SQL),
    (J.morning_returns, J.MORNING_RETURNS_SQL),
    (J.missing_minutes, J.MISSING_MINUTES_SQL),
    (H.report_history, H.REPORT_HISTORY_SQL),
    (H.snapshot_diff, H.SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_close_forecast(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    check_against_sql(C.close_forecast(spark, root), root, C.CLOSE_FORECAST_SQL, rel=1e-6)


def test_forecast_uses_only_earlier_outcomes(spark):
    # Made-up prices of one instrument; what happens from the first forecast day on must not change the model.
    days = [dt.date(2022, 12, 1) + dt.timedelta(k) for k in range(50)]
    prices = [100 + (k * 37 % 11) + k / 9 for k in range(50)]
    runs = []
    for factor in (1.0, 3.0):
        rows = [("A", d, p * (factor if k > 40 else 1.0)) for k, (d, p) in enumerate(zip(days, prices))]
        found = C.forecast_closes(spark.createDataFrame(rows, "ISIN string, Date date, close double")).orderBy("Date").collect()
        runs.append([r["predicted"] for r in found if r["Date"] <= days[40]])
    assert runs[0] == runs[1] and len(runs[0]) == 10 and None not in runs[0]
    few = spark.createDataFrame([("A", d, 1.0) for d in days[31:]], "ISIN string, Date date, close double")
    assert {r["predicted"] for r in C.forecast_closes(few).collect()} == {None}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, job, sql):
    root = request.getfixturevalue(table_set)
    check_against_sql(job(spark, root), root, sql)


def test_report_is_ordered_by_time(spark, sf0001):
    times = [r.Time for r in J.trading_report(spark, sf0001).collect()]
    assert times == sorted(times)


def test_approx_distinct_within_bounds(spark, sf001):
    got = {r.Date: r.approx_isins for r in J.approx_distinct_isin_per_date(spark, sf001).collect()}
    exact = dict(duck(sf001).execute("""
        SELECT CAST(Date AS DATE), count(DISTINCT ISIN) FROM trade_bars
        WHERE ISIN IS NOT NULL AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_std_quantiles_rank_error(spark, sf001):
    got = J.approx_std_quantiles(spark, sf001).collect()
    con = duck(sf001)
    values = {}
    for d, s in con.execute("""
        SELECT CAST(Date AS DATE), abs(StartPrice - EndPrice) / 2 FROM trade_bars
        WHERE Time >= '08:00' AND Time <= '12:00' AND StartPrice IS NOT NULL AND EndPrice IS NOT NULL
          AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
    """).fetchall():
        values.setdefault(d, []).append(s)
    assert {r.Date for r in got} == set(values)
    for r in got:
        v = sorted(values[r.Date])
        n = len(v)
        assert r.n == n
        for q, p in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks, "quantile is not a value of the day"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_exact_split_counts_and_partitioning(spark, sf0001):
    a = J.split_exact(spark, sf0001)
    n = a.count()
    assert a.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = J.split_exact(spark, sf0001)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lead_same_for_any_range_count(spark, sf0001):
    from tidepool.operators.ordering import lead_by_position

    rows = J.dated_report(spark.read.parquet(f"{sf0001}/trade_bars.parquet"))
    keys = ["Date", "Time", "ISIN", "StartPrice", "EndPrice"]
    one = lead_by_position(rows, keys, "Date", 7, "o", ranges=1)
    many = lead_by_position(rows, keys, "Date", 7, "o", ranges=13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_lead_small_cases(spark):
    from tidepool.operators.ordering import lead_by_position

    df = spark.createDataFrame([(i,) for i in range(1, 11)], "d int")
    got = sorted((r.d, r.o) for r in lead_by_position(df, ["d"], "d", 7, "o", ranges=4).collect())
    assert got == [(1, 8), (2, 9), (3, 10)] + [(i, None) for i in range(4, 11)]
    keyed = spark.createDataFrame([("a", i) for i in range(5)] + [("b", i) for i in range(3)], "k string, d int")
    got = sorted((r.k, r.d, r.o) for r in lead_by_position(keyed, ["d"], "d", 2, "o", ["k"], ranges=5).collect())
    assert got == [("a", 0, 2), ("a", 1, 3), ("a", 2, 4), ("a", 3, None), ("a", 4, None),
                   ("b", 0, 2), ("b", 1, None), ("b", 2, None)]


def test_report_edge_rows(spark):
    # Hand-made bars covering the window edges and gaps.
    rows = [("A", "07:59", 10.0, 12.0), ("A", "08:00", 10.0, 12.0), ("B", "09:30", 5.0, 5.0),
            ("B", "10:00", None, 4.0), ("A", "12:00", 20.0, 17.0), ("A", "12:01", 20.0, 17.0),
            ("C", "9:00", 1.0, 2.0), ("C", "12:00:00", 1.0, 2.0), ("C", None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "ISIN string, Time string, StartPrice double, EndPrice double")
    df = df.withColumn("Date", F.lit("2024-01-02"))
    got = {(r.ISIN, r.Time): (r.std, r.EndPrice_MXN) for r in J.morning_report(df).collect()}
    assert set(got) == {("A", "08:00"), ("B", "09:30"), ("B", "10:00"), ("A", "12:00")}
    assert got[("A", "08:00")][0] == 1.0 and abs(got[("A", "08:00")][1] - 229.08) < 1e-9
    assert got[("B", "10:00")][0] is None and got[("A", "12:00")][0] == 1.5


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,)], "x double")
    got = [r[0] for r in df.select(J.round_half_even(F.col("x"))).collect()]
    assert got == [0.0312, 0.0001]
