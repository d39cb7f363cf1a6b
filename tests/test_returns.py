"""Returns over trading days, the audit of published prices and the trend of deaths: laws, ties, gaps and SQL."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from oracle import check_against_sql
from pyspark.sql import functions as F

from tidepool.plans import history, panel, returns
from tidepool.plans.forecasts import daily_closes
from tidepool.sources.tables import demography, trade_bars

JOBS = [
    (returns.market_beta, returns.MARKET_BETA_SQL),
    (returns.momentum_backtest, returns.MOMENTUM_BACKTEST_SQL),
    (panel.panel_deaths_forecast, panel.PANEL_DEATHS_FORECAST_SQL),
    (history.report_source_audit, history.REPORT_SOURCE_AUDIT_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda j: getattr(j, "__name__", ""))
def test_job_matches_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        check_against_sql(job(spark, root), root, sql)


def closes_of(spark, prices: dict[str, list]):
    """Made-up closes: one price per day from the second of January on, None for a day without one."""
    rows = [(isin, dt.date(2023, 1, 2 + k), float(p)) for isin, ps in prices.items() for k, p in enumerate(ps) if p]
    return spark.createDataFrame(rows, "ISIN string, Date date, close double")


def test_mean_beta_is_one(spark):
    prices = {f"I{k}": [100.0 + (k * 7 + d * d * (k + 1)) % 23 for d in range(9)] for k in range(6)}
    closes = closes_of(spark, prices)
    log_return = F.ln(F.col("close") / returns.close_after(-1))
    daily = closes.join(returns.trading_days(closes), "Date").select("ISIN", "Date", log_return.alias("log_return"))
    found = returns.betas(daily, returns.market_returns(daily)).collect()
    assert {r["n_returns"] for r in found} == {8}
    assert math.isclose(sum(r["beta"] for r in found) / 6, 1.0)


def test_beta_without_enough_or_differing_returns(spark):
    day = [dt.date(2023, 1, d) for d in range(2, 5)]
    rows = [("none", day[0], None), ("one", day[0], 0.5), ("same", day[0], 0.1), ("same", day[1], 0.1), ("flat", day[1], 0.3), ("flat", day[2], 0.2)]
    market = spark.createDataFrame([(day[0], 0.3), (day[1], 0.2), (day[2], 0.2)], "Date date, market_return double")
    found = returns.betas(spark.createDataFrame(rows, "ISIN string, Date date, log_return double"), market)
    assert {r[0]: r[1:] for r in found.collect()} == {
        "none": (0, None, None), "one": (1, None, None), "same": (2, 0.0, None), "flat": (2, None, None)}


def test_portfolio_with_ties_and_gaps(spark):
    # Made-up prices: B and A rise alike, so A is held; it has no close on the last day. C has none five days before.
    closes = closes_of(spark, {"B": [1, 1, 1, 1, 1, 2, 4], "A": [1, 1, 1, 1, 1, 2, None], "C": [None, 1, 1, 1, 1, 9, 9], "D": [4, 4, 4, 4, 4, 4, 2]})
    row, = returns.momentum(closes).collect()
    assert row[:] == (dt.date(2023, 1, 8), 1, 0.0, pytest.approx(0.5 / 3), 1.0, pytest.approx(1 + 0.5 / 3))
    assert returns.momentum(closes.where("Date < '2023-01-07'")).count() == 0
    assert returns.momentum(closes.where("false")).count() == 0


def test_later_bars_change_no_earlier_row(spark, sf001):
    closes = daily_closes(trade_bars(spark, sf001)).cache()
    whole = {r["Date"]: r[:] for r in returns.momentum(closes).collect()}
    until = sorted(whole)[len(whole) // 2]
    early = returns.momentum(closes.where(F.col("Date") <= F.lit(until))).collect()
    assert max(r["Date"] for r in early) == until
    assert all(r[:] == pytest.approx(whole[r["Date"]]) for r in early)


def test_bars_are_compared_as_sets_of_prices(spark):
    # Made-up prices. The first snapshot's price of "same" was corrected, and "gone" left the source.
    published = [("s1", "same", 1.0), ("s2", "same", 2.0), ("s2", "same", None), ("s2", "changed", 1.0), ("s1", "gone", 1.0), ("s1", None, 3.0)]
    source = [("same", 2.0), ("same", None), ("same", 2.0), ("changed", 1.0), ("changed", 2.0), ("new", 1.0), (None, 3.0)]
    same = {"Date": F.lit(None).cast("string"), "Time": F.lit("09:00"), "EndPrice": F.lit(1.0)}
    found = history.compare_bars(
        spark.createDataFrame(published, "snapshot string, ISIN string, StartPrice double").withColumns(same),
        spark.createDataFrame(source, "ISIN string, StartPrice double").withColumns(same))
    assert {r["ISIN"]: r["kind"] for r in found.collect()} == {
        "same": "same", "changed": "changed", "gone": "withdrawn", "new": "unpublished", None: "same"}


def test_trend_follows_recorded_deaths_alone(spark, sf001, tmp_path):
    changed = {"Deaths_estimates": F.col("Deaths_estimates") * 2, "Deaths_medium": F.col("Deaths_medium") * 3}
    demography(spark, sf001).withColumns(changed).write.parquet(f"{tmp_path}/demography.parquet")
    before, after = ({(r["Entity"], r["Year"]): r["trend_deaths"] for r in panel.panel_deaths_forecast(spark, root).collect()}
                     for root in (sf001, str(tmp_path)))
    assert before.keys() == after.keys() and any(before.values())
    assert all(after[k] is v if v is None else math.isclose(after[k], 2 * v) for k, v in before.items())
