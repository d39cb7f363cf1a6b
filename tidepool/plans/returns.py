"""Jobs over daily returns: how instruments move with the market, and a portfolio of those that rose most.

Trading days are numbered over all instruments, and closes are matched by that number. So a return never spans a
day on which the instrument had no close. There is one row per trading day in the tables that are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import numbered
from tidepool.plans.forecasts import daily_closes
from tidepool.session import work_dir
from tidepool.sources.tables import trade_bars

#: Trading days over which a rise is measured, and the part of the instruments that is held (one in so many).
BACK, ONE_IN = 5, 5


def trading_days(closes: DataFrame) -> DataFrame:
    """``Date, day``: the dates with closes, numbered from 1."""
    return closes.select("Date").distinct().select("Date", F.row_number().over(Window.orderBy("Date")).alias("day"))


def close_after(days: int) -> Column:
    """The instrument's close exactly so many trading days later (earlier, if negative), else null."""
    return F.first("close").over(Window.partitionBy("ISIN").orderBy("day").rangeBetween(days, days))


def market_returns(returns: DataFrame) -> DataFrame:
    """``Date, market_return``: the mean log return of all instruments that have one."""
    return returns.where("log_return IS NOT NULL").groupBy("Date").agg(F.avg("log_return").alias("market_return"))


def betas(returns: DataFrame, market: DataFrame) -> DataFrame:
    """``ISIN, n_returns, beta, correlation`` of ``returns(ISIN, Date, log_return)`` against ``market(Date, market_return)``.

    ``beta`` is the slope of the least-squares line. It is null where the market's returns do not differ, and so is
    the correlation, which also needs returns that differ. An instrument whose returns are all null keeps its row.
    """
    own = F.col("log_return")
    both = F.when(own.isNotNull(), F.col("market_return"))
    beta = F.when(F.min(both) < F.max(both), F.regr_slope(own, both))
    spread = F.when(F.min(own) < F.max(own), F.stddev_pop(own))
    return returns.join(F.broadcast(market), "Date", "left").groupBy("ISIN").agg(
        F.count(own).alias("n_returns"), beta.alias("beta"), F.try_divide(beta * F.stddev_pop(both), spread).alias("correlation"),
    )


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's beta and correlation with the market, whose returns are written to a table first."""
    closes = daily_closes(trade_bars(spark, root)).checkpoint()
    log_return = F.ln(F.col("close") / close_after(-1))
    returns = closes.join(F.broadcast(trading_days(closes)), "Date").select("ISIN", "Date", log_return.alias("log_return"))
    table = f"{work_dir(spark, 'market_beta')}/market_returns"
    market_returns(returns).write.parquet(table)
    return betas(returns, spark.read.parquet(table))


def momentum(closes: DataFrame, back: int = BACK, one_in: int = ONE_IN) -> DataFrame:
    """Value of a portfolio that is chosen anew on every trading day, beside that of holding all instruments.

    On each day it holds one in ``one_in`` of the instruments with a close now and ``back`` days ago, those that rose most. A row
    has the gains until the next trading day, under that day's ``Date``. An instrument without a close then gains nothing.
    Instruments are ranked by their place in one global order, so a day's instruments need not meet in one task.
    """
    days = trading_days(closes)
    rise, gain = F.col("close") / close_after(-back), F.coalesce(close_after(1) / F.col("close") - 1, F.lit(0.0))
    eligible = closes.join(F.broadcast(days), "Date").select("ISIN", "day", (-rise).alias("fall"), gain.alias("gain"))
    ranked = numbered(eligible.where("fall IS NOT NULL").checkpoint(), ["day", "fall", "ISIN"], "place")
    held = ranked.groupBy("day").agg(F.min("place").alias("first"), F.ceil(F.count("*") / one_in).alias("n_held"))
    chosen = F.col("place") < F.col("first") + F.col("n_held")
    gains = ranked.join(F.broadcast(held), "day").groupBy("day", "n_held").agg(
        F.avg(F.when(chosen, F.col("gain"))).alias("day_return"), F.avg("gain").alias("all_return"))
    until_now = Window.orderBy("Date")  # one row per trading day
    return gains.join(days.select("Date", (F.col("day") - 1).alias("day")), "day").select(
        "Date", "n_held", "day_return", "all_return", F.product(1 + F.col("day_return")).over(until_now).alias("value"),
        F.product(1 + F.col("all_return")).over(until_now).alias("all_value"),
    )


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of holding the fifth of instruments that rose most over five trading days."""
    return momentum(daily_closes(trade_bars(spark, root)).checkpoint())


_NUMBERED_CLOSES_SQL = """
v AS (SELECT ISIN, CAST(Date AS DATE) AS Date, Time, EndPrice FROM trade_bars
  WHERE ISIN IS NOT NULL AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND EndPrice > 0),
l AS (SELECT *, rank() OVER (PARTITION BY ISIN, Date ORDER BY Time DESC) AS k, dense_rank() OVER (ORDER BY Date) AS day FROM v),
c AS (SELECT ISIN, Date, day, min(EndPrice) AS close FROM l WHERE k = 1 GROUP BY ISIN, Date, day)"""

MARKET_BETA_SQL = f"""
WITH {_NUMBERED_CLOSES_SQL},
r AS (SELECT c.ISIN, c.day, ln(c.close / b.close) AS r FROM c LEFT JOIN c AS b ON b.ISIN = c.ISIN AND b.day = c.day - 1),
m AS (SELECT *, CASE WHEN r IS NOT NULL THEN avg(r) OVER (PARTITION BY day) END AS m FROM r)
SELECT ISIN, count(r) AS n_returns, CASE WHEN min(m) < max(m) THEN regr_slope(r, m) END AS beta,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM m GROUP BY ISIN
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH {_NUMBERED_CLOSES_SQL},
e AS (SELECT c.day, c.ISIN, c.close / b.close AS rise, coalesce(a.close / c.close - 1, 0) AS gain FROM c
      JOIN c AS b ON b.ISIN = c.ISIN AND b.day = c.day - 5 LEFT JOIN c AS a ON a.ISIN = c.ISIN AND a.day = c.day + 1),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, ISIN) AS place, ceil(count(*) OVER (PARTITION BY day) / 5) AS held FROM e),
g AS (SELECT day, CAST(held AS BIGINT) AS n_held, avg(gain) FILTER (WHERE place <= held) AS day_return, avg(gain) AS all_return FROM k GROUP BY day, held)
SELECT Date, n_held, day_return, all_return, product(1 + day_return) OVER (ORDER BY Date) AS value, product(1 + all_return) OVER (ORDER BY Date) AS all_value
FROM g JOIN (SELECT DISTINCT Date, day - 1 AS day FROM c) USING (day)
"""
