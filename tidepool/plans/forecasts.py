"""Forecasts of closing prices from their own past."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.bars import valid_bar
from tidepool.sources.tables import trade_bars

#: First day that is forecast; the model knows only what was known before it.
FORECAST_FROM = dt.date(2023, 1, 1)
AHEAD = 7


def daily_closes(bars: DataFrame) -> DataFrame:
    """``ISIN, Date, close``: the EndPrice of a day's latest minute that has a positive one, the least if it has several."""
    valid = bars.where(valid_bar() & (F.col("EndPrice") > 0) & ~F.isnan("EndPrice"))
    latest = F.struct("Time", -F.col("EndPrice"))
    return valid.groupBy("ISIN", "Date").agg(F.max_by("EndPrice", latest).alias("close")).select("ISIN", F.to_date("Date").alias("Date"), "close")


def forecast_closes(closes: DataFrame, start: dt.date = FORECAST_FROM, ahead: int = AHEAD) -> DataFrame:
    """``ISIN, Date, close, target_date, actual, predicted`` for the days from ``start`` on that have ``ahead`` closes before them.

    One least-squares model for all instruments explains the log return over the next ``ahead`` trading days by
    those over the last day and the last ``ahead`` days. It is fitted only on outcomes from before ``start``; without any,
    ``predicted`` is null.
    """
    days = Window.partitionBy("ISIN").orderBy("Date")
    price = F.col("close")
    rows = closes.select(
        "ISIN", "Date", "close", F.lead("Date", ahead).over(days).alias("target_date"), F.lead("close", ahead).over(days).alias("actual"),
        F.ln(price / F.lag("close", 1).over(days)).alias("last_day"), F.ln(price / F.lag("close", ahead).over(days)).alias("last_days"),
    ).where("last_days IS NOT NULL").checkpoint()
    known = rows.where(F.col("target_date") < F.lit(start)).withColumn("outcome", F.ln(F.col("actual") / price))
    predicted = F.lit(None).cast("double")
    if not known.isEmpty():
        features = VectorAssembler(inputCols=["last_day", "last_days"], outputCol="features").transform(known)
        model = LinearRegression(labelCol="outcome", solver="normal").fit(features)
        a, b = (float(x) for x in model.coefficients)
        predicted = price * F.exp(F.lit(float(model.intercept)) + a * F.col("last_day") + b * F.col("last_days"))
    later = rows.where(F.col("Date") >= F.lit(start))
    return later.select("ISIN", "Date", "close", "target_date", "actual", predicted.alias("predicted"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast, and of taking the price as unchanged, over the days whose outcome is known."""
    known = forecast.where("actual IS NOT NULL")
    return known.agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast"),
        F.avg(F.abs(F.col("close") - F.col("actual"))).alias("unchanged_price"),
    )


def close_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Closing prices seven trading days ahead; prints the forecast's error beside that of an unchanged price."""
    forecast = forecast_closes(daily_closes(trade_bars(spark, root)))
    print("mean absolute error:", forecast_errors(forecast).first().asDict())
    return forecast


CLOSE_FORECAST_SQL = """
WITH v AS (SELECT ISIN, CAST(Date AS DATE) AS Date, Time, EndPrice FROM trade_bars
  WHERE ISIN IS NOT NULL AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND EndPrice > 0),
l AS (SELECT *, rank() OVER (PARTITION BY ISIN, Date ORDER BY Time DESC) AS k FROM v),
c AS (SELECT ISIN, Date, min(EndPrice) AS close FROM l WHERE k = 1 GROUP BY ISIN, Date),
r AS (SELECT *, lead(Date, 7) OVER w AS target_date, lead(close, 7) OVER w AS actual,
             ln(close / lag(close, 1) OVER w) AS x, ln(close / lag(close, 7) OVER w) AS z FROM c WINDOW w AS (PARTITION BY ISIN ORDER BY Date)),
f AS (SELECT x, z, ln(actual / close) AS y FROM r WHERE target_date < DATE '2023-01-01' AND z IS NOT NULL),
s AS (SELECT avg(x) AS mx, avg(z) AS mz, avg(y) AS my, var_pop(x) AS xx, var_pop(z) AS zz, covar_pop(x, z) AS xz,
             covar_pop(x, y) AS xy, covar_pop(z, y) AS zy FROM f),
b AS (SELECT *, (zz * xy - xz * zy) / (xx * zz - xz * xz) AS b1, (xx * zy - xz * xy) / (xx * zz - xz * xz) AS b7 FROM s)
SELECT ISIN, Date, close, target_date, actual, close * exp(my - b1 * mx - b7 * mz + b1 * x + b7 * z) AS predicted
FROM r, b WHERE Date >= DATE '2023-01-01' AND z IS NOT NULL
"""
