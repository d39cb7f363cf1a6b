"""The price network job: predict a bar's closing price from the date seven report rows later.

Rows: morning report rows with a valid date, ordered by (Date, Time, ISIN, StartPrice,
EndPrice); the feature is the Date of the row seven positions later (``Objetive``), as days
since 1970-01-01, standardized with the training mean and population deviation. The split
is seeded by (ISIN, Date, Time) with exactly ``ceil(0.2 n)`` test rows. The prepared rows
are written once to the shared work folder, so the ten training epochs, the held-out losses
and the scoring all read a fixed table instead of recomputing the positional lead.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.bars import in_morning, key_folder_date, parse_iso_date, report_columns, seeded_hash32
from tidepool.models import network as NN
from tidepool.models.metrics import regression_metrics
from tidepool.operators.ordering import lead_by_position
from tidepool.operators.splits import exact_split
from tidepool.session import work_dir
from tidepool.sources.tables import trade_bars

SEED = 42
TEST_SHARE = 0.2
OFFSET = 7
FIRST_FOLDER = dt.date(2022, 12, 24)
ORDER = ["Date", "Time", "ISIN", "StartPrice", "EndPrice"]
TIES = ["ISIN", "Date", "Time", "Objetive", "StartPrice", "EndPrice"]


def network_rows(report: DataFrame, offset: int = OFFSET) -> DataFrame:
    """Report rows with a valid date, their ``Objetive`` date, and a closing price."""
    dated = (report.select("ISIN", parse_iso_date("Date").alias("Date"), "Time", "StartPrice", "EndPrice")
             .where(F.col("Date").isNotNull()))
    led = lead_by_position(dated, ORDER, "Date", offset, "Objetive")
    return led.where(F.col("Objetive").isNotNull() & F.col("EndPrice").isNotNull())


@dataclass
class NetworkRun:
    n_train: int
    n_test: int
    predictions: DataFrame
    history: list[tuple[int, float, float]]

    def metrics(self) -> DataFrame:
        m = regression_metrics(self.predictions, "prediction", "EndPrice")
        return m.select(F.lit(self.n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mse", "r2")

    def epoch_losses(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()),
                               T.StructField("val_loss", T.DoubleType())])
        return spark.createDataFrame([(int(e), float(a), float(b)) for e, a, b in self.history], schema)


def _standardizer(train: DataFrame) -> tuple[float, float]:
    """Train mean and population deviation of the day numbers, from exact integer sums."""
    s = train.agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("sx"),
                  F.sum((F.col("days") * F.col("days")).cast("decimal(20,0)")).alias("sxx")).collect()[0]
    n = s.n or 0
    if n == 0:
        return 0.0, 1.0
    mean = Fraction(s.sx, n)
    var = Fraction(int(s.sxx), n) - mean * mean
    sd = math.sqrt(var) if var > 0 else 1.0
    return float(mean), sd


def run_price_network(spark: SparkSession, report: DataFrame, cfg: NN.NetworkConfig = NN.NetworkConfig(),
                      seed: int = SEED, test_share: float = TEST_SHARE) -> NetworkRun:
    """Prepare, split, scale, train and score; ``report`` holds the morning report rows."""
    base = work_dir(spark, "price-network")
    network_rows(report).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    split = exact_split(rows, seed, ["ISIN", "Date", "Time"], TIES, test_share)
    order_key = F.concat_ws("|", F.lpad(seeded_hash32(seed, "ISIN", "Date", "Time").cast("string"), 10, "0"),
                            *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TIES])
    split = split.withColumn("days", F.unix_date("Objetive").cast("long")).withColumn("order_key", order_key)
    split.write.parquet(f"{base}/prepared")
    prepared = spark.read.parquet(f"{base}/prepared")
    train_part = prepared.where(F.col("split") == "train")
    mean, sd = _standardizer(train_part)
    scaled = prepared.withColumn("x", (F.col("days") - F.lit(mean)) / F.lit(sd)).withColumn("y", F.col("EndPrice"))
    counts = {r.split: r["count"] for r in prepared.groupBy("split").count().collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    train_rows = NN.with_shards(scaled.where(F.col("split") == "train"), F.col("order_key"), cfg)
    test_rows = scaled.where(F.col("split") == "test")
    trained = NN.train(train_rows, test_rows, cfg) if n_train else NN.TrainedNetwork(NN.init_params(cfg), cfg)
    predictions = test_rows.select("ISIN", "Date", "Time", "EndPrice", "Objetive",
                                   NN.predict_column(trained.theta, "x", cfg.hidden).alias("prediction"))
    return NetworkRun(n_train, n_test, predictions, trained.history)


def morning_rows_from(bars: DataFrame, first_folder: dt.date = FIRST_FOLDER) -> DataFrame:
    """The report rows a daily run from ``first_folder`` on would build, taken from the lines table."""
    chosen = bars.where((key_folder_date("object_key") >= F.lit(first_folder)) & in_morning())
    return chosen.select(*report_columns())


def price_network(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the network."""
    return run_price_network(spark, morning_rows_from(trade_bars(spark, root))).predictions


def price_network_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Split sizes, test MSE and R squared of the network."""
    return run_price_network(spark, morning_rows_from(trade_bars(spark, root))).metrics()


def price_network_epoch_losses(spark: SparkSession, root: str) -> DataFrame:
    """Training and held-out loss after each epoch."""
    return run_price_network(spark, morning_rows_from(trade_bars(spark, root))).epoch_losses(spark)
