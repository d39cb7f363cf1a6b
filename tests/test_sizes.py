"""What keeps jobs over many bar lines within memory and disk: few shuffles, and tasks of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.plans import bars as J
from tidepool.plans import history as H
from tidepool.sources.tables import trade_bars


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("tidepool.session.TASK_ROWS", 2_000)


def test_returns_are_dealt_out_by_rows(spark, sf001, small_tasks):
    wanted = trade_bars(spark, sf001).count() // 2_000 + 1
    assert J.morning_returns(spark, sf001).rdd.getNumPartitions() == wanted > 20


def test_published_bars_are_dealt_out_by_rows(spark, sf001, small_tasks):
    bars = trade_bars(spark, sf001)
    assert H.compare_bars(bars.withColumn("snapshot", F.lit("s")), bars).rdd.getNumPartitions() == 2 * bars.count() // 2_000 + 1


def test_validated_lines_are_not_sorted(spark, sf001, tmp_path):
    bars = trade_bars(spark, sf001)
    failing = J.validate_bars(bars, str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/outcome=clean")
    assert clean.count() + failing.count() == bars.count() and clean.where("reason IS NOT NULL").count() == 0
    assert (tmp_path / "outcome=clean" / "_SUCCESS").exists()  # a write of its own, which needs no order
