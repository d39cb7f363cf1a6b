"""Leads and exact splits where rows repeat and columns outside the sort key are kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.operators import relational
from tidepool.operators.ordering import lead_by_position
from tidepool.operators.splits import exact_split
from tidepool.plans import bars, panel_models
from tidepool.sources.tables import trade_bars


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_lead_keeps_other_columns(spark, sf001, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = trade_bars(spark, sf001).select("object_key", "line_no", "ISIN", "Time")
        led = lead_by_position(rows, ["Time", "ISIN", "object_key", "line_no"], "line_no", 7, "later", ranges=13)
        assert led.where("later IS NULL").count() == 7
        assert led.count() == rows.count()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


@pytest.mark.parametrize("ranges", [1, 2, 8, 1000])
def test_lead_is_the_same_for_any_number_of_ranges(spark, ranges):
    values = [(None if k % 50 == 0 else f"é {k * 37 % 400:03d}", None if k % 9 == 0 else k / 7, k) for k in range(900)]
    rows = spark.createDataFrame(values, "a string, b double, id long").repartition(5)
    led = lead_by_position(rows, ["a", "b", "id"], "id", 7, "later", ranges=ranges).collect()
    ordered = [k for a, b, k in sorted(values, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0.0, r[2]))]
    assert {r["id"]: r["later"] for r in led} == dict(zip(ordered, ordered[7:] + [None] * 7))


@pytest.mark.parametrize(("rows", "test"), [(10, 2), (11, 3), (1, 1)])
def test_exact_split_of_equal_rows(spark, rows, test):
    same = spark.range(rows).select(F.lit("a").alias("k"), F.col("id"))
    split = exact_split(same, 42, ["k"], ["k"])
    assert split.where("split = 'test'").count() == test and split.count() == rows


def test_patterns_reject_a_final_newline(spark):
    from tidepool.functions.bars import HHMM_PATTERN, ISIN_PATTERN

    row = spark.createDataFrame([("08:00\n", "DE000A1EWWW0\n")], "t string, i string")
    assert row.select(F.col("t").rlike(HHMM_PATTERN), F.col("i").rlike(ISIN_PATTERN)).first()[:] == (False, False)


def test_select_except_names_what_is_missing(spark):
    with pytest.raises(ValueError, match="Cod"):
        relational.select_except(spark.range(1), "Cod")


def test_csv_keeps_outer_spaces(spark, tmp_path):
    from tidepool.sources.csv import read_csv, write_csv

    rows = spark.createDataFrame([(" Peru ", 1)], "a string, b int")
    write_csv(rows, f"{tmp_path}/x")
    assert read_csv(spark, f"{tmp_path}/x", rows.schema).first()["a"] == " Peru "


def test_train_scores_sum_to_their_labels(spark, sf001):
    scored = panel_models.panel_regression_train_scores(spark, sf001)
    sums = scored.groupBy("Entity").agg(F.sum("Deaths_medium").alias("y"), F.sum("predicted_value").alias("p")).collect()
    assert sums and all(abs(r["y"] - r["p"]) <= 1e-6 * max(1.0, abs(r["y"])) for r in sums)


def test_split_of_bars_is_exact(spark, sf001):
    n = {r["split"]: r["count"] for r in bars.split_exact(spark, sf001).groupBy("split").count().collect()}
    assert n["test"] == -(-sum(n.values()) // 5)


def test_shared_folder_must_be_set():
    from types import SimpleNamespace

    from tidepool.session import shared_root

    unset = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(unset)


def test_long_header_is_read_whole(spark, tmp_path):
    from tidepool.sources.files import header_census

    header = ",".join(f"column{k}" for k in range(20_000))
    (tmp_path / "a+b (1).CSV").write_text(f"{header}\r\n1,2\r\n")
    (tmp_path / "b.csv").write_text("")
    found = header_census(spark, [str(tmp_path)]).collect()
    assert [(r["path"].rsplit("/", 1)[1], r["header"]) for r in found] == [("a+b (1).CSV", header)]
