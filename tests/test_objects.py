"""Listing jobs against SQL, and the file sources on small hand-made buckets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.plans import objects as O
from tidepool.sources import files as FS
from tidepool.sources.tables import EXTRACT_COLUMNS
from oracle import check_against_sql

CASES = [
    (O.dated_prefix_scan, O.DATED_PREFIX_SCAN_SQL),
    (O.csv_schema_probe, O.CSV_SCHEMA_PROBE_SQL),
    (O.snapshot_read_latest, O.SNAPSHOT_READ_LATEST_SQL),
    (O.object_reconciliation, O.OBJECT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_sql(spark, request, table_set, job, sql):
    root = request.getfixturevalue(table_set)
    check_against_sql(job(spark, root), root, sql)


def test_nothing_selected_names_cutoff(spark):
    listing = spark.createDataFrame([("2022-12-01/a.csv",), ("manifests/x.json",)], "object_key string")
    with pytest.raises(FS.NoObjectsSelected, match="2022-12-24"):
        O.select_dated_objects(listing, dt.date(2022, 12, 25))


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


STD = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"
SWAPPED = "ISIN,Mnemonic,Date,Time,EndPrice,StartPrice,MinPrice,MaxPrice,TradedVolume"
NO_MIN = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MaxPrice,TradedVolume"


@pytest.fixture()
def bucket():
    root = tempfile.mkdtemp(prefix="bucket-", dir="/tmp")
    _write(f"{root}/2022-12-23/old.csv", f"{STD}\nOLD,M,2022-12-23,08:00,1,2,1,2,10\n")
    _write(f"{root}/2022-12-24/a.csv", f"{STD}\nAAA,M,2022-12-24,08:00,1.5,2.5,1.5,2.5,10\n")
    _write(f"{root}/2022-12-24/b (1).csv", f"{SWAPPED}\nBBB,M,2022-12-24,09:00,7.0,3.0,3,7,20\n")
    _write(f"{root}/2022-12-25/c.csv", f"{NO_MIN}\nCCC,,2022-12-25,10:00,4,5,5,30\n")
    _write(f"{root}/2022-12-25/header_only.csv", f"{STD}\n")
    _write(f"{root}/2022-12-25/empty.csv", "")
    _write(f"{root}/2023-01-05/d.csv", f"{STD}\nDDD,M,2023-01-05,12:00,1,1,1,1,1\n")
    _write(f"{root}/2022-13-01/bad.csv", f"{STD}\nBAD,M,2022-13-01,08:00,1,1,1,1,1\n")
    _write(f"{root}/manifests/x.json", "{}")
    return root


def test_read_by_header_names(spark, bucket):
    df = FS.read_dated_csv(spark, bucket, "2022-12-25", EXTRACT_COLUMNS)
    assert df.columns == EXTRACT_COLUMNS
    rows = {r.ISIN: r for r in df.collect()}
    assert set(rows) == {"AAA", "BBB", "CCC", "DDD"}
    assert (rows["BBB"].StartPrice, rows["BBB"].EndPrice) == (3.0, 7.0)
    assert rows["CCC"].MinPrice is None and rows["CCC"].Mnemonic is None
    assert rows["AAA"].TradedVolume == 10


def test_missing_kept_column_is_named(spark, bucket):
    with pytest.raises(ValueError, match="MinPrice"):
        FS.read_csv_by_header(spark, {NO_MIN: [f"{bucket}/2022-12-25/c.csv"]}, EXTRACT_COLUMNS)


def test_no_folder_after_cutoff(spark, bucket):
    with pytest.raises(FS.NoObjectsSelected, match="2023-02-01"):
        FS.select_folders(spark, bucket, "2023-02-02")
