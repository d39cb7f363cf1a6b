"""Files read by byte ranges and first lines, and CSV cells with quotes, on small files made here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.sources import files as FS
from tidepool.sources import ranges
from tidepool.sources.csv import read_csv, write_csv


def test_ranges_cover_each_file_once(spark, tmp_path):
    content = {"a b%20c.bin": bytes(range(256)) * 5, "one.bin": b"x", "empty.bin": b"", "even.bin": b"0123456789" * 4}
    for name, data in content.items():
        (tmp_path / name).write_bytes(data)
    parts = ranges.file_ranges(ranges.file_list(spark, str(tmp_path), "*.bin"), 10).collect()
    found = {}
    for r in sorted(parts, key=lambda r: r["start"]):
        found.setdefault(r["path"].rsplit("/", 1)[1], []).append(ranges.read_range(r["path"], r["start"], 10))
    assert {name: b"".join(p) for name, p in found.items()} == {n: d for n, d in content.items() if d}
    assert [len(p) for p in found["even.bin"]] == [10] * 4


def test_first_line_is_found_beyond_the_first_bytes(spark, tmp_path):
    lines = {"a": "x" * (3 * ranges.FIRST_BYTES), "b": "", "c": "é,b"}
    (tmp_path / "a").write_text(lines["a"])
    (tmp_path / "b").write_text("\nsecond")
    (tmp_path / "c").write_bytes(b"\xef\xbb\xbf" + "é,b\r\n1,2".encode())
    found = ranges.file_list(spark, str(tmp_path)).select("path", ranges.first_line(F.col("path")).alias("line"))
    assert {r["path"][-1]: r["line"] for r in found.collect()} == lines


def test_quoted_cells_and_headers(spark, tmp_path):
    rows = [('Congo "DR", the', 1.5), ('"', None), ("a\\", 2.0)]
    df = spark.createDataFrame(rows, "Entity string, Deaths double")
    write_csv(df, f"{tmp_path}/panel")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/panel", df.schema).collect()), key=str) == sorted(rows, key=str)
    (tmp_path / "2022-12-25").mkdir()
    (tmp_path / "2022-12-25" / "a.csv").write_text('"Security ""A"", short","ISIN"\n"x, ""y""",I1\n')
    (tmp_path / "2022-12-25" / "b.csv").write_text("ISIN\nI2\n")
    found = FS.read_dated_csv(spark, str(tmp_path), "2022-12-25", ["ISIN", 'Security "A", short'])
    assert sorted(map(tuple, found.collect())) == [("I1", 'x, "y"'), ("I2", None)]
