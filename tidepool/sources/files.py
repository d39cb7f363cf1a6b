"""Dated CSV deliveries: choose folders, take a census of headers, read files by column name.

A delivery bucket holds objects ``<yyyy-MM-dd>/<name>.csv``. A run reads the folders dated
on or after its cutoff. Only the top-level folder names are listed on the driver (one
entry per day); the files inside the chosen folders are listed by Spark's file index.

Spark's CSV reader matches columns by position, so files whose headers differ would be
silently misaligned in one scan. The census reads only the first line of every selected
file, then every distinct header is read as one scan with
a schema built from its own names, and the scans are unioned by name. There is one
branch per header form, not per file.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.lines import decoded
from tidepool.sources.ranges import file_list, first_line
from tidepool.sources.tables import BAR_TYPES

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_GLOB_SPECIALS = re.compile(r"([\\*?\[\]{}])")


class NoObjectsSelected(ValueError):
    """No dated folder on or after the cutoff."""


def parse_day(text: str) -> dt.date | None:
    """``yyyy-MM-dd`` to a date, or None for anything else."""
    if not _ISO_DAY.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def cutoff_for(run_date: dt.date | str, days_back: int = 1) -> dt.date:
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    return day - dt.timedelta(days=days_back)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def root_path(spark: SparkSession, path: str) -> str:
    """The path part of the qualified folder, without scheme or host.

    The file source reports ``file:///x`` where Hadoop qualifies ``file:/x``; comparing the
    path parts only keeps object keys right on every file system.
    """
    fs, hpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(hpath).toUri().getPath()).rstrip("/")


def object_key(path: Column, root: str) -> Column:
    """The part of a file's URL below the folder that :func:`root_path` gave."""
    return F.substr(decoded(F.parse_url(path, F.lit("PATH"))), F.lit(len(root) + 2))


def listed_key(path: Column, root: str) -> Column:
    """As :func:`object_key`, for a path as :func:`header_census` gives it, which is not written as a URL."""
    return F.substr(F.regexp_replace(path, "^[^/:]+:(//[^/]*)?", ""), F.lit(len(root) + 2))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, hpath = hadoop_fs(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def dated_folders(spark: SparkSession, root: str, cutoff: dt.date) -> list[tuple[str, dt.date]]:
    """Top-level folders of ``root`` named as a date on or after ``cutoff``, oldest first.

    Folders whose names are not valid dates (``2022-13-01``, ``manifests``) are skipped.
    """
    out = []
    for name, is_dir in list_children(spark, root):
        day = parse_day(name)
        if is_dir and day is not None and day >= cutoff:
            out.append((name, day))
    return sorted(out, key=lambda x: x[1])


def select_folders(spark: SparkSession, root: str, run_date, days_back: int = 1) -> list[tuple[str, dt.date]]:
    """Dated folders for a run; fails naming the cutoff when none is on or after it."""
    cutoff = cutoff_for(run_date, days_back)
    folders = dated_folders(spark, root, cutoff)
    if not folders:
        raise NoObjectsSelected(f"no dated folder on or after the cutoff {cutoff.isoformat()} under {root}")
    return folders


def _escape_glob(path: str) -> str:
    return _GLOB_SPECIALS.sub(r"\\\1", path)


def header_census(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """``path`` and ``header`` (first line) of every CSV file below ``folders`` that is not empty.

    Only the first few kilobytes of a file are read.
    """
    files = file_list(spark, [_escape_glob(f) for f in folders], "*.[cC][sS][vV]", recursive=True)
    return files.where("length > 0").select("path", first_line(F.col("path")).alias("header"))


def header_names(header: str) -> list[str]:
    """The column names in a header line; names may be quoted and then hold commas or doubled quotes."""
    return next(csv.reader([header]), [])


def schema_for_header(header: str, types: dict[str, T.DataType] = BAR_TYPES) -> T.StructType:
    """A schema in the header's own column order; unknown columns are read as text."""
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in header_names(header)])


def read_csv_by_header(spark: SparkSession, groups: dict[str, list[str]], keep: Sequence[str],
                       types: dict[str, T.DataType] = BAR_TYPES, with_path: bool = False,
                       line_breaks: bool = False) -> DataFrame:
    """Read each header's files as one scan by name and union them, keeping ``keep`` in order.

    A kept column missing from a header is null for that header's rows. A kept column that
    no header has is an error, since it would be null everywhere. With ``line_breaks``, quoted cells may
    hold them; each file is then read by one task.
    """
    present = {c for h in groups for c in header_names(h)}
    missing = [c for c in keep if c not in present]
    if missing:
        raise ValueError(f"no selected file has the column(s) {', '.join(missing)}")
    parts = []
    for header, paths in sorted(groups.items()):
        schema = schema_for_header(header, types)
        scan = (spark.read.schema(schema).option("header", "true").option("escape", '"')
                .option("mode", "PERMISSIVE").option("multiLine", str(line_breaks).lower()).csv([_escape_glob(p) for p in paths]))
        names = set(schema.fieldNames())
        cols = [F.col(c) if c in names else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
                for c in keep]
        if with_path:
            cols.append(F.col("_metadata.file_path").alias("file_path"))
        parts.append(scan.select(*cols))
    if not parts:
        schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in keep])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_paths_by_header(census: DataFrame) -> dict[str, list[str]]:
    """Header text to file paths, files without a header left out.

    This brings one path per selected file to the driver, like Spark's own file index.
    """
    groups: dict[str, list[str]] = {}
    for row in census.where(F.col("header") != "").collect():
        groups.setdefault(row.header, []).append(row.path)
    return groups


def read_dated_csv(spark: SparkSession, root: str, run_date, keep: Sequence[str], days_back: int = 1) -> DataFrame:
    """Every data line of the CSV files in folders dated from the run's cutoff on, by name."""
    folders = select_folders(spark, root, run_date, days_back)
    return read_folders(spark, root, [name for name, _ in folders], keep)


def read_folders(spark: SparkSession, root: str, names: Sequence[str], keep: Sequence[str],
                 with_path: bool = False) -> DataFrame:
    """Every data line of the CSV files in these folders of ``root``, by name."""
    census = header_census(spark, [f"{root.rstrip('/')}/{name}" for name in names])
    return read_csv_by_header(spark, group_paths_by_header(census), keep, with_path=with_path)
