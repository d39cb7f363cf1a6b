"""Parts of files: tasks open files themselves and read only the bytes that they need.

Spark lists the files, without reading them, and deals the parts out to its tasks. So a file of any
size is read by many tasks, and looking at the first line of many large files costs a few
kilobytes for each. Executors open local and mounted paths, HDFS and the stores that Arrow supports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that one task reads at least, where ranges are smaller.
TASK_BYTES = 64 << 20
#: Bytes that are read first when looking for the end of a line.
FIRST_BYTES = 1 << 14
#: Hadoop's names of stores that Arrow knows by another name.
STORES = {"s3a": "s3", "s3n": "s3"}


@lru_cache
def _store(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), ""
    store, base = fs.FileSystem.from_uri(f"{STORES.get(scheme, scheme)}://{host}/")
    return store, base.rstrip("/")


def open_file(url: str) -> pa.NativeFile:
    """Open a file for reading at any position; ``url`` is a path as Spark's ``binaryFile`` source names it."""
    scheme, colon, rest = url.partition(":")
    if not colon or "/" in scheme:
        scheme, rest = "", url
    host = ""
    if rest.startswith("//"):
        host, _, rest = rest[2:].partition("/")
        rest = f"/{rest}"
    store, base = _store(scheme, host)
    return store.open_input_file(f"{base}{rest}")


def file_list(spark: SparkSession, paths: str | Sequence[str], pattern: str = "*", recursive: bool = False) -> DataFrame:
    """``path, length`` of the files in these folders whose names match; their content is not read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", str(recursive).lower())
    return reader.load(paths if isinstance(paths, str) else list(paths)).select("path", "length")


def file_ranges(files: DataFrame, size: int) -> DataFrame:
    """Cut each file of ``path, length`` into ranges of ``size`` bytes: ``path, length, start``, dealt out evenly.

    The last range of a file may be shorter, and an empty file has none.
    """
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, total // max(size, TASK_BYTES) + 1)
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long")))
    return files.where("length > 0").select("path", "length", start.alias("start")).repartition(tasks)


def read_range(path: str, start: int, size: int) -> bytes:
    """At most ``size`` bytes of a file; fewer at its end."""
    with open_file(path) as file:
        file.seek(start)
        return file.read(size)


def _first_line(path: str) -> str:
    size = FIRST_BYTES
    with open_file(path) as file:
        found = file.read(size)
        while b"\n" not in found and (more := file.read(size)):
            found += more
            size *= 2
    return found.partition(b"\n")[0].decode("utf-8-sig", "replace").rstrip("\r")


def first_line(path: Column) -> Column:
    """The first line of a file, without its line end or a byte order mark."""

    @F.arrow_udf("string")
    def read(paths: pa.Array) -> pa.Array:
        return pa.array([_first_line(p) for p in paths.to_pylist()], pa.string())

    return read(path)
