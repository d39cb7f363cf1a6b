"""Count the tokens of each document in flat token files that have no index.

Such a file is a plain run of token ids in which a separator ends each document. Files are cut into
blocks, each block is searched for separators as one array, and a running maximum over a file's
blocks tells each where the document that it begins in has started.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.ranges import file_list, file_ranges, read_range

BLOCK_TOKENS = 1 << 20


def token_counts(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``path, document, first_token, n_tokens`` for every document in the files below ``path``.

    Documents are numbered from 0 within a file, and separators are not counted. Two separators in
    a row enclose a document of no tokens. Tokens after the last separator are a document too. Bytes at the
    end of a file that are less than a token are left out; a file without a whole token has no documents.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width

    @F.arrow_udf("array<int>")
    def separators(paths: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for path, start, length in zip(paths.to_pylist(), starts.to_pylist(), lengths.to_pylist()):
            block = np.frombuffer(read_range(path, start, min(size, length - start)), dtype)
            out.append(np.flatnonzero(block == separator).astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    files = file_list(spark, path).select("path", (F.col("length") - F.col("length") % width).alias("length"))
    blocks = file_ranges(files, size).withColumn("at", separators("path", "start", "length"))
    scanned = blocks.select("path", (F.col("length") / width).cast("long").alias("tokens"), (F.col("start") / width).cast("long").alias("begin"), "at")
    scanned = scanned.checkpoint()
    # Only a block's last separator and their number are put in order, so a long file does not meet in one task.
    last = F.when(F.size("at") > 0, F.col("begin") + F.element_at("at", -1))
    sums = scanned.select("path", "begin", last.alias("last"), F.size("at").alias("n"))
    order = Window.partitionBy("path").orderBy("begin")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "path", "begin", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("passed"), F.lead("begin").over(order).isNull().alias("closes"),
    )
    stitched = scanned.join(sums, ["path", "begin"])
    ends = F.when(
        F.col("closes") & (F.coalesce(last, F.col("carried")) < F.col("tokens") - 1),
        F.concat("at", F.array((F.col("tokens") - F.col("begin")).cast("int"))),
    ).otherwise(F.col("at"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(None).cast("int")), "ends").alias("a"), F.col("ends").alias("b"))
    spans = stitched.withColumn("ends", ends).select("path", "begin", "carried", "passed", F.posexplode(pairs).alias("k", "s"))
    first = F.coalesce(F.col("begin") + F.col("s.a"), F.col("carried")) + 1
    return spans.where("s.b IS NOT NULL").select(
        "path", (F.col("passed") + F.col("k")).alias("document"), first.alias("first_token"),
        (F.col("begin") + F.col("s.b") - first).alias("n_tokens"),
    )
