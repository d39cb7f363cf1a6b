"""Near-duplicate documents by 64-bit SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint sums up a document's word shingles, so texts that differ in a few words get
fingerprints that differ in a few bits. To find every pair within ``radius`` bits without
comparing all pairs, each fingerprint is cut down by a family of bit masks built so that any
``radius`` positions are all left out by at least one mask. Two fingerprints that differ only
there agree under that mask, so no pair within the radius can be missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
#: Distinct fingerprints that are compared with each other in one bucket; a larger bucket is cut up by further masks.
BUCKET = 512

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions`` of which one at least leaves out any ``radius`` given positions.

    Position i gets a non-zero vector of radius + 1 bits. The mask of a non-zero vector v keeps
    the positions whose vector has an odd number of bits in common with v. For ``radius``
    positions there is always a v that has an even number in common with each of theirs.
    """
    vectors = 1 << (radius + 1)
    return [
        sum(1 << p for i, p in enumerate(positions) if ((i % (vectors - 1) + 1) & v).bit_count() % 2)
        for v in range(1, vectors)
    ]


def _shingle_hashes(text: bytes, words: int, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """XXH64 values of a text's shingles, in blocks, so that a huge text needs little memory."""
    carried: list[bytes] = []
    start, whole = 0, True
    while start < len(text):
        cut = _SPACE.search(text, start + block)
        end = cut.start() if cut else len(text)
        tokens = carried + text[start:end].split()
        if len(tokens) >= words:
            whole = False
            shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words))))
            yield np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
            carried = tokens[len(tokens) - words + 1:]
        else:
            carried = tokens
        start = end
    if whole and carried:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), 42)], np.uint64)


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words, null included.

    Only A-Z are lower-cased, and words are what stands between ASCII white space. A text of
    fewer than ``words`` words is a single shingle.
    """
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode("utf-8", "replace").lower(), words):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`simhash`."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())

    return of_batch(text)


def _bucket_links(found: pa.Array, radius: int) -> pa.Array:
    """For each bucket of distinct fingerprints, a smallest set of links that connects what is within the radius."""
    out = []
    for bucket in found:
        values = np.array(bucket.as_py(), np.int64)
        near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= radius
        left, links = np.ones(len(values), bool), []
        for seed in range(len(values)):
            queue = [seed] if left[seed] else []
            left[seed] = False
            while queue:
                at = queue.pop()
                new = np.flatnonzero(near[at] & left)
                left[new] = False
                queue.extend(new.tolist())
                links.extend({"a": int(values[at]), "b": int(values[k])} for k in new)
        out.append(links)
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all pairs within ``radius`` bits.

    ``fingerprints`` has a column ``fingerprint`` without repeats. A pair within the radius is
    linked directly or through others that are. Buckets of up to ``bucket`` fingerprints are
    compared in place. Larger ones go on to masks over the bits that their members may still
    differ in, which halves those bits each time, until a bucket cannot hold more.
    """

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links_of(found: pa.Array) -> pa.Array:
        return _bucket_links(found, radius)

    everywhere = covering_masks(list(range(BITS)), radius)
    rows = fingerprints.select("fingerprint", F.explode(_literals(everywhere)).alias("mask"))
    masks, links = everywhere, None
    while masks:
        finer = {m: covering_masks(free, radius) for m in set(masks) if 1 << len(free := _free(m)) > bucket}
        key = F.col("fingerprint").bitwiseAND(F.col("mask"))
        count = F.expr("count(*) OVER (PARTITION BY mask, key)")
        shared = rows.withColumn("key", key).withColumn("n", count).where("n > 1").checkpoint()
        whole = F.col("n") <= bucket
        if finer:
            whole |= ~F.col("mask").isin([_signed(m) for m in finer])
        found = (
            shared.where(whole)
            .groupBy("mask", "key")
            .agg(F.collect_list("fingerprint").alias("members"))
            .select(F.explode(links_of("members")).alias("link"))
            .select("link.*")
        )
        links = found if links is None else links.unionByName(found)
        large = shared.where(~whole)
        present = [r["mask"] % (1 << BITS) for r in large.select("mask").distinct().collect()]
        masks = sorted({m | f for m in present for f in finer[m]})
        if masks:
            table = F.create_map(*(c for m in present for c in (F.lit(_signed(m)), _literals([m | f for f in finer[m]]))))
            rows = large.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).distinct()
    return links.distinct()


def _free(mask: int) -> list[int]:
    return [p for p in range(BITS) if not mask >> p & 1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _literals(masks: list[int]) -> Column:
    return F.array(*(F.lit(_signed(m)).cast("long") for m in masks))


def near_duplicates(
    docs: DataFrame, radius: int = RADIUS, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: ``id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and a group is
    what can be reached over links. ``component_id`` is the group's smallest id. Texts that are
    null or have no words all have fingerprint zero, so they form a group. A repeated row is
    returned as often as it occurs; a null id stays null and names no group that has other ids.
    """
    marked = docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(named, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One document of each group in ``groups``, the one with the smallest id; a repeated row stays once.

    Rows with a null id cannot be told apart, so they all stay. ``docs`` must have no column ``_row``.
    """
    others = groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    row = F.expr(f"row_number() OVER (PARTITION BY `{id_col}` ORDER BY `{id_col}`)")
    left = docs.join(others, id_col, "left_anti").withColumn("_row", row)
    return left.where((F.col("_row") == 1) | F.col(id_col).isNull()).select(*(f"`{c}`" for c in docs.columns))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every row of ``documents``."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
