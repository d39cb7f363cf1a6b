"""Write web pages to WARC archives and keep each payload once.

A page whose payload an earlier page already has becomes a ``revisit`` record, which names the
original response and has no payload of its own. To find the originals only the headers are
shuffled, by payload digest. The archives are plain files of WARC/1.1 records, written by Spark's
text writer, whose line end is the two empty lines that close a record.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir
from tidepool.sources.ranges import file_list, open_file

#: A shorter payload is written again, as a revisit record would not be smaller.
SMALLEST_SHARED = 100
RECORDS_PER_FILE = 5_000
#: Pairs of ids with a hash, at 24 bytes each, that are sent to every task.
BROADCAST_REVISITS = 1_000_000
#: Bytes that a task reads from an archive at a time, and the most payload bytes and records it collects before it hands them on.
READ_BYTES, BATCH_BYTES, BATCH_RECORDS = 1 << 20, 8 << 20, 1_000
EPOCH = "1970-01-01T00:00:00Z"

_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    """A record's URN, made from the page id and payload so that a repeated run writes the same archive."""
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string"), F.lit(":"), F.col("payload_digest")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def resolve_revisits(headers: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """Find the originals of revisits: ``page_id, payload_digest, refers_to``. All other records are responses.

    ``headers`` has ``page_id, payload_digest, payload_bytes``. Of the records with one digest the
    one with the smallest id is the response. Digests that occur once drop out before the join.
    """
    shared = headers.where((F.col("payload_bytes") >= smallest) & F.col("page_id").isNotNull())
    first = shared.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.where("refers_to < last").drop("last")
    revisits = shared.join(first, "payload_digest").where("page_id > refers_to").select("page_id", "payload_digest", "refers_to")
    # Dealt out by page, so that Spark may split the join where one payload has most of the pages.
    return revisits.repartition("page_id").distinct()


def write_archive(pages: DataFrame, path: str, smallest: int = SMALLEST_SHARED) -> None:
    """Write ``pages(page_id, url, html)`` as WARC records; a null page is an empty payload, a null url an empty one."""
    payload = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    known = pages.select("page_id", url.alias("url"), payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2(F.col("payload").cast("binary"), 256), "payload_bytes": F.octet_length("payload")}
    )
    revisits = resolve_revisits(known.select("page_id", "payload_digest", "payload_bytes"), smallest)
    revisits = revisits.select("page_id", F.xxhash64("payload_digest").alias("payload_hash"), "refers_to").checkpoint()
    small = revisits.count() <= BROADCAST_REVISITS  # then no page has to be shuffled
    known = known.withColumn("payload_hash", F.xxhash64("payload_digest"))
    records = known.join(F.broadcast(revisits) if small else revisits, ["page_id", "payload_hash"], "left")
    revisit = F.col("refers_to").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(EPOCH)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        ("X-Page-ID", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    (
        records.select(F.concat(head, F.lit(_END), body).alias("value"))
        .write.option("lineSep", _END)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record, one record at a time; lengths come from the headers, so a payload may hold anything."""
    while file.readline():  # the version
        fields = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.decode().strip()
        size = int(fields["content-length"])
        payload = file.read(size)
        if len(payload) < size or len(file.read(4)) < 4:
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield fields, payload


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: ``page_id, record_type, record_id, refers_to_record, payload_digest, url, payload``.

    An archive may have any size: a task reads it from start to end and holds a few records at a time.
    """
    names = ["page_id", "record_type", "record_id", "refers_to_record", "payload_digest", "url", "payload"]
    types = [pa.int64(), *[pa.string()] * 5, pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for b in batches for a in b.column(0).to_pylist()):
            rows, held = [], 0
            with open_file(archive) as file:
                for h, payload in parse_records(io.BufferedReader(file, READ_BYTES)):
                    page_id, digest = h.get("x-page-id"), h["warc-payload-digest"].removeprefix("sha256:")
                    rows.append((int(page_id) if page_id else None, h["warc-type"], h.get("warc-record-id"), h.get("warc-refers-to"), digest, h["warc-target-uri"], payload))
                    held += len(payload)
                    if held > BATCH_BYTES or len(rows) == BATCH_RECORDS:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    schema = (
        "page_id long, record_type string, record_id string, refers_to_record string, "
        "payload_digest string, url string, payload binary"
    )
    return file_list(spark, path, "part-*").select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page with its full payload's size and digest, those of a revisit taken from its original."""
    records = read_archive(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    records = records.withColumn("digest", F.sha2("payload", 256)).drop("payload").checkpoint()  # archives are read once
    originals = records.where("refers_to_record IS NULL AND payload_bytes > 0").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"), F.col("digest").alias("original_digest"),
    ).dropDuplicates(["refers_to_record"])  # a repeated page has repeated records
    revisits = records.where("refers_to_record IS NOT NULL").join(originals, "refers_to_record").select(
        "page_id", F.col("original_bytes").alias("payload_bytes"), F.col("original_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
    responses = records.where("refers_to_record IS NULL").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    )
    return responses.unionByName(revisits)


def deduplicated_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and report each page's record."""
    path = f"{work_dir(spark, 'warc')}/archive"
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"), path)
    return archived_pages(spark, path)
