"""Each operator on an empty table, and on one with nulls, repeated rows and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.llm import chat, decontamination, extraction, neighbours, pieces, pii, simhash, toxicity, warc

CLASHING = (
    "id row place n parts c0 text_col found hashes hash at value score spans fingerprint component_id point list block "
    "site page key template payload pieces exact item_id toxic features a b a.b"
).split()


def widened(df):
    return df.select("*", *(F.lit(k).alias(name) for k, name in enumerate(CLASHING) if name not in df.columns))


def documents(spark):
    long = "river stone " * 5_000
    rows = [(1, "seven bright songs under old water"), (1, "seven bright songs under old water"), (2, None), (3, ""), (4, long), (None, long), (None, None)]
    return widened(spark.createDataFrame(rows, "doc_id long, text string"))


def benchmark(spark):
    return widened(spark.createDataFrame([(7, "seven bright songs under old water"), (None, None)], "item_id long, text string"))


def labelled(spark, docs):
    return toxicity.fit(docs, spark.createDataFrame([(1, 1), (4, 0), (None, 1), (3, None)], "doc_id long, toxic int"))


#: What each operator keeps of the documents above, as sorted ids with nulls last; None where it keeps all.
FILTERS = {
    "near copies": (lambda spark, d: simhash.keep_first(d, simhash.near_duplicates(d)), [1, 2, 4, None, None]),
    "leaks": (lambda spark, d: decontamination.without_leaks(d, benchmark(spark)), [2, 3, 4, None, None]),
    "masking": (lambda spark, d: pii.mask(d), [1, 1, 2, 3, 4, None, None]),
    "toxicity": (lambda spark, d: toxicity.keep_civil(spark, d, labelled(spark, d), 1.1), [1, 1, 2, 3, 4, None, None]),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_odd_rows(spark, name):
    apply, want = FILTERS[name]
    docs = documents(spark)
    kept = apply(spark, docs)
    assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    assert sorted((r["doc_id"] for r in rows), key=lambda i: (i is None, i or 0)) == want
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in rows} <= given
    assert apply(spark, docs.where("false")).count() == 0


def test_reports_on_odd_documents(spark):
    docs = documents(spark)
    for report in (lambda d: simhash.near_duplicates(d), lambda d: pieces.encode_documents(d), lambda d: pii.find_spans(d)):
        assert report(docs).count() == 7
        assert report(docs.where("false")).count() == 0
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark(spark)).collect()] == [(1, 7)]


def test_pages_with_nulls_and_clashing_columns(spark, tmp_path):
    rows = [(1, None, None), (2, "http://a/", "<p>One</p>"), (2, "http://a/", "<p>One</p>"), (None, "http://a/", "<p>Two</p>")]
    pages = widened(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r["text"] for r in extraction.extract(spark, pages).collect()) == ["", "One", "One", "Two"]
    assert extraction.extract(spark, pages.where("false")).count() == 0
    warc.write_archive(pages, f"{tmp_path}/archive")
    got = [(r["page_id"], r["payload_bytes"]) for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect()]
    assert sorted(got, key=str) == [(1, 0), (2, 10), (2, 10), (None, 10)]


def test_vectors_with_ties_and_clashing_columns(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (2, [1.0, 1.0]), (1, [1.0, -1.0]), (3, None), (None, [1.0, 0.0])]
    vectors = widened(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.nearest_neighbours(spark, vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(spark, vectors.where("false"), F.lit(True)).count() == 0


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversations(widened(turns)).count() == 0
    pairs = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    assert chat.preference_pairs(widened(spark.createDataFrame([], pairs))).count() == 0
