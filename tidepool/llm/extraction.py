"""Extract the article from web pages, with each site's template deduced from its own pages.

Tokens are the elements and texts of a page. Those of a site that occur equally often on every page form an
equivalence class. A class is valid if its tokens always come in the same order, again and again if they
repeat. A text belongs to the template if its class is valid and also has the place that the text stands
in or an element around it, so that it is nested there. Any number of fixed texts can share a place, and an
optional box that only some pages have is found like one that all have. Equal pages count once. What remains are
the slots that pages fill with their own text; those in menus, adverts and the like are left out by their element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.markup import Block, blocks

#: Template texts, at 8 bytes each, that are sent to every task; more are joined by site.
BROADCAST_TEXTS = 2_000_000

#: Pages of a site that must differ for a text to be matched with an element around its place.
LEAST_PAGES = 3


def _key(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\x00".join(parts)) - (1 << 63)


def _tokens(site: str, page: str | None) -> list[dict]:
    """The elements and texts of a page in their order; a text also names its place and the elements around it."""
    found, seen, keys = [], set(), {}
    for b in blocks(page):
        for element in b.around:
            if element not in seen:
                seen.add(element)
                keys[element[0]] = _key(site, "element", element[0], "")
                found.append({"key": keys[element[0]], "at": len(found), "within": None})
        place = _key(site, b.path)
        found.append({"key": place, "at": len(found), "within": None})
        found.append({"key": _key(site, b.path, b.text), "at": len(found), "within": [place, *(keys[path] for path, _ in b.around)]})
    return found


def _main_text(found: list[Block]) -> list[Block]:
    """The blocks of the page's article or main element if it has half of the text, else all but those of such small articles."""
    total, size = sum(len(b.text) for b in found), {"article": 0, "main": 0, "": 0}
    for b in found:
        size[b.region] += len(b.text)
    if 2 * size["article"] >= total:
        return [b for b in found if b.region == "article"]
    if 2 * (size["article"] + size["main"]) >= total:
        return [b for b in found if b.region]
    return [b for b in found if b.region != "article"]


def article(page: str | None, site: str, template: np.ndarray) -> str:
    """The page's article, or all its own text if it marks none. ``template`` is a sorted array of keys.

    Inside an article only an element with a class or id of its own can be part of the template:
    a site that holds one article many times does not lose it.
    """
    own = []
    for b in blocks(page):
        if len(template) and (b.named or not b.region):
            key = _key(site, b.path, b.text)
            at = np.searchsorted(template, key)
            if at < len(template) and template[at] == key:
                continue
        own.append(b)
    return "\n".join(b.text for b in _main_text(own))


def site_of(url: Column) -> Column:
    """Lower-case host name of a URL; empty for null or what is no URL."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def template_texts(pages: DataFrame) -> DataFrame:
    """Keys of the texts that belong to each site's template: ``site, key``.

    The occurrence vector of a token is summed up as one number per site, by adding a hash of each page and the
    count there. So a site of any size needs a few numbers per token.
    """

    @F.arrow_udf("array<struct<key: long, at: int, within: array<long>>>")
    def tokens(sites: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [_tokens(s, t) for s, t in zip(sites.to_pylist(), texts.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("within", pa.list_(pa.int64()))])))

    found = pages.select(site_of(F.col("url")).alias("site"), F.xxhash64("html").alias("page"), "html")
    found = found.select("site", "page", F.explode(tokens("site", "html")).alias("t")).select("site", "page", "t.*")
    # Copies of a page are no evidence for a template. The elements around a text follow from its key, but for paths cut short.
    on_page = found.groupBy("site", "key", "page").agg(F.sort_array(F.collect_set("at")).alias("at"), F.min("within").alias("within"))
    vector = F.sum(F.xxhash64("page", F.size("at")).cast("decimal(38,0)")).alias("vector")
    on_page = on_page.checkpoint()
    common = on_page.groupBy("site", "key").agg(vector, F.count("*").alias("pages"), F.min("within").alias("within")).where("pages > 1").checkpoint()
    texts = common.where("within IS NOT NULL").select("site", "key", "vector", "pages", F.posexplode("within").alias("place", "element"))
    texts = texts.where((F.col("place") == 0) | (F.col("pages") >= LEAST_PAGES))
    elements = common.where("within IS NULL").select("site", F.col("key").alias("element"), "vector")
    nested = texts.join(elements, ["site", "element", "vector"]).select("site", "key", "vector").distinct().checkpoint()
    classes = common.join(nested.select("site", "vector").distinct(), ["site", "vector"], "left_semi").select("site", "key", "vector")
    return nested.join(_in_order(on_page, classes), ["site", "vector"], "left_semi").select("site", "key")


def _in_order(on_page: DataFrame, classes: DataFrame) -> DataFrame:
    """``site, vector`` of the classes whose tokens come in the same order on every page and in every repeat."""
    tokens = on_page.select("site", "key", "page", "at").join(classes, ["site", "key"])
    tokens = tokens.select("site", "vector", "page", F.explode("at").alias("at"), "key")
    order = F.transform(F.sort_array(F.collect_list(F.struct("at", "key"))), lambda t: t["key"])
    runs = tokens.groupBy("site", "vector", "page").agg(order.alias("keys")).withColumn("n", F.size(F.array_distinct("keys")))
    first = F.slice("keys", F.lit(1), F.col("n"))
    repeats = F.flatten(F.array_repeat(first, (F.size("keys") / F.col("n")).cast("int"))) == F.col("keys")
    runs = runs.select("site", "vector", F.xxhash64(first).alias("order"), repeats.alias("repeats"))
    same = runs.groupBy("site", "vector").agg(F.min("repeats").alias("repeats"), F.min("order").alias("a"), F.max("order").alias("b"))
    return same.where("repeats AND a = b").select("site", "vector")


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``; null pages give an empty text."""
    template = template_texts(pages).checkpoint()
    rows = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site"))
    if template.count() <= BROADCAST_TEXTS:
        keys = np.sort(np.array([r["key"] for r in template.select("key").toLocalIterator()], np.int64))
        sent = spark.sparkContext.broadcast(keys)

        @F.arrow_udf("string")
        def text_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for sites, texts in batches:
                yield pa.array([article(t, s, sent.value) for s, t in zip(sites.to_pylist(), texts.to_pylist())], pa.string())

        return rows.select("page_id", "url", text_of("site", "html").alias("text"))

    @F.arrow_udf("string")
    def text_with(sites: pa.Array, texts: pa.Array, keys: pa.Array) -> pa.Array:
        given = zip(sites.to_pylist(), texts.to_pylist(), keys)
        return pa.array([article(t, s, np.array(k.as_py() or [], np.int64)) for s, t, k in given], pa.string())

    by_site = template.groupBy("site").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    return rows.join(by_site, "site", "left").select("page_id", "url", text_with("site", "html", "keys").alias("text"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every row of ``pages`` and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(spark, pages).withColumn("n_chars", F.length("text").cast("long"))
