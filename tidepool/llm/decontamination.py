"""Find documents that hold benchmark items, also where names, numbers or units were changed.

Each text becomes a template: numbers, units and capitalised names turn into typed
placeholders. Windows of template words are joined by hash with the benchmark's windows. A match
counts only if the changed words agree with each other over the whole aligned passage: the same
name or number of the item must always stand for the same one in the document. Windows that are
mostly placeholders would match too much, so they are joined by their own words. A document is reported
when it holds a large enough share of an item's windows; one common phrase is no leak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.once import let, with_once

WINDOW = 8
#: Shorter items are common phrases, which show a leak only where they fill a line.
MIN_WORDS = 5
#: Part of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Benchmark windows that are sent to every task (about 0.5 KB each); more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000
#: Ids of 8 bytes that are sent to every task when documents are left out by id.
BROADCAST_IDS = 1_000_000

NUMBER, UNIT, NAME = "#", "@", "^"
UNITS = (
    "mm", "cm", "km", "meter", "meters", "metre", "metres", "mile", "miles", "inch", "inches", "feet", "foot",
    "mg", "kg", "gram", "grams", "kilogram", "kilograms", "pound", "pounds", "ounce", "ounces", "ton", "tons",
    "ml", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "percent", "degrees",
    "dollar", "dollars", "euro", "euros", "cent", "cents", "mph", "kmh", "watt", "watts", "volt", "volts",
)

_WORD = r"[0-9]+(?:[.,][0-9]+)*+|\p{L}[\p{L}\p{M}]*+"


def words(text: Column) -> Column:
    """Numbers and runs of letters in reading order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def template(found: Column) -> Column:
    """Words with a typed placeholder for each number, unit and capitalised name."""

    def placeholder(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        return (
            F.when(w < ":", NUMBER).when(first != F.lower(first), NAME).when(w.isin(*UNITS), UNIT).otherwise(w)
        )

    return F.transform(found, placeholder)


def _is_slot(form: Column) -> Column:
    return form < "a"  # the placeholders sort before all letters that a template keeps


def _mostly_slots(form: Column, size: int) -> Column:
    return F.size(F.filter(form, _is_slot)) * 2 > size


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """``id, at, hash, found``: each window of ``size`` words with its place, hash and words.

    The hash is that of the template, or of the words themselves if most of them are placeholders there.
    """
    found = with_once(texts, found=words(F.col("text"))).where(F.size("found") >= size)
    starts = F.sequence(F.lit(1), F.size("found") - size + 1)

    def hashed(form: Column, i: Column) -> Column:
        part = F.slice(form, i, size)
        return F.when(_mostly_slots(part, size), F.xxhash64(F.slice("found", i, size))).otherwise(F.xxhash64(part))

    hashes = let(template(F.col("found")), lambda t: F.transform(starts, lambda i: hashed(t, i)))
    return (
        with_once(found.select("id", "found"), hashes=hashes)
        .select("id", "found", F.posexplode("hashes").alias("at", "hash"))
        .select("id", "at", "hash", F.slice("found", F.col("at") + 1, size).alias("found"))
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least: float = LEAST_SHARE) -> DataFrame:
    """Pairs ``doc_id, item_id`` with the number of the item's ``windows`` found, their ``share`` and whether the wording was changed.

    A pair needs a share of ``least``; windows on both sides of an insertion or a gap count together. An item of fewer than ``window`` words
    is matched as a whole, and one of fewer than ``MIN_WORDS`` only with a whole line. A window of which more than half are placeholders
    counts only word for word. Null texts match nothing, and repeated rows give one pair.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text")
    lengths = items.select(F.least(F.size(words(F.col("text"))), F.lit(window)).alias("n")).where("n > 0")
    sizes = sorted(r["n"] for r in lengths.distinct().collect())
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    pairs = [_matches(texts, items, n, n < window) for n in sizes if n >= MIN_WORDS] or [_matches(texts, items, window, False)]
    if sizes and sizes[0] < MIN_WORDS:
        pairs.append(_line_matches(texts, items))
    matches = pairs[0]
    for more in pairs[1:]:
        matches = matches.unionByName(more)
    aligned = matches.groupBy("doc_id", "item_id", "shift").agg(
        F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"), F.max("of").alias("of"),
        F.collect_set("item_at").alias("all"), F.collect_set(F.when(F.col("exact"), F.col("item_at"))).alias("exact"),
    )
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(s["kind"], s["item"])))
    changed = F.exists("slots", lambda s: s["item"] != s["doc"])
    held = aligned.withColumn("held", F.when(F.size("slots") == F.size(values), F.col("all")).otherwise(F.col("exact"))).where(F.size("held") > 0)
    return (
        held.groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).cast("long").alias("windows"), F.max("of").alias("of"), F.min(changed).alias("reworded"))
        .select("doc_id", "item_id", "windows", (F.col("windows") / F.col("of")).alias("share"), "reworded")
        .where(F.col("share") >= least)
    )


def _line_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of documents that are, word for word, an item of fewer than ``MIN_WORDS`` words."""

    def short(found: Column) -> Column:
        return (F.size(found) > 0) & (F.size(found) < MIN_WORDS)

    item = items.select(F.col("id").alias("item_id"), words(F.col("text")).alias("line")).where(short(F.col("line"))).distinct().checkpoint()
    lines = F.filter(F.transform(F.split("text", r"\R"), words), short)
    found = docs.select(F.col("id").alias("doc_id"), F.explode(F.array_distinct(lines)).alias("line"))
    slots = F.array().cast("array<struct<kind:string,item:string,doc:string>>")
    return found.join(F.broadcast(item) if item.count() <= BROADCAST_WINDOWS else item, "line").select(
        "doc_id", "item_id", F.lit(0).alias("shift"), F.lit(0).alias("item_at"), F.lit(1).alias("of"), F.lit(True).alias("exact"), slots.alias("slots")
    )


def _matches(docs: DataFrame, items: DataFrame, size: int, whole: bool) -> DataFrame:
    """Windows of documents that have the template of a benchmark window, with the words in its slots."""
    if whole:
        items = items.where(F.size(words(F.col("text"))) == size)
    item = _windows(items, size).select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "hash",
        F.col("found").alias("item_found"), template(F.col("found")).alias("form"),
    )
    last = F.max("item_at").over(Window.partitionBy("item_id"))
    item = item.withColumn("exact", _mostly_slots(F.col("form"), size)).withColumn("of", last + 1).checkpoint()
    side = F.broadcast(item) if item.count() <= BROADCAST_WINDOWS else item
    slots = F.filter(
        F.arrays_zip(F.col("form").alias("kind"), F.col("item_found").alias("item"), F.col("found").alias("doc")),
        lambda s: _is_slot(s["kind"]) & ~F.col("exact"),
    )
    return _windows(docs, size).join(side, "hash").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "of", "exact", slots.alias("slots")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged; rows with a null id stay."""
    leaks = contaminated(docs, benchmark).select("doc_id").where("doc_id IS NOT NULL").distinct().checkpoint()
    small = leaks.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(leaks) if small else leaks, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with that item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
