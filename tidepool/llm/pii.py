"""Find and mask personal data with regular expressions, checksums and context words.

A pattern proposes spans, a validator (Luhn for cards, mod 97 for IBANs, digit counts for phone
numbers) confirms them, and words nearby raise the score. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.once import let, with_once

#: Score that a span needs, and what a context word within CONTEXT_CHARS adds to it.
THRESHOLD, CONTEXT_BONUS, CONTEXT_CHARS = 0.5, 0.3, 40


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    ``hint`` is a pattern without which a text cannot match. Patterns use possessive repeats and
    start only at the end of a match or of a run of their first character class: this finds the
    same spans as a plain pattern, but in linear time on texts without spaces.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an IBAN without spaces, letters read as 10 to 35, leaves 1 when divided by 97."""

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        return F.when(letter, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    turned = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


def _card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda v: F.lit(True), 0.9, "mail|contact|write to", "@",
)
IP = Detector(
    "ip",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|address|host|server", r"[0-9]\.[0-9]",
)
CARD = Detector(
    "card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, "card|visa|credit|payment", r"[0-9](?:[\x20-]?[0-9]){13}",
)
PHONE = Detector(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]",
    lambda v: F.length(_digits(v)).between(10, 15), 0.7, r"phone|tel\b|call|mobile|fax", r"\+[0-9]",
)
IBAN = Detector(
    "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    lambda v: mod97(F.replace(v, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank", "[A-Z]{2}[0-9]{2}",
)
#: Has no checksum, so that it takes a context word to tell it from other numbers.
SOCIAL_SECURITY = Detector(
    "ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security", "[0-9]-[0-9]",
)
BASE = (EMAIL, IP, CARD, PHONE)
DETECTORS = (*BASE, IBAN, SOCIAL_SECURITY)


def running_totals(lengths: Column, block: int = 256) -> Column:
    """Sums of an array's first 1, 2, ... numbers. Blocks keep long arrays from being copied for each number."""

    def within(start: Column) -> Column:
        before = F.aggregate(F.slice(lengths, 1, start), F.lit(0), lambda a, x: a + x)
        totals = F.aggregate(
            F.slice(lengths, start + 1, block),
            F.struct(before.alias("sum"), F.array().cast("array<int>").alias("all")),
            lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["all"], F.array(a["sum"] + x)).alias("all")),
        )
        return totals["all"]

    starts = F.sequence(F.lit(0), F.greatest(F.size(lengths) - 1, F.lit(0)), F.lit(block))
    return F.flatten(F.transform(starts, within))


def _parts(text: Column, d: Detector) -> Column:
    """The pattern's matches and the texts around them, one more than there are matches."""
    found = F.struct(
        F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0)).alias("values"), F.split(text, d.pattern, -1).alias("gaps")
    )
    return F.when(text.rlike(d.hint), found)


def _scores(parts: Column, d: Detector) -> Column:
    """A score for each match; 0 where the validator fails."""

    def score(value: Column, i: Column) -> Column:
        near = F.concat(
            F.right(parts["gaps"][i], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(parts["gaps"][i + 1], F.lit(CONTEXT_CHARS))
        )
        bonus = F.when(F.lower(near).rlike(d.context), CONTEXT_BONUS).otherwise(0.0)
        return F.when(d.valid(value), F.lit(d.score) + bonus).otherwise(0.0)

    return F.transform(parts["values"], score)


def _spans(parts: Column, d: Detector, rank: int) -> Column:
    """Confirmed matches as structs of start, rank, kind, end and score; offsets count code points."""

    def place(starts: Column, scores: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            return F.struct(
                starts[i].alias("start"), F.lit(rank).alias("rank"), F.lit(d.kind).alias("kind"),
                (starts[i] + F.length(value)).alias("end"), scores[i].alias("score"),
            )

        return F.filter(F.transform(parts["values"], span), lambda s: s["score"] >= THRESHOLD)

    steps = F.transform(
        parts["values"], lambda v, i: F.length(parts["gaps"][i]) + F.when(i > 0, F.length(parts["values"][i - 1])).otherwise(0)
    )
    placed = let(steps, lambda s: let(running_totals(s), lambda at: let(_scores(parts, d), lambda sc: place(at, sc))))
    return F.when(F.size(parts["values"]) > 0, placed)


def find_spans(docs: DataFrame, text_col: str = "text", detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """Add ``spans``: an array of ``start, rank, kind, end, score`` in order of start, then of the detectors.

    Matches of one kind never overlap; those of different kinds may. A null or empty text has
    no spans. The text's own column is left out of the
    result, and a column of the name ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "spans")]
    rows = _numbered(docs, kept, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    rows = with_once(rows, **{d.kind: _parts(F.col("text"), d) for d in detectors}).drop("text")
    rows = with_once(rows, **{f"{d.kind}_spans": _spans(F.col(d.kind), d, k) for k, d in enumerate(detectors)})
    none = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"
    spans = F.concat(*(F.coalesce(F.col(f"{d.kind}_spans"), F.array().cast(none)) for d in detectors))
    return rows.select(*(F.col(f"c{k}").alias(c) for k, c in enumerate(kept)), F.array_sort(spans).alias("spans"))


def _numbered(docs: DataFrame, kept: list[str], text_col: str) -> DataFrame:
    """Columns ``c0, c1, ...`` and ``text``, which cannot clash with names used on the way."""
    return docs.select(*(docs[f"`{c}`"].alias(f"c{k}") for k, c in enumerate(kept)), docs[text_col].alias("text"))


def mask(docs: DataFrame, text_col: str = "text", detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """Replace personal data by its kind in brackets, such as ``[EMAIL]``; all columns stay, and so do null texts.

    Kinds are masked one after another, those that can hold another kind first.
    """
    order = ("email", "iban", "phone", "card", "ip", "ssn")
    kept = [c for c in docs.columns if c != text_col]
    out = _numbered(docs, kept, text_col)
    numbers = [f"c{k}" for k in range(len(kept))]
    for d in sorted(detectors, key=lambda d: order.index(d.kind)):
        found = with_once(out, parts=_parts(F.col("text"), d))
        masked = F.when(F.size("parts.values") > 0, let(_scores(F.col("parts"), d), _masked_with(f"[{d.kind.upper()}]")))
        out = with_once(found, new=F.coalesce(masked, F.col("text"))).select(*numbers, F.col("new").alias("text"))
    return out.toDF(*kept, text_col).select(*(f"`{c}`" for c in docs.columns))


def _masked_with(tag: str) -> Callable[[Column], Column]:
    """Puts a text together again from ``parts``, with the tag in place of each match that scores enough."""

    def text(scores: Column) -> Column:
        gaps, values = F.col("parts.gaps"), F.col("parts.values")
        tail = lambda i: F.when(i >= F.size(values), "").when(scores[i] >= THRESHOLD, tag).otherwise(values[i])
        return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, tail(i))), "")

    return text


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans and counts of personal data in every row of ``documents``."""
    found = find_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    counts = [_count(d.kind).alias(f"n_{d.kind}") for d in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
