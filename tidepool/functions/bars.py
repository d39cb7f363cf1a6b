"""Column expressions for bar lines and the morning report.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Morning window of the report, compared as plain text on ``Time``.
MORNING_START = "08:00"
MORNING_END = "12:00"

# Fixed euro to peso rate applied to the closing price.
MXN_PER_EUR = 19.09

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
ISIN_PATTERN = r"^[A-Z0-9]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_morning(time_col="Time", start: str = MORNING_START, end: str = MORNING_END) -> Column:
    """True when ``Time`` lies in ``[start, end]`` as text; null Time is out."""
    t = _col(time_col)
    return (t >= F.lit(start)) & (t <= F.lit(end))


def two_price_std(start="StartPrice", end="EndPrice") -> Column:
    """Population standard deviation of two prices: ``|start - end| / 2``; null if either is."""
    return F.abs(_col(start) - _col(end)) / F.lit(2.0)


def in_pesos(price="EndPrice", rate: float = MXN_PER_EUR) -> Column:
    """Price converted at a fixed rate."""
    return _col(price) * F.lit(float(rate))


def parse_iso_date(text="Date") -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (other layouts, impossible days) gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_iso_date(text="Date") -> Column:
    return parse_iso_date(text).isNotNull()


def is_hhmm(text="Time") -> Column:
    """Two-digit hour 00-23, ':', two-digit minute 00-59."""
    return F.coalesce(_col(text).rlike(HHMM_PATTERN), F.lit(False))


def is_isin(text="ISIN") -> Column:
    """Exactly 12 characters of A-Z and 0-9."""
    return F.coalesce(_col(text).rlike(ISIN_PATTERN), F.lit(False))


def key_folder(key="object_key") -> Column:
    """Text of an object key before its first ``/`` (the whole key when there is none)."""
    return F.substring_index(_col(key), "/", 1)


def key_folder_date(key="object_key") -> Column:
    """Folder date of an object key, or null when its folder is not a ``yyyy-MM-dd`` date.

    A key without ``/`` has no folder, so it never gets a date.
    """
    k = _col(key)
    return F.when(F.instr(k, "/") > 0, parse_iso_date(key_folder(k)))


def seeded_hash32(seed: int | str, *parts) -> Column:
    """First 8 hex digits of MD5 of ``'<seed>:' + parts joined by '|'``, as an unsigned integer.

    A null part is hashed as empty text, so every row gets a bucket.
    """
    text = F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def report_columns() -> list[Column]:
    """The seven report columns over a frame that has the bar columns."""
    return [
        F.col("ISIN"), F.col("Date"), F.col("Time"), F.col("StartPrice"), F.col("EndPrice"),
        two_price_std().alias("std"), in_pesos().alias("EndPrice_MXN"),
    ]
