"""Personal data: spans against plain Python patterns, checksums, context words and masking."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidepool.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: All personal data here is made up for the tests.
TEXTS = [
    None, "", " ", "write to a.b@c.de and x@y.com_z@w.org, or a@b", "é😀 10.0.0.1 then 1.2.3.4.5.6.7.8 and 300.1.1.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112, 4785380592391139$$$", "call +49 (151) 234-5678 90. +1 2 3",
    "IBAN DE89 3704 0044 0532 0130 00 and DE89 3704 0044 0532 0130 01", "ssn 123-45-6789", "part 123-45-6789",
    "000000000255.1.1.001 +4915112345678@x.com", "a" * 50_000 + "@", "1" * 50_000, "7@b.c " * 3000,
]


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute_force(text: str | None) -> list[tuple[int, int, str, int]]:
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda m=m: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda d=digits: 14 <= len(d) <= 19 and luhn(d),
                "phone": lambda d=digits: 10 <= len(d) <= 15,
            }[kind]()
            if ok:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def noise(seed: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(["1", "25", "4111", "+", "@", ".", ".", " ", "-", "(", "a", "é", "_", "\n", "7.7"]) for _ in range(400))


@pytest.fixture(scope="module")
def found(spark):
    texts = TEXTS + [noise(k) for k in range(60)]
    rows = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, spans_of string")
    return texts, {r["doc_id"]: r for r in pii.find_spans(rows).collect()}


def test_base_spans_match_plain_patterns(found):
    texts, rows = found
    for k, text in enumerate(texts):
        if text and len(text) >= 50_000:
            want = []  # the plain pattern takes quadratic time here
        else:
            want = brute_force(text)
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in rows[k]["spans"] if s["rank"] < 4] == want, text


def test_checksum_and_context_decide_on_further_kinds(found):
    texts, rows = found
    kinds = {texts[k]: [s["kind"] for s in rows[k]["spans"]] for k in (7, 8, 9)}
    assert list(kinds.values()) == [["iban"], ["ssn"], []]


def test_mask_replaces_spans_and_keeps_the_rest(spark):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS[:11])], "doc_id long, text string, _id string")
    out = pii.mask(rows)
    assert out.columns == rows.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[0] is None and got[1] == "" and got[2] == " "
    assert got[5] == "card [CARD], not 4111 1111 1111 1112, [CARD]$$$"
    assert got[6] == "call [PHONE]. +1 2 3"
    assert got[9] == TEXTS[9]
    assert pii.find_spans(out).where(F.size("spans") > 0).count() == 0


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_spans(rows).count() == 0 and pii.mask(rows).count() == 0


def test_query_counts_and_digest(spark, sf0001):
    got = {r["doc_id"]: r for r in pii.personal_data(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        want = brute_force(r["text"])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        assert got[r["doc_id"]]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert got[r["doc_id"]]["n_ip"] == sum(w[2] == "ip" for w in want)
