"""Repeated passages are compared with a plain search over all passages of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidepool.llm import repeats

LENGTH = repeats.LENGTH


def plainly_cut(docs):
    """``doc_id: (kept, runs)`` by looking up every passage of every text; ids are unique."""
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1):
            passage = data[at:at + LENGTH]
            first[passage] = min(first.get(passage, doc), doc)
    out = {}
    for doc, text in docs:
        data = (text or "").encode()
        cut = [False] * len(data)
        for at in range(len(data) - LENGTH + 1):
            if first[data[at:at + LENGTH]] < doc:
                cut[at:at + LENGTH] = [True] * LENGTH
        edges = [i for i in range(len(data) + 1) if (i < len(data) and cut[i]) != (i > 0 and cut[i - 1])]
        out[doc] = (bytes(b for b, c in zip(data, cut) if not c), list(zip(edges[::2], edges[1::2])))
    return out


def found(docs, spark, **settings):
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    return sorted(
        ((r["doc_id"], bytes(r["kept"]), [tuple(s) for s in r["removed"]], r["n_bytes"]) for r in repeats.without_repeats(rows, **settings).collect()),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@pytest.fixture(scope="module")
def shared_passages():
    """Made-up texts that share passages of all lengths, some with a changed letter, in several alphabets."""
    rng = random.Random(5)
    passages = ["".join(rng.choices("ab cdé", k=rng.randint(30, 200))) for _ in range(12)] + ["ab" * 90, " " * 120, "z" * 50]
    docs = []
    for doc in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(passages)
            if rng.random() < 0.4:
                at = rng.randrange(len(part))
                part = part[:at] + rng.choice("xyß") + part[at + 1:]
            parts += [part[rng.randint(0, 20):], "".join(rng.choices("qrstuv", k=rng.randint(0, 60)))]
        docs.append((doc * 7 % 120, "".join(parts)))
    return [*docs, (500, docs[0][1]), (501, docs[0][1]), (502, None), (503, ""), (504, "z" * 49), (505, "z" * 50), (506, "q" * 100_000)]


@pytest.mark.parametrize("settings", [{}, {"block_bytes": 3_000}, {"block_bytes": 5_000, "common": 3}])
def test_equals_a_search_over_all_passages(spark, shared_passages, settings):
    want = plainly_cut(shared_passages)
    got = found(shared_passages, spark, **settings)
    assert {doc: (kept, runs) for doc, kept, runs, _ in got} == want
    assert sum(len(runs) for _, runs in want.values()) > 100


def test_odd_rows(spark):
    text = "A passage made up for this test, which is longer than fifty bytes."
    assert found([], spark) == []
    assert found([(1, None), (None, "")], spark) == [(None, b"", [], 0), (1, b"", [], 0)]
    # Rows with one id are one document's; a null id comes first.
    assert [r[1] for r in found([(3, text), (3, text)], spark)] == [text.encode()] * 2
    assert [r[1] for r in found([(3, text), (None, text)], spark)] == [text.encode(), b""]


def test_suffixes_are_sorted():
    rng = random.Random(2)
    stem = bytes(rng.choices(b"ab", k=40))
    text = b"".join(stem[:rng.randint(0, 40)] + bytes(rng.choices(b"abc\xff", k=rng.randint(1, 20))) for _ in range(300))
    at = np.arange(len(text) - LENGTH + 1)
    order, differs = repeats.sorted_suffixes(np.frombuffer(text + bytes(8), np.uint8), at)
    passages = [text[a:a + LENGTH] for a in at[order]]
    assert sorted(order) == list(at)
    assert passages == sorted(passages)
    assert differs.tolist() == [True, *(a != b for a, b in zip(passages, passages[1:]))]
