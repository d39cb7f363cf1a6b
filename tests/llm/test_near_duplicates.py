"""SimHash groups and link components against brute force on small rows."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from tidepool.llm import simhash
from tidepool.llm.components import connected_components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        parent[y] = x
    return {n: find(n) for n in nodes}


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def sample_texts():
    r = random.Random(3)
    texts = [None, "", " \n", "one", "One", "É é", "two words", "a b c"]
    for _ in range(12):
        words = [r.choice("the of and river stone cloud seven walks under bright old".split()) for _ in range(150)]
        texts.append(" ".join(words))
        for k in range(3):
            words[k * 40] = f"changed{k}"
            texts.append(" ".join(words))
    return texts


def test_groups_match_all_pairs(spark):
    texts = sample_texts()
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)] + [(0, None, 9)], "doc_id long, text string, id long")
    got = simhash.near_duplicates(rows).collect()
    prints = {k: plain_simhash(t) for k, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = roots(prints, links)
    assert len(got) == len(texts) + 1
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == want[r["doc_id"]] for r in got)
    kept = simhash.keep_first(rows, simhash.near_duplicates(rows))
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_text_in_blocks_has_the_same_fingerprint(monkeypatch):
    text = " ".join(f"word{k % 71}" for k in range(3000))
    whole = simhash.simhash(text)
    small = simhash._shingle_hashes
    monkeypatch.setattr(simhash, "_shingle_hashes", lambda t, n: small(t, n, 50))
    assert simhash.simhash(text) == whole


def test_crowded_buckets_lose_no_link(spark):
    r = random.Random(5)
    prints = {0}
    for _ in range(300):
        prints.add(r.choice(sorted(prints)) ^ sum(1 << r.randrange(60) for _ in range(r.choice([1, 2, 3, 5]))))
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    want = roots(prints, links)
    found = connected_components(simhash.fingerprint_links(rows, bucket=8)).collect()
    got = {r["node"]: r["root"] for r in found}
    assert len(found) == len(got)
    assert {n: got.get(n, n) for n in prints} == want


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(k + 1, k) for k in range(60)] + [(3, 3), (None, 4)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected_components(chain).collect()} == {(k, 0) for k in range(61)}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
