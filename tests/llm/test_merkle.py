"""Merkle manifests against a tree built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidepool.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        row = out[-1]
        out.append([sha("".join(row[k:k + 8])) for k in range(0, len(row), 8)])
    return out


def siblings(tree, at):
    found = []
    for row in tree[:-1]:
        first = at // 8 * 8
        found += [d for k, d in enumerate(row[first:first + 8], first) if k != at]
        at //= 8
    return found


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 520, 4096])
def test_log_positions_address_every_node(n):
    leaves = [sha(str(k)) for k in range(n)]
    tree = levels(leaves)
    height = merkle.height_of(n)
    log = merkle.completion_log(leaves, height)
    assert len(log) == 64 * sum(map(len, tree)) and log[-64:] == tree[-1][0]
    for level, row in enumerate(tree):
        for k, digest in enumerate(row):
            at = merkle.position(level, k, n, height) * 64
            assert log[at:at + 64] == digest


def test_manifest_matches_plain_trees(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "HEIGHT", 1)
    monkeypatch.setattr(merkle, "BUILDER_LEAVES", 8)
    sizes = {None: 3, "": 1, "b": 150, "a": 9, "é": 65, **{f"x{k}": 1 for k in range(7)}}
    rows = [(name, k if k else None, f"{name} {k}", 5) for name, n in sizes.items() for k in range(n)]
    rows += [("b", 7, "b 7", 5)]  # a repeated row is a leaf of its own
    docs = spark.createDataFrame(rows, "lang string, id long, text string, place int").repartition(5)
    leaves = docs.withColumn("digest", merkle.leaf_digest("id", "text"))
    got = merkle.manifest(leaves, "lang", "id", str(tmp_path)).select(
        "row.*", "subroot", "root", "path", merkle.folded(F.col("row.digest"), F.col("path")).alias("folded")).collect()

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[1:3]))

    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    ordered = {n: sorted((r for r in rows if r[0] == n), key=lambda r: (r[1] is not None, r[1] or 0, leaf(r))) for n in names}
    trees = {n: levels([leaf(r) for r in ordered[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    want = []
    for n in names:
        for k, r in enumerate(ordered[n]):
            path = siblings(trees[n], k) + siblings(top, names.index(n))
            want.append((str(r), leaf(r), trees[n][-1][0], top[-1][0], "".join(path), top[-1][0]))
    found = [
        (str((r["lang"], r["id"], r["text"], r["place"])), r["digest"], r["subroot"], r["root"],
         "".join(p["siblings"] for p in r["path"]), r["folded"])
        for r in got
    ]
    assert sorted(found) == sorted(want)


def test_changed_rows_lead_to_another_root(spark, tmp_path):
    rows = spark.range(20).select("id", F.lit("x").alias("t"), F.col("id").cast("string").alias("digest"))
    proven = merkle.manifest(rows.withColumn("digest", merkle.leaf_digest("id")), "t", "id", str(tmp_path))
    changed = F.when(F.col("row.id") % 2 == 0, merkle.leaf_digest(F.lit("other"))).otherwise(F.col("row.digest"))
    got = proven.select("row.id", (merkle.folded(changed, F.col("path")) == F.col("root")).alias("ok")).collect()
    assert len(got) == 20 and all(r["ok"] == (r["id"] % 2 == 1) for r in got)


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "lang string, id long, digest string")
    assert merkle.manifest(none, "lang", "id", str(tmp_path)).count() == 0
