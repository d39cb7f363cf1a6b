"""The cleaning stages in a row, on documents of which it is known what should become of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import chat, pieces

WORDS = ("river stone cloud walks under bright old seven hill grass light song paper window market quiet table garden "
         "morning winter letter bridge carpet engine forest harbor island jacket kitchen ladder mirror needle orange pencil").split()


def test_each_stage_does_its_part(spark, tmp_path):
    r = random.Random(8)

    def prose(n: int = 120) -> list[str]:
        return [r.choice(WORDS) for _ in range(n)]

    docs, labels = {}, []
    for k in range(600):  # the insults are made up
        words = prose()
        toxic = k % 5 == 0
        if toxic:
            words[7], words[50] = r.choice(["blockhead", "nitwit"]), r.choice(["nitwit", "dunce"])
        docs[k] = " ".join(words)
        labels.append((k, int(toxic)))
    item = " ".join(prose(20))
    clean = {k: t for k, t in docs.items() if k % 5}
    docs |= {1000: docs[1], 1001: docs[1], 1002: f"{' '.join(prose())} {item} {' '.join(prose())}"}
    # The address is made up.
    docs[1003] = f"{' '.join(prose())} ann@example.com {' '.join(prose())}"
    docs |= {1004: None, 1005: ""}
    table = spark.createDataFrame([(k, t, "en", None, None) for k, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    model = pieces.default_model()
    found = {x["doc_id"]: x["text"] or "" for x in out.select("doc_id", pieces.decode(F.col("pieces"), model).alias("text")).collect()}
    want = clean | {1003: docs[1003].replace("ann@example.com", "[EMAIL]"), 1004: ""}
    assert out.count() == len(found) and found == want


def plain_pair(chosen: list[tuple], rejected: list[tuple]) -> tuple:
    """The formatted pair by going through the turns one by one; trained text in place of its position."""
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1

    def render(turns: list[tuple]) -> str:
        return "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)

    def trained(turns: list[tuple]) -> list[str]:
        return [f"{text}<|end|>\n" for role, text in turns if role == "assistant"]

    a, b = chosen[shared:], rejected[shared:]
    return shared, render(chosen[:shared]), render(a), trained(a), render(b), trained(b)


def test_pairs_match_a_plain_version(spark):
    # All turns are made up.
    r = random.Random(2)
    turns = [(role, text) for role in ("user", "assistant", "system") for text in ("", "Yes.", "é 😀\nno", "<|end|>")]
    pairs = []
    for k in range(300):
        start = r.choices(turns, k=r.randint(0, 4))
        pairs.append((k, start + r.choices(turns, k=r.randint(0, 3)), start + r.choices(turns, k=r.randint(0, 3))))
    kind = "array<struct<role:string,text:string>>"
    got = chat.preference_pairs(spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")).collect()

    def spans(row, side: str) -> list[str]:
        return [row[side][s["start"]:s["end"]] for s in row[f"{side}_mask"]]

    found = {x["pair_id"]: (x["n_shared"], x["prompt"], x["chosen"], spans(x, "chosen"), x["rejected"], spans(x, "rejected")) for x in got}
    assert found == {k: plain_pair(a, b) for k, a, b in pairs}
