"""Toxicity, benchmark leaks, piece encoding, token files and chat pairs on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidepool.llm import chat, decontamination, pieces, toxicity
from tidepool.llm.token_counts import token_counts

WORDS = "river stone cloud walks under bright old seven hill grass light song paper window market quiet".split()


def text(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_toxicity_on_held_out_rows(spark):
    r = random.Random(1)
    rows = []
    for k in range(600):
        toxic = k % 5 == 0
        words = text(r, 40).split()
        if toxic:  # the insults are made up
            words[7], words[20] = r.choice(["blockhead", "nitwit"]), r.choice(["nitwit", "dunce"])
        rows.append((k, " ".join(words), int(toxic)))
    given = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(given, given.where(~toxicity.held_out(F.col("doc_id"))).select("doc_id", "toxic"))
    scored = given.withColumn("score", toxicity.toxicity(spark, given["text"], model)).collect()
    assert all(0 <= s["score"] <= 1 for s in scored)
    assert all((s["score"] >= toxicity.THRESHOLD) == (s["toxic"] == 1) for s in scored if s["doc_id"] < 900)
    assert toxicity.keep_civil(spark, given, model).count() == 482


def test_toxicity_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(spark, docs["text"], model)).first()[0] == 0.5


def test_leaks_are_found_also_when_reworded(spark):
    item = "Anna walks 3 miles to the old market and then Anna buys 5 apples for the quiet hill"
    short = "seven bright songs under water"
    docs = [
        (0, f"before it {item} and after"), (1, item.replace("Anna", "Ben").replace("3", "12")),
        (2, item.replace("Anna", "Ben", 1)), (3, "walks to the old market and the quiet hill"), (4, None), (5, ""),
        (6, f"here are {short} again"), (0, f"before it {item} and after"), (7, "THE OLD MARKET " * 20),
    ]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, item), (11, short), (12, "the old"), (13, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["reworded"] for r in decontamination.contaminated(rows, bench).collect()}
    assert got == {(0, 10): False, (1, 10): True, (6, 11): False}
    kept = decontamination.without_leaks(rows, bench)
    assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5, 7]
    assert decontamination.contaminated(rows, bench.where("item_id < 0")).count() == 0
    assert decontamination.contaminated(rows.where("doc_id < 0"), bench).count() == 0


def test_leaks_of_items_that_are_mostly_names_or_numbers(spark):
    items = {1: "12 15 18 21 24 27 30 33 36 39", 2: "Anna Ben Carl Dora Emil", 3: "THE OLD MARKET UNDER THE QUIET HILL IS BRIGHT", 4: "Old Hill 7"}
    docs = [(k, f"river stone {t} and grass" if k < 4 else f"river\n{t}\nstone") for k, t in items.items()]
    docs += [(5, "11 15 18 21 24 27 30 34 36 39"), (6, "Anna Ben Carl Dora Fritz"), (7, "ALL THE GRASS OF THE RIVER IS LIGHT NOW"), (8, "the Old Hill 7 times")]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["reworded"]) for r in got) == [(k, k, False) for k in items]


def plain_leaks(docs, items, least, size=8):
    """Compare every alignment of every document with every item of at least ``size`` words, word by word."""

    def form(word):
        return "#" if word[0].isdigit() else "^" if word[0].isupper() else "@" if word in decontamination.UNITS else word

    found = set()
    for doc_id, doc in docs:
        for item_id, item in items:
            d, w, held = doc.split(), item.split(), set()
            for shift in range(-len(w), len(d)):
                own, exact = {}, {}
                for at in range(len(w) - size + 1):
                    a, b = w[at:at + size], d[max(at + shift, 0):at + shift + size]
                    slots = sum(not form(x)[0].isalpha() for x in a)
                    if at + shift < 0 or [form(x) for x in a] != [form(x) for x in b]:
                        continue
                    if slots * 2 > size:
                        if a == b:
                            exact[at] = set()
                    else:
                        own[at] = {(form(x), x, y) for x, y in zip(a, b) if not form(x)[0].isalpha()}
                pairs = set().union(*own.values())
                consistent = len(pairs) == len({p[:2] for p in pairs})
                held |= exact.keys() | (own.keys() if consistent else set())
            if len(held) >= least * (len(w) - size + 1):
                found.add((doc_id, item_id, len(held)))
    return found


def test_leaks_against_all_alignments(spark):
    r = random.Random(12)
    vocabulary = [*WORDS[:9], "miles", "Anna", "Ben", "7", "12"]
    items = [(k, " ".join(r.choices(vocabulary, k=r.randint(8, 30)))) for k in range(12)]
    docs = [(100, " ".join(items[0][1].split()[:9] + WORDS * 2))]  # only the item's opening
    for k in range(80):
        parts = r.choice(items)[1].split()
        for _ in range(r.choice([0, 0, 1, 2])):  # changed, added and lost words
            at = r.randrange(len(parts))
            parts[at:at + r.randint(0, 1)] = r.choices(vocabulary, k=r.randint(0, 2))
        docs.append((k, " ".join(r.choices(vocabulary, k=5) + parts[r.randint(0, 9):] + r.choices(vocabulary, k=5))))
    rows, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for least in (decontamination.LEAST_SHARE, 0.01):
        got = {(x["doc_id"], x["item_id"], x["windows"]) for x in decontamination.contaminated(rows, bench, least=least).collect()}
        assert got == plain_leaks(docs, items, least) and len(got) > 20


ODD_TEXTS = [
    None, "", " ", "   ", "a   b", "\n \n\t", "x" * 500, "Tab\there\r\n", "é😀 ﬁ ½ \u0000", "don't 12345 3.14",
    "  two  blanks", "internationalization " * 50, "　wide　",
]


def test_pieces_match_the_library_and_decode_to_the_text(spark):
    r = random.Random(2)
    texts = ODD_TEXTS + ["".join(r.choice("aeinrst  hTh\n.,é") for _ in range(300)) for _ in range(60)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_documents(rows).collect():
        given = texts[row["doc_id"]] or ""
        assert row["pieces"] == library.encode(given), given
        assert row["exact"] and row["n_pieces"] == len(row["pieces"])
    model = pieces.default_model()
    back = rows.select("doc_id", pieces.encode(F.col("text"), model).alias("p")).select("doc_id", pieces.decode(F.col("p"), model).alias("t"))
    assert all(row["t"] == (texts[row["doc_id"]] or "") for row in back.collect())


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 0, 7, 0], "b": [1, 2, 3, 4, 5, 6, 7, 8, 9], "c": [0], "d": [], "e": [4, 0, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    got = token_counts(spark, str(tmp_path), 0, block_tokens=block).orderBy("path", "document").collect()
    want = [
        ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 9), ("c", 0, 0, 0), ("e", 0, 0, 1), ("e", 1, 2, 1),
    ]
    assert [(os.path.basename(r["path"]), r["document"], r["first_token"], r["n_tokens"]) for r in got] == want


def test_token_counts_against_a_plain_scan(spark, tmp_path):
    r = random.Random(8)
    files = {f"part {k}": [r.choice([2, 2, 3, 512, 600, 0]) for _ in range(r.randint(0, 90))] for k in range(12)}
    for k, (name, ids) in enumerate(files.items()):
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\2" * (k % 2))  # half of them end within a token
    want = set()
    for name, ids in files.items():
        first, document = 0, 0
        for at, token in enumerate([*ids, None]):
            if token == 2 or (token is None and first < at):
                want.add((name, document, first, at - first))
                first, document = at + 1, document + 1
    got = token_counts(spark, str(tmp_path), 2, block_tokens=16).collect()
    assert len(got) == len(want)
    assert {(os.path.basename(x["path"]), x["document"], x["first_token"], x["n_tokens"]) for x in got} == want


def test_preference_pairs_share_their_prompt(spark):
    # All turns are made up for the test.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Hello é"), ("assistant", "No")
    pairs = [(1, [ask, good, ask], [ask, bad]), (2, [ask], [ask]), (3, None, [bad]), (4, [ask, good], [ask])]
    turn = "array<struct<role:string,text:string>>"
    rows = {r["pair_id"]: r for r in chat.preference_pairs(
        spark.createDataFrame(pairs, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    assert rows[1]["prompt"] == "<|user|>\nHi?<|end|>\n" and rows[1]["n_shared"] == 1
    trained = [rows[1]["chosen"][s["start"]:s["end"]] for s in rows[1]["chosen_mask"]]
    assert trained == ["Hello é<|end|>\n"]
    assert (rows[2]["chosen"], rows[2]["rejected"], rows[2]["n_shared"]) == ("", "", 1)
    assert rows[3]["prompt"] == "" and rows[3]["chosen"] == "" and rows[3]["rejected"].endswith("No<|end|>\n")
    assert rows[4]["rejected"] == "" and rows[4]["rejected_mask"] == []


def test_conversations_keep_turn_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None)]
    got = chat.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [tuple(t) for t in got["turns"]] == [("user", ""), ("user", "a"), ("assistant", "b")]


def test_pairs_with_null_roles_and_texts(spark):
    # The turns are made up.
    row = (1, [(None, "Hi"), ("assistant", None), ("user", "Go on")], [(None, "Hi"), None, ("assistant", "No")])
    turns = "array<struct<role:string,text:string>>"
    got = chat.preference_pairs(spark.createDataFrame([row], f"pair_id long, chosen {turns}, rejected {turns}")).first()
    assert (got["n_shared"], got["prompt"]) == (1, "<|user|>\nHi<|end|>\n")
    assert got["chosen"] == "<|assistant|>\n<|end|>\n<|user|>\nGo on<|end|>\n"
    assert got["rejected"] == "<|assistant|>\nNo<|end|>\n"
    assert [got["chosen"][s["start"]:s["end"]] for s in got["chosen_mask"]] == ["<|end|>\n"]
    assert [got["rejected"][s["start"]:s["end"]] for s in got["rejected_mask"]] == ["No<|end|>\n"]


def ties(ids, others):
    """Whether two encodings differ only in the order of the same pieces, which gives them the same score."""
    return len(ids) == len(others) and sorted(ids) == sorted(others)


@pytest.mark.parametrize("with_bytes", [True, False])
def test_scored_pieces_match_the_library(spark, tmp_path, with_bytes):
    # A small vocabulary written by hand, with made-up scores.
    r = random.Random(4)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = with_bytes
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = model.SentencePiece
    for name, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=name, score=0, type=kind)
    for b in range(256 * with_bytes):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    names = {"▁", *"abcde", *("".join(r.choices("abcde", k=r.randint(2, 5))) for _ in range(60))}
    for name in sorted(names | {f"▁{n}" for n in list(names)[:30]}):
        model.pieces.add(piece=name, score=-r.uniform(1, 12))
    path = str(tmp_path / "scored.model")
    (tmp_path / "scored.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "a  b", "xyz é", *("".join(r.choices("abcde  é☃", k=r.randint(1, 60))) for _ in range(300))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode_documents(rows, path).collect():
        want = library.encode(texts[row["doc_id"]])
        assert row["pieces"] == want or ties(row["pieces"], want), texts[row["doc_id"]]
        assert row["exact"] == (with_bytes or not set("xyzé☃") & set(texts[row["doc_id"]]))
