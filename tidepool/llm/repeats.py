"""Cut passages that an earlier document already has, found in a suffix array of the texts.

Every passage of ``LENGTH`` bytes is a suffix of its text, compared to that length. Most are unique, and
hashes alone show that: the key of a passage is the smallest hash of the ``GRAM`` bytes long strings in
it, so equal passages have equal keys, and neighbouring passages often share one. Only stretches of
text whose key occurs in several documents are sent to be sorted.

Sorting is deep-shallow: multikey quicksort orders the suffixes by their first ``SHALLOW`` bytes, and
a blind trie orders each group that is still equal there. Equal passages are then neighbours, and the
smallest document id among them tells which of them to keep.

Documents are dealt into blocks and keys into buckets, both of bounded size. A block sends one message to
each bucket that it has something for, and gets one back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
#: Bytes that quicksort compares, eight at a time; the rest is left to the tries.
SHALLOW = 32
#: Text in a block. A longer document has a block of its own.
BLOCK_BYTES = 8 << 20
#: A key in more documents than this is too common for one bucket: its passages are dealt out one by one.
COMMON = 200_000
#: Bytes whose hashes are computed at a time, so that they stay in the processor's cache.
PIECE = 1 << 16

UNIQUE, SHARED, SCATTERED = 0, 1, 2
NO_ID = np.iinfo(np.int64).min
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as a number that sorts like them."""
    return np.ndarray(len(text) - 7, ">u8", text, 0, (1,))[at].astype(np.uint64)


def blind_order(values: list[int]) -> list[list[int]]:
    """Positions of equal values together, in ascending order of the values.

    An inner node of the trie has only the bit at which its branches part. A value is led down by those
    bits alone and compared once, with the leaf that it reaches; the first bit that differs there
    is where its own branch begins.
    """
    root = [-1, values[0], [0]]  # a leaf: -1, value, positions; an inner node: bit, branch of 0, branch of 1
    for i in range(1, len(values)):
        value, node = values[i], root
        while node[0] >= 0:
            node = node[1 + (value >> node[0] & 1)]
        bit = (value ^ node[1]).bit_length() - 1
        if bit < 0:
            node[2].append(i)
            continue
        node = root
        while node[0] > bit:
            node = node[1 + (value >> node[0] & 1)]
        old, new = node.copy(), [-1, value, [i]]
        node[:] = [bit, old, new] if value >> bit & 1 else [bit, new, old]
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] < 0:
            found.append(node[2])
        else:
            waiting += [node[2], node[1]]
    return found


def sorted_suffixes(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes that begin at ``at`` by their first ``LENGTH`` bytes, and number the distinct ones.

    Returns indexes into ``at`` and, in that order, whether a suffix differs from the one before it.
    ``text`` has at least eight more bytes than the suffixes need.
    """
    order = np.argsort(words_at(text, at))
    differs = np.arange(len(at)) == 0
    open_ = np.arange(len(at))  # places in the order that may still tie with a neighbour
    for depth in range(0, SHALLOW, 8):
        word = words_at(text, at[order[open_]] + depth)
        group = np.cumsum(differs[open_])
        if depth:
            by = np.lexsort((word, group))
            order[open_], word = order[open_[by]], word[by]
        differs[open_[1:]] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        alone = differs[open_] & np.append(differs[open_[1:]], True)
        open_ = open_[~alone]
    data, rest = text.tobytes(), LENGTH - SHALLOW
    starts = np.flatnonzero(differs[open_])
    for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(open_)]):
        place = open_[first]
        members = order[place:place + end - first].copy()
        begins = (at[members] + SHALLOW).tolist()
        for equal in blind_order([int.from_bytes(data[b:b + rest]) for b in begins]):
            order[place:place + len(equal)] = members[equal]
            differs[place] = True
            differs[place + 1:place + len(equal)] = False
            place += len(equal)
    return order, differs


def first_holders(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For every passage of every text in turn, the smallest id of a text that has it."""
    text = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    passages = sizes - LENGTH + 1
    at = _within(passages) + np.repeat(np.cumsum(sizes) - sizes, passages)
    order, differs = sorted_suffixes(text, at)
    smallest = np.minimum.reduceat(np.repeat(ids, passages)[order], np.flatnonzero(differs))
    out = np.empty(len(at), np.int64)
    out[order] = smallest[np.cumsum(differs) - 1]
    return out


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def passage_keys(text: np.ndarray) -> np.ndarray:
    """The key of the passage that begins at each byte; ``text`` goes on for ``LENGTH + 8`` bytes after the last one."""
    word = np.ndarray(len(text) - 7, "<u8", text, 0, (1,)).copy()
    mixed = word[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += word[8:]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    width, grams = 1, LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        mixed = np.minimum(mixed[:-step], mixed[step:])
        width += step
    return mixed


@dataclass
class Block:
    """Documents in the order of their ids, their texts joined, and the stretches of passages with one key."""

    rows: pa.Table
    ids: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    doc: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        by = np.argsort(ids, kind="stable")
        rows, ids = rows.take(by), ids[by]
        texts = [t or b"" for t in rows["text"].to_pylist()]
        text = np.frombuffer(b"".join(texts) + bytes(LENGTH + GRAM), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        cut = np.zeros(bounds[-1] + 1, bool)
        cut[bounds] = True
        cut[np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])] = True  # no passage begins from here on
        starts, keys = [], []
        for at in range(0, bounds[-1], PIECE):
            size = min(PIECE, bounds[-1] - at)
            key = passage_keys(text[at:at + size + LENGTH + 8])[:size]
            new = cut[at:at + size].copy()
            new[0] = True
            new[1:] |= key[1:] != key[:-1]
            found = np.flatnonzero(new)
            starts.append(found + at)
            keys.append(key[found])
        start = np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)
        key = np.concatenate([*keys, np.zeros(0, np.uint64)])
        passages, doc = np.diff(start, append=bounds[-1]), np.searchsorted(bounds, start, "right") - 1
        real = start + LENGTH <= bounds[doc + 1]
        return cls(rows, ids, text, bounds, start[real], passages[real], doc[real], key[real])

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys, the number of ids that have each, and each stretch's place among them."""
        by = np.argsort(self.key, kind="stable")
        key, holder = self.key[by], self.ids[self.doc[by]]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        first = np.flatnonzero(new)
        place = np.empty(len(key), np.int64)
        place[by] = np.cumsum(new) - 1
        counted = new | np.append(True, holder[1:] != holder[:-1])[:len(key)]
        return key[first], np.add.reduceat(counted, first, dtype=np.int64) if len(first) else first, place


@dataclass
class Stretches:
    """The distinct stretches of a block that other documents may have too, and where they occur."""

    texts: list[bytes]
    ids: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    doc: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, block: Block, judged: np.ndarray, buckets: int) -> Stretches:
        """``judged`` has the verdict on each of the block's distinct keys."""
        key, _, place = block.keys
        verdict = judged[place]
        times = np.where(verdict == SHARED, 1, np.where(verdict == SCATTERED, block.passages, 0))
        which = np.repeat(np.arange(len(times)), times)
        alone = verdict[which] == SCATTERED
        start = block.start[which] + np.where(alone, _within(times), 0)
        passages = np.where(alone, 1, block.passages[which])
        data, seen = block.text.tobytes(), {}
        number = [seen.setdefault(data[s:e], len(seen)) for s, e in zip(start.tolist(), (start + passages + LENGTH - 1).tolist())]
        number = np.array(number, np.int64)
        texts = list(seen)
        _, first = np.unique(number, return_index=True)
        bucket = (key[place[which[first]]] % np.uint64(buckets)).astype(np.int64)
        for k in np.flatnonzero(alone[first]).tolist():
            bucket[k] = zlib.crc32(texts[k]) % buckets
        doc = block.doc[which]
        return cls(texts, block.ids[doc[first]], bucket, start, passages, doc, number)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), part


def _joined(messages: pa.Table, column: str, kind: type) -> np.ndarray:
    """The numbers that a block's messages hold, in the order of their buckets."""
    parts = messages.sort_by("bucket")[column].to_pylist()
    return np.frombuffer(b"".join(p for p in parts if p), kind)


def _verdicts(block: Block, messages: pa.Table, buckets: int) -> np.ndarray:
    key, _, _ = block.keys
    judged = np.empty(len(key), np.uint8)
    judged[np.argsort(key % np.uint64(buckets), kind="stable")] = _joined(messages, "verdicts", np.uint8)
    return judged


def _removed(block: Block, found: Stretches, holders: np.ndarray) -> pa.Table:
    """Cut the passages whose first holder has a smaller id; ``holders`` follows the buckets of the stretches."""
    sizes = np.array([len(t) - LENGTH + 1 for t in found.texts], np.int64)
    order = np.argsort(found.bucket, kind="stable")
    offset = np.empty(len(sizes), np.int64)
    offset[order] = np.cumsum(sizes[order]) - sizes[order]
    step, which = _within(found.passages), np.repeat(np.arange(len(found.start)), found.passages)
    repeated = holders[offset[found.number[which]] + step] < block.ids[found.doc[which]]
    at = (found.start[which] + step)[repeated]
    change = np.zeros(block.bounds[-1] + 1, np.int32)
    change[at] += 1
    change[at + LENGTH] -= 1
    cut = np.cumsum(change[:-1]) > 0
    kept = np.append(0, np.cumsum(~cut))[block.bounds]
    remaining = pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(block.text[:-LENGTH - GRAM][~cut])])
    edge = np.zeros(len(cut) + 1, bool)
    edge[block.bounds] = True
    begin = np.flatnonzero(cut & (edge[:-1] | ~np.append(False, cut[:-1])))
    end = np.flatnonzero(cut & (edge[1:] | ~np.append(cut[1:], False))) + 1
    shift = block.bounds[np.searchsorted(block.bounds, begin, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(x - shift, pa.int32()) for x in (begin, end)], fields=list(SPANS.value_type))
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, block.bounds), pa.int32()), spans)
    sizes = pa.array(np.diff(block.bounds), pa.int64())
    return pa.table({"doc_id": block.rows["doc_id"], "n_bytes": sizes, "kept": remaining, "removed": removed.cast(SPANS)})


def without_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, common: int = COMMON) -> DataFrame:
    """Cut every passage that a document with a smaller id has too: ``doc_id, n_bytes, kept, removed``.

    ``docs`` has ``doc_id, text``. All bytes covered by such a passage go, judged on the texts as given. ``kept`` joins the rest; it
    is binary, as a cut may part a character. ``removed`` has the runs that went, as byte positions with
    the end excluded. Null texts are empty, and a null id is smaller than any other. Rows with equal ids leave each other's passages alone.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    text = F.col("text").cast("binary").alias("text")
    blocks = docs.select("doc_id", text, F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block")).repartition(n, "block")

    def ask(rows: pa.Table) -> pa.Table:
        block = Block.of(rows)
        key, holders, _ = block.keys
        sent = [(b, key[part].tobytes(), holders[part].astype(np.uint32).tobytes()) for b, part in _by_bucket((key % np.uint64(n)).astype(np.int64))]
        return _messages(rows, sent, ["keys", "holders"])

    def judge(messages: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in messages["keys"].to_pylist()]
        holders = np.frombuffer(b"".join(messages["holders"].to_pylist()), np.uint32)
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, holders)[place]
        verdict = np.where(total > common, SCATTERED, np.where(total > 1, SHARED, UNIQUE)).astype(np.uint8)
        parts = np.split(verdict, np.cumsum([len(k) for k in keys])[:-1])
        return messages.select(["block", "bucket"]).append_column("verdicts", pa.array([p.tobytes() for p in parts], pa.binary()))

    def send(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block.of(rows)
        found = Stretches.of(block, _verdicts(block, messages, n), n)
        verdicts = dict(zip(messages["bucket"].to_pylist(), messages["verdicts"].to_pylist()))
        parts = dict(_by_bucket(found.bucket))
        none = np.zeros(0, np.int64)
        sent = []
        for b in sorted(verdicts.keys() | parts.keys()):
            part = parts.get(b, none)
            texts = [found.texts[k] for k in part.tolist()]
            sizes = np.array([len(t) for t in texts], np.uint32)
            sent.append((b, verdicts.get(b), b"".join(texts), sizes.tobytes(), found.ids[part].tobytes()))
        return _messages(rows, sent, ["verdicts", "texts", "sizes", "ids"])

    def compare(messages: pa.Table) -> pa.Table:
        seen, numbers, ids = {}, [], []
        for texts, sizes, held in zip(*(messages[c].to_pylist() for c in ("texts", "sizes", "ids"))):
            ends = np.cumsum(np.frombuffer(sizes, np.uint32)).tolist()
            numbers.append(np.array([seen.setdefault(texts[a:b], len(seen)) for a, b in zip([0, *ends], ends)], np.int64))
            ids.append(np.frombuffer(held, np.int64))
        holders = [b""] * len(messages)
        if seen:
            smallest = np.full(len(seen), np.iinfo(np.int64).max)
            np.minimum.at(smallest, np.concatenate(numbers), np.concatenate(ids))
            first = first_holders(list(seen), smallest)
            sizes = np.array([len(t) - LENGTH + 1 for t in seen])
            begin = np.cumsum(sizes) - sizes
            holders = [first[np.repeat(begin[k], sizes[k]) + _within(sizes[k])].tobytes() for k in numbers]
        return messages.select(["block", "bucket", "verdicts"]).append_column("first", pa.array(holders, pa.binary()))

    def cut(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block.of(rows)
        found = Stretches.of(block, _verdicts(block, messages, n), n)
        return _removed(block, found, _joined(messages, "first", np.int64))

    by_block = blocks.groupBy("block")
    asked = by_block.applyInArrow(ask, "block long, bucket long, keys binary, holders binary")
    judged = asked.groupBy("bucket").applyInArrow(judge, "block long, bucket long, verdicts binary")
    sent = by_block.cogroup(judged.groupBy("block")).applyInArrow(send, "block long, bucket long, verdicts binary, texts binary, sizes binary, ids binary")
    compared = sent.groupBy("bucket").applyInArrow(compare, "block long, bucket long, verdicts binary, first binary")
    spans = "doc_id long, n_bytes long, kept binary, removed array<struct<start: int, end: int>>"
    return by_block.cogroup(compared.groupBy("block")).applyInArrow(cut, spans)


def _messages(rows: pa.Table, sent: list[tuple], names: list[str]) -> pa.Table:
    """One row per bucket from the block that ``rows`` belong to."""
    columns = list(zip(*sent)) or [()] * (len(names) + 1)
    block = rows["block"][0].as_py()
    out = {"block": pa.array([block] * len(sent), pa.int64()), "bucket": pa.array(columns[0], pa.int64())}
    return pa.table(out | {name: pa.array(c, pa.binary()) for name, c in zip(names, columns[1:])})


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text in ``documents`` without the passages of 50 bytes that earlier documents have."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
