"""SentencePiece encoding and decoding of whole texts with a shared-prefix forward pass.

Words repeat, and distinct words share prefixes. So the words of a batch are made distinct, marked
with their leading blank and sorted, which lays them out as the depth-first walk of a trie. Each
step keeps the forward state of the prefix it shares with the word before and computes only the rest.

For a vocabulary of scored pieces (unigram) the forward state is the best sum of scores for each prefix and
the last piece of the encoding that has it, as in Viterbi's algorithm. For one of merged pairs (BPE) a best sum
would give other pieces than merging does, so only the last piece is kept. Exactly one piece can end a
prefix there: the one that merging would leave standing next to the piece before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary writes a blank. Here it stays a blank, which keeps most words at a byte per character.
MARK = "▁"
#: Words whose pieces a task remembers; then it starts anew, which bounds its memory.
REMEMBERED = 1_000_000


#: What an unknown character costs beside the least likely piece.
UNKNOWN_PENALTY = 10.0


class Pieces:
    """Encoder and decoder for a SentencePiece model, unigram or BPE, whose pieces hold blanks only at their start.

    The scores of a BPE model are whole numbers, the ranks of its pairs. Unknown characters turn into bytes, or, where
    the vocabulary has none, each run of them into the unknown piece.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i).replace(MARK, " ") for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.rank = {n: (-model.get_score(i), i) for i, n in enumerate(names) if not special[i]}
        self.ids = {n: r[1] for n, r in self.rank.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.text = [b"" if s else n.encode() for n, s in zip(names, special)]
        for b, i in enumerate(self.bytes):
            if model.is_byte(i):
                self.text[i] = bytes([b])
        inner = {c for n in self.ids if len(n) > 1 for c in n}
        alone = "".join(c for c in "\n\r\t" if c not in inner)  # characters that join no piece end a word
        self.word = re.compile(f" *[^ {alone}]+| +" + (f"|[{alone}]" if alone else ""))
        scores = {n: -r[0] for n, r in self.rank.items()}
        self.scores = scores if any(s % 1 for s in scores.values()) else None
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.has_bytes = model.is_byte(self.bytes[0])
        self.unknown = model.unk_id()
        self.known: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.rank[p][0], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.rank]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def stands(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces next to each other; ``left`` is empty at a word's start."""
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        fits = self.merge(left + right) == ([left, right] if left else [right])
        self.fits[left, right] = fits
        return fits

    def extend(self, word: str, last: list[str]) -> None:
        """Add the last piece of each further prefix of ``word`` to those of its shorter prefixes."""
        known, ids, longest = self.fits, self.ids, self.longest
        for end in range(len(last), len(word) + 1):
            found = word[end - 1]
            for start in range(end - 2, max(0, end - longest) - 1, -1):
                piece = word[start:end]
                if piece in ids:
                    fits = known.get((last[start], piece))
                    if self.stands(last[start], piece) if fits is None else fits:
                        found = piece
                        break
            last.append(found)

    def score(self, word: str, last: list[str], best: list[float]) -> None:
        """Add the best sum of scores of each further prefix of ``word``, and the piece that it ends in.

        Pieces that make the same text in another order, like ``a`` and ``aa``, have equal sums; the longer one comes last.
        """
        for end in range(len(best), len(word) + 1):
            most, found = -np.inf, ""
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                score = self.scores.get(piece, self.unknown_score if end - start == 1 else None)
                if score is not None and best[start] + score > most:
                    most, found = best[start] + score, piece
            best.append(most)
            last.append(found)

    def learn(self, words: set[str]) -> None:
        """Encode distinct words in sorted order, each from where it parts from the one before."""
        before, last, best = "", [""], [0.0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            if self.scores:
                del best[shared + 1:]
                self.score(word, last, best)
            else:
                self.extend(word, last)
            ids, end = array("i"), len(word)
            while end:
                piece = last[end]
                if piece in self.ids:
                    ids.append(self.ids[piece])
                elif self.has_bytes:
                    ids.extend(self.bytes[b] for b in reversed(piece.encode("utf-8", "replace")))
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
                end -= len(piece)
            ids.reverse()
            self.known[word] = ids.tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Piece ids of each text; null and empty texts have none."""
        split = [self.word.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        coded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the blank that encoding puts in front."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def loaded(path: str) -> Pieces:
    """The encoder for a vocabulary, kept by a Python worker from task to task with the words it knows."""
    return Pieces(path)


def _batches(column: pa.Array, size: int = 500) -> Iterator[pa.Array]:
    for at in range(0, len(column), size):
        yield column.slice(at, size)


def encode(text: Column, model: str) -> Column:
    """Piece ids of a text as an array; ``model`` is the path of a vocabulary that every executor can open."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = loaded(model)
        for texts in batches:
            parts = [pieces.encode(part.to_pylist()) for part in _batches(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text of an array of piece ids; null counts as no ids."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = loaded(model)
        for lists in batches:
            yield pa.array([pieces.decode(np.array(x.as_py() or [], np.int32)) for x in lists], pa.string())

    return texts(ids)


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, the ids of its pieces, how many there are, and whether they decode to the text again.

    The one thing that decoding cannot restore is a mark character in the text itself, which
    comes back as a blank. A null text has no pieces and decodes to an empty one.
    """
    model = model or default_model()

    @F.arrow_udf("struct<pieces: array<int>, exact: boolean>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = loaded(model)
        for texts in batches:
            lists, exact = [], []
            for part in _batches(texts):
                given = part.to_pylist()
                ids = pieces.encode(given)
                flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
                exact += [pieces.decode(flat[a:b]) == (t or "") for t, a, b in zip(given, ends, ends[1:])]
                lists.append(ids)
            ids = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["pieces", "exact"])

    done = docs.select("doc_id", coded("text").alias("c"))
    return done.select("doc_id", "c.pieces", F.size("c.pieces").cast("long").alias("n_pieces"), F.col("c.exact").alias("exact"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` as piece ids."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
