"""Byte-pair encoding by speculation and verification, and decoding.

Longest-match tokens are proposed for every distinct word.  A token sequence is the
tokenizer's own encoding exactly when no merge rule could have joined two neighbours
while their inner parts were being built, so all adjacent pairs are tested at once in
numpy by rolling both tokens' edges back through time.  Only words holding a failing
pair go through merging in rule order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.pieces import PieceEncoder, cut_ids, special_ids
from voltide.llm.staging import read, slices, tokenizer_file

# The split rule of byte-level vocabularies: contractions, letters, digits, signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.int64(1) << 40
TEXT_BYTES = 1_000_000  # text encoded at a time, which takes some thirty times as much memory
LONG = 40  # bytes from which a word is merged with a heap; shorter ones are faster without
_NO_RULE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Vocabulary and merge rules of a byte-level tokenizer file."""

    def __init__(self, spec: str):
        model, letters = json.loads(spec)["model"], byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = special_ids(spec)
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for t, i in vocab.items():
            self.bytes_of[i] = raw(t)
        for t, i in self.special.items():
            self.bytes_of[i] = t.encode()
        self.single = [0] * 256
        for i in vocab.values():
            if len(self.bytes_of[i]) == 1:
                self.single[self.bytes_of[i][0]] = i
        self.born = np.full(size, -1, np.int64)  # rank of the rule that makes a token
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.rules[x, y] = rank, made
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, x, y
        # Rank and result as one number, which compares faster than a pair.
        self.steps = {pair: rank << 32 | made for pair, (rank, made) in self.rules.items()}
        keys = np.fromiter((x * size + y for x, y in self.rules), np.int64, len(self.rules))
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.fromiter((r for r, _ in self.rules.values()), np.int64, len(keys))[order]
        # Only tokens that the rules build out of their own bytes may be proposed.
        self.tokens = {w: i for i in vocab.values() if self.merge(w := self.bytes_of[i]) == [i]}
        self.longest = max(map(len, self.tokens), default=1)

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of a word: apply the earliest rule, leftmost first, until none fits."""
        if len(word) > LONG:
            return self.merge_long(word)
        ids, step = [self.single[b] for b in word], self.steps.get
        found = [step(p, _NO_RULE) for p in zip(ids, ids[1:])]
        while found and (rule := min(found)) < _NO_RULE:
            i = found.index(rule)
            ids[i] = made = rule & 0xFFFFFFFF
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = step((ids[i - 1], made), _NO_RULE)
            if i < len(found):
                found[i] = step((made, ids[i + 1]), _NO_RULE)
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """As ``merge``, with a heap of possible merges, so that time grows little faster than the word."""
        ids, rules, n = [self.single[b] for b in word], self.rules, len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(*rule, i) for i, p in enumerate(zip(ids, ids[1:])) if (rule := rules.get(p))]
        heapq.heapify(heap)
        while heap:
            rank, made, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] < 0 or rules.get((ids[i], ids[j])) != (rank, made):
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (rule := rules.get((ids[left], ids[after[left]]))):
                    heapq.heappush(heap, (*rule, left))
        return [t for t in ids if t >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Longest tokens from the left."""
        out, i, n, tokens, longest = [], 0, len(word), self.tokens, self.longest
        while i < n:
            j = min(n, i + longest)
            while (t := tokens.get(word[i:j])) is None:
                j -= 1
            out.append(t)
            i = j
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours survives encoding, for arrays of token ids.

        Walks back from the finished pair, undoing the later-born edge token each time.  A
        rule joining the two edge tokens of some moment would have fired if its rank comes
        before both edges were taken up by their parents; on a tie the left merge goes first.
        """
        a, b, size = a.astype(np.int64), b.astype(np.int64), len(self.born)
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(open_):
            key = a * size + b
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], NEVER)
            fires = (rank < until_a) & (rank <= until_b) & (rank < NEVER)
            good[open_[fires]] = False
            born_a, born_b = self.born[a], self.born[b]
            on = ~fires & (np.maximum(born_a, born_b) >= 0)
            open_, a, b, until_a, until_b, born_a, born_b = (x[on] for x in (open_, a, b, until_a, until_b, born_a, born_b))
            undo_a = born_a > born_b
            until_a, until_b = np.where(undo_a, born_a, until_a), np.where(undo_a, until_b, born_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Speculate on all words, verify all neighbours at once, merge only the failing words."""
        out = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter(chain.from_iterable(out), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(out)), sizes)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, back = np.unique(flat[inside] * len(self.born) + flat[inside + 1], return_inverse=True)
        bad = ~self.compatible(pairs // len(self.born), pairs % len(self.born))[back]
        for w in np.unique(word_of[inside[bad]]).tolist():
            out[w] = self.merge(words[w])
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [np.frombuffer(ids, "<u4").tolist() for ids in self.piece_ids(pieces)]

    def piece_ids(self, pieces: list[str], apart: bool = False) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit bytes, whether or not they stand ``apart``."""
        split = [[p] if p[:1] == " " and p[1:].isalpha() else WORDS.findall(p) for p in pieces]
        distinct = list({w for words in split for w in words})
        found = self.encode_words([w.encode() for w in distinct])
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(ends[-1]) if len(ends) else 0)
        ids = dict(zip(distinct, cut_ids(flat, ends)))
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that form no character become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, tuple[BytePairs, PieceEncoder]] = {}


def load(spec: str) -> tuple[BytePairs, PieceEncoder]:
    """The tokenizer of this process, built once and kept between tasks."""
    if spec not in _LOADED:
        _LOADED.clear()
        pairs = BytePairs(spec)
        _LOADED[spec] = pairs, PieceEncoder(pairs.piece_ids, pairs.special)
    return _LOADED[spec]


def encode_and_decode(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``ids`` (array of int) and ``decoded`` (the ids' text).

    ``spec`` is the content of a byte-level tokenizer file.  Whole texts are encoded; a null
    or empty text has no ids and decodes to the empty text.  Rows are kept one for one,
    repeated ones too; other columns are ignored, whatever their names.
    """
    kind = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces = load(spec)
        for batch in slices(batches, "text", TEXT_BYTES):
            found = pieces.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = np.frombuffer(b"".join(found), "<u4").astype(np.int32)
            flat, e = ids.tolist(), ends.tolist()
            texts = [pairs.decode(flat[i:j]) for i, j in zip(e, e[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind.simpleString()}, ids array<int>, decoded string").withColumnRenamed("key", key)


def bpe_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digest of each document's ids and decoded text, to compare tokenizer runs cheaply."""
    coded = encode_and_decode(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
