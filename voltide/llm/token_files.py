"""Compressed token files: canonical, length-limited Huffman codes over a corpus's token ids.

The files are Parquet rows in ascending document order, so Spark commits, ships and reads
them on any shared store.  Each row holds one document as a block that can be decoded alone:

* ``doc_id``; ``n``: its number of ids
* ``part``, ``start``: its range of documents, and the ids before it in that range
* ``checkpoints``: bit offset of every 512th id; ``payload``: the code words, most
  significant bit first, padded to whole 64-bit words

A second small table holds the code length of every id that occurs.  Canonical codes follow
from the lengths alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltide.llm.pieces import PieceEncoder, cut_ids, special_ids
from voltide.llm.staging import read, slices, staged, tokenizer_file
from voltide.session import scratch_path

LIMIT = 16  # longest code in bits, raised when the vocabulary needs more
EVERY = 512  # ids between two checkpoints
BYTES = {"text": 4_000_000, "ids": 8_000_000, "squeezed": 2_500_000}  # text or ids held at a time, by column
ZSTD = pa.Codec("zstd", compression_level=1)
JOINED = 50  # pieces given to the library as one text

_LOADED: dict[str, PieceEncoder] = {}


def load(spec: str) -> PieceEncoder:
    """The library's tokenizer behind this process's memory of pieces."""
    if spec not in _LOADED:
        _LOADED.clear()
        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        sizes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, i in tokenizer.get_vocab().items():
            sizes[i] = len(token)  # a letter of a byte-level token stands for one byte

        def encode(pieces: list[str], apart: bool) -> Iterator[bytes]:
            for i in range(0, len(pieces), 20_000):  # the library's results are far larger than the ids
                some = pieces[i : i + 20_000]
                yield from apart and joined(some) or alone(some)

        def alone(pieces: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        def joined(pieces: list[str]) -> list[bytes] | None:
            """Encode many pieces as one text, which takes half the time; None if ids don't end where pieces do."""
            texts = ["".join(pieces[i : i + JOINED]) for i in range(0, len(pieces), JOINED)]
            ids = np.concatenate([np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            reached, ends = np.cumsum(sizes[ids]), np.cumsum([len(p.encode()) for p in pieces])
            last = np.searchsorted(reached, ends)
            if reached[-1] != ends[-1] or (reached[last] != ends).any():
                return None
            return cut_ids(ids, last + 1)

        _LOADED[spec] = PieceEncoder(encode, special_ids(spec))
    return _LOADED[spec]


def squeeze(ids: bytes) -> bytes:
    """``ids`` compressed, behind their length."""
    return len(ids).to_bytes(8, "little") + ZSTD.compress(ids, asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def encode(docs: DataFrame, spec: str, end_id: int | None, key: str = "doc_id", text: str = "text", squeezed: bool = False) -> DataFrame:
    """Per row: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit), ending in ``end_id``.

    With ``squeezed``, the ids are in a column of that name, compressed: what is only written
    to token files takes less disk while it is put in order.
    """
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(spec)
        for batch in slices(batches, "text", BYTES["text"]):
            found = [ids + end for ids in pieces.encode(batch.column("text").to_pylist())]
            found = map(squeeze, found) if squeezed else found
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", name])

    kind, name = docs.schema[key].dataType.simpleString(), "squeezed" if squeezed else "ids"
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, {name} binary")


def id_counts(coded: DataFrame) -> DataFrame:
    """How often each id occurs in all rows of ``coded``, summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, name, BYTES[name]):
            found = batch.column(0).to_pylist()
            n = np.bincount(np.frombuffer(b"".join(map(unsqueeze, found) if name == "squeezed" else found), "<u4"))
            total = np.pad(total, (0, max(0, len(n) - len(total))))
            total[: len(n)] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    name = coded.columns[1]
    return coded.select(name).mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of each symbol under a length limit, by package-merge.

    ``counts`` are positive.  A single symbol gets one bit; the limit is raised where it
    could not tell all symbols apart.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    limit = max(limit, int(np.ceil(np.log2(n))))
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        merged = merged[rank]
        levels.append(rank < n)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:take].sum())
        lengths[:taken] += 1
        take = 2 * (take - taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of the ids that occur, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order]
        self.width = int(lengths.max(initial=1))
        spans = np.int64(1) << (self.width - lengths)
        starts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.bits[ids] = (starts >> (self.width - lengths)).astype(np.uint64), lengths
        pad = (1 << self.width) - int(spans.sum())
        self.symbol = np.append(np.repeat(ids, spans), np.zeros(pad, np.int64)).astype(np.uint32)
        self.step = np.append(np.repeat(lengths, spans), np.ones(pad, np.int64)).astype(np.int64)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code words of ``ids`` as one bit string, and the bit offset of every 512th id."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        words = np.zeros(int(ends[-1] if len(ends) else 0) // 64 + 2, np.uint64)
        if len(ids):
            word, over = at >> 6, (at & 63) + bits - 64
            code, cross = self.code[ids], over > 0
            up = np.where(cross, 0, -over).astype(np.uint64)
            here = np.where(cross, code >> np.maximum(over, 0).astype(np.uint64), code << up)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            words[word[first]] = np.bitwise_or.reduceat(here, first)
            words[word[cross] + 1] |= code[cross] << (64 - over[cross]).astype(np.uint64)
        return words.astype(">u8").tobytes(), at[::EVERY]

    def unpack(self, payloads: list[bytes], checkpoints: list[list[int]], sizes: list[int]) -> np.ndarray:
        """The ids of several blocks, one after the other.

        The stretches behind all checkpoints advance together, one id a step.
        """
        words = np.frombuffer(b"".join(payloads), ">u8").astype(np.uint64)
        lanes = np.fromiter(map(len, checkpoints), np.int64, len(checkpoints))
        bases = np.cumsum([0, *(8 * len(p) for p in payloads)])[:-1]
        at = np.fromiter((x for marks in checkpoints for x in marks), np.int64, int(lanes.sum())) + np.repeat(bases, lanes)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        left = np.minimum(np.repeat(np.asarray(sizes, np.int64), lanes) - EVERY * nth, EVERY)
        out = np.zeros(int(left.sum()), np.uint32)
        to, order = np.cumsum(left) - left, np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        active = len(left) - np.searchsorted(left[::-1], np.arange(left[0] if len(left) else 0), side="right")
        for i, n in enumerate(active.tolist()):
            at, off = at[:n], (at[:n] & 63).astype(np.uint64)
            word = at >> 6
            window = (words[word] << off) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - off))
            code = (window >> np.uint64(64 - self.width)).astype(np.int64)
            out[to[:n] + i] = self.symbol[code]
            at = at + self.step[code]
        return out


def write_tokens(coded: DataFrame, path: str) -> None:
    """Write staged rows of ``encode`` as token files: ``codes`` and ``blocks`` below ``path``.

    The code table is collected: it has at most one row per id of the vocabulary.
    """
    spark, kind, name = coded.sparkSession, coded.schema["doc_id"].dataType.simpleString(), coded.columns[1]
    found = id_counts(coded).collect()
    ids = np.array([r.id for r in found], np.int64)
    lengths = code_lengths(np.array([r.n for r in found], np.int64))
    rows = list(zip(ids.tolist(), lengths.tolist()))
    spark.createDataFrame(rows, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, part, start = Codebook(ids, lengths), TaskContext.get().partitionId(), 0
        for batch in slices(batches, name, BYTES[name]):
            found = batch.column(name).to_pylist()
            rows = [np.frombuffer(x, "<u4") for x in (map(unsqueeze, found) if name == "squeezed" else found)]
            packed = [book.pack(x) for x in rows]
            sizes = [len(x) for x in rows]
            *starts, start = np.cumsum([start, *sizes]).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int64()), pa.array(starts, pa.int64()), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([m for _, m in packed], pa.list_(pa.int64())), pa.array([p for p, _ in packed], pa.binary())],
                ["part", "start", "doc_id", "n", "checkpoints", "payload"],
            )

    # Rows are packed once they are in order: Spark reads what it sorts twice, to find the ranges.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = coded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", name)
    packed = ordered.mapInArrow(pack, f"part long, start long, doc_id {kind}, n long, checkpoints array<long>, payload binary")
    packed.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most one row per id of the vocabulary
    ids, lengths = np.array([r.id for r in codes], np.int64), np.array([r.bits for r in codes], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in slices(batches, "payload", 2_000_000):
            sizes = batch.column("n").to_pylist()
            flat = book.unpack(batch.column("payload").to_pylist(), batch.column("checkpoints").to_pylist(), sizes)
            cuts = np.cumsum([0, *sizes]).tolist()
            found = [flat[i:j].astype("<u4").tobytes() for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "start", "doc_id", "n")), pa.array(found, pa.binary())], ["part", "start", "doc_id", "n_tokens", "ids"])

    kind = blocks.schema["doc_id"].dataType.simpleString()
    decoded = blocks.mapInArrow(run, f"part long, start long, doc_id {kind}, n_tokens long, ids binary")
    # One row per range of documents: as many as the files had write tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return decoded.join(F.broadcast(ranges), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file_digest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode the documents into token files and return each one's place, size and checksum,
    computed from the files as read back."""
    coded = encode(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder), end_id=2, squeezed=True)
    path = scratch_path(spark, "tokens")
    write_tokens(staged(coded, "ids"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
