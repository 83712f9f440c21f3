"""Masked pseudo-likelihood: how well each word of a text fits between its neighbours.

A small network sees the two words before and the two after a place and predicts the word
that stands there.  The log-probabilities of all words of a document add up to its score.
The network sees words as buckets of hashes and predicts a class of buckets.  A word's
probability is that of its class times the word's own share in the class: every distinct word
is counted in the corpus, so that rare words stay rare however many share their bucket.
Frequent buckets are classes of their own.

Training is data-parallel: every task trains a copy on its documents, and the copies are
averaged, weighted by the words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.shingles import word_hashes
from voltide.llm.staging import read, slices, staged

BUCKETS = 8_192
CLASSES, FREQUENT = 128, 96  # classes, and those of them that hold a single frequent bucket
COMMON = 1_000_000  # words that make up at least this fraction of the corpus are held by every task
HIDDEN = 24
PLACES = (-2, -1, 1, 2)  # neighbours that the network sees
ROUNDS = 2  # times that the copies are averaged
STRIDE = ROUNDS  # each round trains on another share of the words, all rounds together on every word
STEP = 2_048  # words predicted at a time
SLOTS = 16  # parts in which the copies are averaged


def bucketed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and ``hashes``: the buckets of all words of each text, two bytes a
    word, and their whole hashes, eight bytes a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = word_hashes(batch.column("text").to_pylist())
            data = (words % np.uint64(BUCKETS)).astype(np.uint16)
            parts = [pa.array([part.tobytes() for part in np.split(x, np.cumsum(counts)[:-1])], pa.binary()) for x in (data, words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *parts], ["doc_id", "words", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, words binary, hashes binary")


def bucket_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words with gaps between the texts, the places of the words, and their text."""
    words = np.frombuffer(b"".join(texts), np.uint16)
    text = np.repeat(np.arange(len(texts)), [len(t) // 2 for t in texts])
    at = np.arange(len(words)) + 2 * (text + 1)
    row = np.full(len(words) + 2 * (len(texts) + 1), BUCKETS, np.int64)  # the gap has a bucket of its own
    row[at] = words
    return row, at, text


class WindowNetwork:
    """Embeddings for each neighbour's place, a hidden layer, and a softmax over classes."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        counts = counts + 0.5  # no bucket is impossible
        order = np.argsort(-counts, kind="stable")
        self.group = FREQUENT + np.arange(BUCKETS) % (CLASSES - FREQUENT)
        self.group[order[:FREQUENT]] = np.arange(FREQUENT)
        total = np.bincount(self.group, counts, CLASSES)
        self.size = np.log(total)
        rng = np.random.default_rng(seed)
        self.embed = rng.normal(0, 0.1, (len(PLACES), BUCKETS + 1, HIDDEN)).astype(np.float32)
        self.out = rng.normal(0, 0.1, (HIDDEN + 1, CLASSES)).astype(np.float32)
        self.out[-1] = np.log(total / total.sum())

    def predict(self, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class scores for the words at ``at``; the best class scores 0."""
        hidden = sum(table.take(row[at + p], 0) for p, table in zip(PLACES, self.embed))
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.out[:-1]
        scores += self.out[-1]
        scores -= scores.max(1, keepdims=True)
        return hidden, scores

    def log_probabilities(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For the words at ``at``, the log-probability of an occurrence of the word's class;
        the logarithm of the word's own count is still to be added."""
        found = np.empty(len(at))
        for i in range(0, len(at), STEP):
            now = at[i : i + STEP]
            words = row[now]
            _, scores = self.predict(row, now)
            own = scores[np.arange(len(now)), self.group[words]]
            np.exp(scores, out=scores)
            found[i : i + STEP] = own - np.log(scores.sum(1)) - self.size[self.group[words]]
        return found

    def train(self, batches: Iterator[list[bytes]], turn: int, rate: float = 0.1) -> int:
        """One pass with Adagrad over the words of this turn; the number of words learned from."""
        seen, power, power_out = 0, np.full(self.embed.shape[:2], 1e-3, np.float32), np.full(self.out.shape, 1e-3, np.float32)
        columns = np.arange(HIDDEN)
        self.embed = self.embed.view(np.float32)  # np.add.at is slow unless the type is numpy's own object, not an unpickled one
        for texts in batches:
            row, at, _ = bucket_rows(texts)
            at = at[turn % STRIDE :: STRIDE]
            for i in range(0, len(at), STEP):
                now = at[i : i + STEP]
                hidden, error = self.predict(row, now)
                np.exp(error, out=error)
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(now)), self.group[row[now]]] -= 1
                back = (error @ self.out[:-1].T) * (1 - hidden**2)
                grad = np.vstack([hidden.T @ error, error.sum(0)]) / len(now)
                power_out += grad**2
                self.out -= rate * grad / np.sqrt(power_out)
                size = (back**2).mean(1)
                back *= -rate
                for p, table, held in zip(PLACES, self.embed, power):
                    near = row[now + p]
                    np.add.at(held, near, size)
                    # Flat places: numpy adds at those several times faster than at whole rows.
                    np.add.at(table.reshape(-1), (near[:, None] * HIDDEN + columns).ravel(), (back / np.sqrt(held[near])[:, None]).ravel())
                seen += len(now)
        return seen


def word_counts(hashed: DataFrame) -> DataFrame:
    """``word, n``: how often each distinct word occurs in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "hashes"):
            words, n = np.unique(np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])

    return hashed.select("hashes").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bucket_counts(words: DataFrame) -> np.ndarray:
    """Words of the whole corpus in each bucket."""
    counts = np.zeros(BUCKETS)
    for r in words.groupBy(F.col("word").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def average(copies: pa.Table) -> pa.Table:
    """Mean of the parts of several copies, weighted by the words they saw."""
    seen = copies["seen"].to_numpy().astype(float)
    total = sum(n * np.frombuffer(v, np.float32) for n, v in zip(seen, copies["part"].to_pylist()))
    return pa.table([copies["slot"][:1], copies["lot"][:1], pa.array([int(seen.sum())]), pa.array([(total / seen.sum()).astype(np.float32).tobytes()], pa.binary())], ["slot", "lot", "seen", "part"])


def fit(hashed: DataFrame, counts: np.ndarray) -> WindowNetwork:
    """A network trained on all documents, given as buckets of their words."""
    network = WindowNetwork(counts)
    columns = "slot long, lot long, seen long, part binary"
    for turn in range(ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], network=network, turn=turn) -> Iterator[pa.RecordBatch]:
            seen = network.train((b.column("words").to_pylist() for b in slices(batches, "words")), turn)
            if seen:
                flat = np.concatenate([network.embed.ravel(), network.out.ravel()])
                lot = int(np.random.default_rng(seen).integers(0, 64))
                for slot, part in enumerate(np.array_split(flat, SLOTS)):
                    yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([lot]), pa.array([seen]), pa.array([part.tobytes()], pa.binary())], ["slot", "lot", "seen", "part"])

        # In lots first, so that no task ever gathers a part of all copies.
        copies = hashed.select("words").mapInArrow(lambda batches, run=run: run(batches), columns)
        lots = copies.groupBy("slot", "lot").applyInArrow(average, columns)
        parts = staged(lots.groupBy("slot").applyInArrow(average, columns), "network").orderBy("slot").collect()
        if parts:
            flat = np.concatenate([np.frombuffer(r.part, np.float32) for r in parts])
            network.embed, network.out = flat[: network.embed.size].reshape(network.embed.shape).copy(), flat[network.embed.size :].reshape(network.out.shape).copy()
    return network


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_tokens``, ``log_prob`` and ``mean_log_prob``.

    ``log_prob`` sums the natural log-probabilities of all words of the whole text, each given
    its neighbours on both sides.  Null, empty and blank texts have no words, a sum of 0 and
    no mean.  Repeated rows stay repeated; other columns are ignored.
    """
    hashed = staged(bucketed(docs).withColumn("_row", F.monotonically_increasing_id()), "words")  # read several times
    words = staged(word_counts(hashed), "counts")
    buckets = bucket_counts(words)
    network = fit(hashed, buckets)
    # Frequent words are counted where they are met, all others by a join.
    common = words.where(F.col("n") * COMMON >= int(buckets.sum())).orderBy("word").toArrow()
    known, logs = common["word"].to_numpy(), np.log(common["n"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "hashes"):
            row, at, text = bucket_rows(batch.column("words").to_pylist())
            own = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64)
            value, rare = network.log_probabilities(row, at), np.ones(len(own), bool)
            if len(known):
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                rare = known[place] != own
                value += np.where(rare, 0, logs[place])
            total = np.bincount(text, value, batch.num_rows).astype(float)
            ends = np.cumsum(np.bincount(text[rare], minlength=batch.num_rows))
            others = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(own[rare]))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("doc_id"), pa.array(np.bincount(text, minlength=batch.num_rows)), pa.array(total, pa.float64()), others], ["_row", "doc_id", "n_tokens", "log_prob", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(hashed.mapInArrow(run, f"_row long, doc_id {kind}, n_tokens long, log_prob double, rare array<long>"), "scores")
    rare = scored.select("_row", F.explode("rare").alias("word")).join(words, "word").groupBy("_row").agg(F.sum(F.log("n")).alias("more"))
    whole = scored.join(rare, "_row", "left").select("doc_id", "n_tokens", (F.col("log_prob") + F.coalesce("more", F.lit(0.0))).alias("log_prob"))
    return whole.withColumn("mean_log_prob", F.when(F.col("n_tokens") > 0, F.col("log_prob") / F.col("n_tokens")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fluency of every document under a model of the corpus itself, to find odd or garbled texts."""
    return pseudo_likelihood(read(spark, root, "documents"))
