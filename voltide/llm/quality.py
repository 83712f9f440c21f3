"""Document quality from a byte-level convolutional network, trained and run in numpy.

Filters slide over every byte of a text.  Their responses are max-pooled over overlapping
chunks that cover the whole document, and the mean and the extremes of the chunks feed one
logistic unit.  Besides its value, each byte tells the filters whether it continues a
repetition, which no filter of a few bytes could see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.labelled import held_out, training_labels
from voltide.llm.staging import read, slices

LABELS = 3_000  # labelled documents the network is trained on, about, at most
EXCERPT = 2_048  # bytes of a training document in one pass, taken at a random place
PASSES = 8
HALF = 256  # a chunk is two halves; neighbouring chunks share one
WIDTH, FILTERS, KINDS = 5, 12, 24  # bytes under a filter, filters, kinds of bytes told apart
LAGS = range(2, 25)  # distances at which a repetition is looked for
THRESHOLD = 0.5


def byte_kinds() -> np.ndarray:
    """Kind of each byte: single signs that structure text, and classes for the rest."""
    kinds = np.full(256, 2, np.int64)  # letters beyond ASCII
    for b in range(128):
        c = chr(b)
        kinds[b] = 3 if c.isupper() else 4 if c.isdigit() else 5 if c in "aeiou" else 6 if c.isalpha() else 7 if b < 32 else 8
    for i, c in enumerate(" .,|!#$%&*?\n"):
        kinds[ord(c)] = 9 + i
    return kinds


_KINDS = byte_kinds()


def symbols(data: np.ndarray) -> np.ndarray:
    """Kind of each byte, shifted by ``KINDS`` where the last six bytes repeat earlier ones."""
    repeats = np.zeros(len(data), bool)
    for lag in LAGS:
        same = data[lag:] == data[:-lag]
        run = same[5:] & same[4:-1] & same[3:-2] & same[2:-3] & same[1:-4] & same[:-5] if len(same) > 5 else same[:0]
        repeats[lag + 5 :] |= run
    return _KINDS[data] + KINDS * repeats


class ByteNetwork:
    """One layer of filters, pooling over chunks, and a logistic unit."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 2 * KINDS, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = np.zeros(3 * FILTERS + 1, np.float32)

    def responses(self, kinds: np.ndarray) -> np.ndarray:
        """Filter values at every byte; ends are padded with kind 0."""
        padded = np.pad(kinds, (WIDTH // 2, WIDTH - 1 - WIDTH // 2))
        total = self.filters[0][padded[: len(kinds)]]
        for k in range(1, WIDTH):
            total += self.filters[k][padded[k : k + len(kinds)]]
        return total + self.bias

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of a text, the byte behind each chunk's maximum, and the maxima."""
        kinds = symbols(data)
        values = self.responses(kinds)
        halves = np.arange(0, len(data), HALF)
        ends = np.append(halves[1:], len(data))
        best = np.stack([a + values[a:b].argmax(0) for a, b in zip(halves, ends)])
        if len(best) > 1:
            left, right = best[:-1], best[1:]
            columns = np.arange(FILTERS)
            best = np.where(values[left, columns] >= values[right, columns], left, right)
        top = np.tanh(values[best, np.arange(FILTERS)])
        return np.concatenate([top.mean(0), top.max(0), top.min(0), [1]]), best, top

    def probability(self, text: bytes) -> float:
        if not text:
            return self._squash(float(self.out[-1]))
        return self._squash(float(self._features(np.frombuffer(text, np.uint8)) @ self.out))

    def _features(self, data: np.ndarray) -> np.ndarray:
        """As ``pooled``, for texts of any length in bounded memory, without positions."""
        halves, step = [], HALF * 256
        lead = WIDTH + LAGS[-1] + 5  # a symbol depends on the bytes before it
        for at in range(0, len(data), step):
            low, high = max(0, at - lead), min(len(data), at + step + WIDTH)
            values = self.responses(symbols(data[low:high]))[at - low : min(at + step, len(data)) - low]
            halves.append(np.maximum.reduceat(values, np.arange(0, len(values), HALF)))
        top = np.concatenate(halves)
        top = np.tanh(np.maximum(top[:-1], top[1:]) if len(top) > 1 else top)
        return np.concatenate([top.mean(0), top.max(0), top.min(0), [1]])

    @staticmethod
    def _squash(x: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: int = PASSES, seed: int = 1) -> ByteNetwork:
        """Train with Adam on random excerpts, both classes weighing the same."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.02, 0.98)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (self.filters, self.bias, self.out)]
        step, batch = 0, 32
        for turn in range(passes):
            order = rng.permutation(len(texts))
            rate = 0.02 * (1 - turn / passes) + 0.001
            for at in range(0, len(order), batch):
                grads = [np.zeros_like(p) for p, _, _ in state]
                for i in order[at : at + batch]:
                    self._backward(texts[i], labels[i], weight[i] / batch, grads, rng)
                step += 1
                for (p, m, v), g in zip(state, grads):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self

    def _backward(self, text: bytes, label: float, weight: float, grads: list[np.ndarray], rng: np.random.Generator) -> None:
        at = int(rng.integers(0, max(1, len(text) - EXCERPT + 1)))
        data = np.frombuffer(text[at : at + EXCERPT], np.uint8)
        if not len(data):
            grads[2][-1] += weight * (self._squash(float(self.out[-1])) - label)
            return
        features, best, top = self.pooled(data)
        error = weight * (self._squash(float(features @ self.out)) - label)
        grads[2] += error * features
        mean, high, low = self.out[:-1].reshape(3, FILTERS)
        back = np.tile(mean / len(top), (len(top), 1))
        columns = np.arange(FILTERS)
        back[top.argmax(0), columns] += high
        back[top.argmin(0), columns] += low
        back *= error * (1 - top**2)
        grads[1] += back.sum(0)
        padded = np.pad(symbols(data), (WIDTH // 2, WIDTH - 1 - WIDTH // 2))
        for k in range(WIDTH):
            np.add.at(grads[0][k], (padded[best + k], columns[None, :]), back)


def train(docs: DataFrame, labels: DataFrame, column: str) -> ByteNetwork:
    """A network fitted on a bounded number of labelled documents, from excerpts spread over each."""
    taught = training_labels(labels, column, LABELS)
    most = 8 * EXCERPT

    # A long text gives eight excerpts, spread evenly from its first to its last characters.
    length, cut = F.length("text"), EXCERPT
    parts = [F.substring("text", (F.lit(1) + F.floor((length - cut) * k / 7)).cast("int"), F.lit(cut)) for k in range(8)]
    excerpt = F.when(length <= most, F.col("text")).otherwise(F.concat(*parts))
    rows = docs.join(F.broadcast(taught), "doc_id").select("doc_id", "label", F.coalesce(excerpt, F.lit("")).alias("text")).toPandas().sort_values(["doc_id", "text"])
    return ByteNetwork().fit([t.encode() for t in rows["text"]], rows["label"].to_numpy(float)) if len(rows) else ByteNetwork()


def score(docs: DataFrame, labels: DataFrame, column: str = "quality") -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``held_out``, ``score`` and ``predicted``.

    ``labels`` (``doc_id`` and a 0/1 ``column``) is read outside the held-out third alone.
    Every byte of a text counts.  Null and empty texts get the score of a text without
    content; without any labels all scores are 0.5.  Repeated rows stay repeated; other
    columns are ignored.
    """
    network = train(docs.select("doc_id", "text"), labels, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = [network.probability((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, for filtering and for choosing a threshold on the held-out third."""
    return score(read(spark, root, "documents"), read(spark, root, "labels"))
