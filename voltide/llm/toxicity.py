"""Toxicity scores from weak supervision.

Many cheap voters look at a text: lexicons of whole words and of word beginnings, drawn from
labelled documents and graded by how much they lean to toxic ones, a general list of insults,
and patterns of angry writing.  A generative
model with one dependency per voter learns from all documents how accurate the voters are
and how much they repeat each other.  Its posterior labels train a linear classifier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.labelled import fit_linear, held_out, training_labels
from voltide.llm.shingles import mix, powers
from voltide.llm.staging import read, slices, staged

LABELS = 200_000  # labelled rows learned from, about, at most
CANDIDATES = 100_000  # word beginnings compared between toxic and clean rows, the most frequent first
EXAMPLES = 50_000  # rows of vote counts that train the linear classifier, about, at most
STEMS = (4, 5, 6, 7, 0)  # bytes of a word's beginning; 0 is the whole word
EVIDENCE = 18.0  # likelihood ratio statistic from which a beginning enters a lexicon
GRADES = (3, 30, 300)  # how many times more often it occurs in toxic rows, at least, in each lexicon
TEXT_BYTES = 1_000_000  # text hashed at a time, which takes up to a hundred times as much memory
THRESHOLD = 0.7  # score from which a document counts as toxic

# Common English insults.
INSULTS = "clown disgusting dumb fool garbage idiot jerk loser moron pathetic scum stupid trash ugly vermin worthless".split()

_LETTER = np.ones(256, bool)  # bytes beyond ASCII belong to letters
_LETTER[:128] = [chr(b).isalpha() for b in range(128)]

VOTERS = [*(f"lexicon_{n}" for n in STEMS), *(f"leaning_{n}" for n in GRADES[:-1]), "insults", "shouting", "symbols", "exclaiming"]


def stems(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the beginnings of all words, one row for each length in ``STEMS``, and each word's text.

    Words shorter than a length have the hash 0 there.
    """
    raw = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    letter = _LETTER[data]
    starts, ends = np.flatnonzero(~letter[:-1] & letter[1:]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    up, down = powers(len(data))
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)
    out = np.zeros((len(STEMS), len(starts)), np.uint64)
    for row, n in zip(out, STEMS):
        on = ends - starts >= n if n else slice(None)
        to = starts[on] + n if n else ends
        row[on] = mix((total[to - 1] - total[starts[on] - 1]) * down[starts[on]] + np.uint64(n))
    edges = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return out, np.searchsorted(edges, starts, side="right") - 1


def _known(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Whether each hash is in the sorted lexicon."""
    if not len(lexicon):
        return np.zeros(hashes.shape, bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes


def _once_a_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes without those that came before in the same text."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    return hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]]


def document_counts(rows: DataFrame, only: np.ndarray | None) -> DataFrame:
    """``stem, n``: in how many texts each word beginning occurs, of all or of those in ``only``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            found, text = stems(batch.column("text").to_pylist())
            each = [_once_a_text(row[k], text[k]) for row in found for k in [_known(row, only) if only is not None else row > 0]]
            stem, n = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), pa.array(n.astype(np.int64))], ["stem", "n"])

    return rows.select("text").mapInArrow(run, "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of word beginnings that are more frequent in toxic rows, and the grade of each.

    Labels may be wrong and insults quoted, so a beginning may occur in clean rows too; the
    label model finds out how far each grade can be trusted.  At most ``CANDIDATES``.
    """
    # Copies of one text are one piece of evidence.
    rows = docs.join(F.broadcast(labels), "doc_id").withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy", "label"])
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(3, toxic // 500)
    often = document_counts(rows.where("label = 1"), None).where(F.col("n") >= least).orderBy(F.desc("n"), "stem").limit(CANDIDATES).collect()
    if not often or not clean:
        return np.zeros(0, np.uint64), np.zeros(0, np.int8)
    stem = np.array([r.stem for r in often], np.int64).view(np.uint64)
    order = np.argsort(stem)
    stem, bad = stem[order], np.array([r.n for r in often], float)[order]
    good = np.zeros(len(stem))
    for r in document_counts(rows.where("label = 0"), stem).collect():
        good[np.searchsorted(stem, np.int64(r.stem).astype(np.uint64))] = r.n
    part = lambda seen, expected: np.where(seen > 0, 2 * seen * np.log(np.maximum(seen, 1) / expected), 0)
    share = (bad + good) / (toxic + clean)
    evidence = part(bad, toxic * share) + part(good, clean * share)
    grade = sum((bad / toxic >= ratio * good / clean).astype(np.int8) for ratio in GRADES)
    chosen = (evidence >= EVIDENCE) & (grade > 0)
    return stem[chosen], grade[chosen]


def grades(found: np.ndarray, lexicon: np.ndarray, grade: np.ndarray) -> np.ndarray:
    """The highest grade among the beginnings of each word; 0 if the lexicon has none of them."""
    best = np.zeros(found.shape[1], np.int8)
    for row in found if len(lexicon) else ():
        at = np.minimum(np.searchsorted(lexicon, row), len(lexicon) - 1)
        np.maximum(best, np.where(lexicon[at] == row, grade[at], 0), out=best)
    return best


def votes(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], *keep: str) -> DataFrame:
    """The columns ``keep`` and, for each voter, how often it found something in the whole text."""
    insults = np.sort(stems(INSULTS)[0][STEMS.index(0)])
    pure = lexicon[0][lexicon[1] == len(GRADES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, text = stems(texts)
            count = lambda hit: np.bincount(text[hit], minlength=len(texts)).astype(np.int64)
            best = grades(found, *lexicon)
            # Nearly pure beginnings vote by length, the words without one by their grade.
            columns = [count(_known(row, pure)) for row in found] + [count(best == k) for k in range(1, len(GRADES))] + [count(_known(found[STEMS.index(0)], insults))]
            signs = [sum(map(t.count, "#$%&*@")) for t in texts]
            columns += [np.array([int(t.isupper()) for t in texts]), np.array([int(n > len(t) / 20) for n, t in zip(signs, texts)]), np.array([t.count("!") for t in texts])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *(pa.array(c, pa.int64()) for c in columns)], [*keep, *VOTERS])

    read = keep if "text" in keep else (*keep, "text")
    return docs.select(*read).mapInArrow(run, ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{v} long" for v in VOTERS)]))


class LabelModel:
    """P(label) and P(vote | label, vote of one other voter), fitted by expectation-maximisation.

    ``fires`` has a row for each pattern of votes, ``seen`` its number of documents, and
    ``known`` the numbers of its documents that are labelled clean and toxic.
    """

    def __init__(self, fires: np.ndarray, seen: np.ndarray, known: np.ndarray, passes: int = 30):
        self.parent = [-1] * fires.shape[1]
        free = np.maximum(seen - known.sum(1), 0)
        weight = known + 1e-3
        # Voters that agree beyond what the label explains depend on each other.
        for j in range(1, fires.shape[1]):
            self.parent[j] = int(np.argmax([self._shared(fires, weight, i, j) for i in range(j)]))
        self._fit(fires, weight)
        for _ in range(passes):
            toxic = self.posterior(fires)
            self._fit(fires, known + free[:, None] * np.column_stack([1 - toxic, toxic]))

    @staticmethod
    def _shared(fires: np.ndarray, weight: np.ndarray, i: int, j: int) -> float:
        """Mutual information of two voters given the label."""
        total = 0.0
        for w in weight.T:
            joint = np.array([[w[(fires[:, i] == a) & (fires[:, j] == b)].sum() for b in (0, 1)] for a in (0, 1)]) + 1e-9
            total += (joint * np.log(joint * joint.sum() / (joint.sum(1)[:, None] * joint.sum(0)))).sum()
        return total

    def _fit(self, fires: np.ndarray, weight: np.ndarray) -> None:
        self.prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        self.rate = np.zeros((fires.shape[1], 2, 2))  # voter, vote of its parent, label
        for j, i in enumerate(self.parent):
            for a in (0, 1):
                on = fires[:, i] == a if i >= 0 else np.ones(len(fires), bool)
                self.rate[j, a] = (weight[on & (fires[:, j] == 1)].sum(0) + 0.1) / (weight[on].sum(0) + 0.2)

    def posterior(self, fires: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is toxic."""
        log = np.tile(np.log(self.prior), (len(fires), 1))
        for j, i in enumerate(self.parent):
            p = self.rate[j, fires[:, i] if i >= 0 else 0]
            log += np.log(np.where(fires[:, j, None] == 1, p, 1 - p))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def learn(docs: DataFrame, labels: DataFrame, column: str) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame, Column]:
    """The lexicon, the votes on each row of ``docs``, and the score as an expression over votes."""
    taught = training_labels(labels, column, LABELS)
    lexicon = learn_lexicon(docs.select("doc_id", "text"), taught)
    found = staged(votes(docs, lexicon, "doc_id"), "votes")

    fires = [(F.col(v) > 0).cast("int").alias(v) for v in VOTERS]
    patterns = found.join(F.broadcast(taught), "doc_id", "left").select(*fires, "label").groupBy(*VOTERS).agg(F.count("*").alias("seen"), F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
    table = np.array([list(r) for r in patterns.collect()], np.int64).reshape(-1, len(VOTERS) + 3)  # at most 2**11 patterns
    model = LabelModel(table[:, :-3], table[:, -3], table[:, -2:].astype(float))

    share = min(1.0, EXAMPLES / max(1, int(table[:, -3].sum())))
    some = found.where(~held_out() & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))).select(*VOTERS)
    counts = np.array([list(r) for r in some.collect()], np.int64).reshape(-1, len(VOTERS))
    features = np.column_stack([counts > 0, np.log1p(counts)])
    weights = fit_linear(features, model.posterior((counts > 0).astype(int))).tolist()
    terms = [F.lit(w) * (F.col(v) > 0).cast("double") for v, w in zip(VOTERS, weights)] + [F.lit(w) * F.log1p(F.col(v)) for v, w in zip(VOTERS, weights[len(VOTERS) :])]
    return lexicon, found, 1 / (1 + F.exp(-sum(terms, F.lit(weights[-1]))))


def score(docs: DataFrame, labels: DataFrame, column: str = "toxic") -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``held_out``, ``score`` and ``predicted``.

    ``labels`` (``doc_id`` and a 0/1 ``column``) is read outside the held-out third alone.
    Whole texts are scored; null and empty ones get the score of a text without any finding.
    Without toxic or without clean labels only the general voters speak.  Repeated rows stay
    repeated; other columns are ignored.
    """
    _, found, value = learn(docs, labels, column)
    return found.select("doc_id", held_out().alias("held_out"), value.alias("score"), (value >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, column: str = "toxic") -> DataFrame:
    """``docs`` without the rows whose text ``score`` rejects; rows without a text stay.

    Voters look at the texts a second time, which costs less than bringing decisions back to
    the rows: a join would send every text through a shuffle.
    """
    lexicon, _, value = learn(docs, labels, column)
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]  # voters have names too
    kept = votes(docs.toDF(*names), lexicon, *names).where(F.col("text").isNull() | (value < THRESHOLD))
    return kept.select(*names).toDF(*docs.columns)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, for filtering and for choosing a threshold on the held-out third."""
    return score(read(spark, root, "documents"), read(spark, root, "labels"))
