"""Groups of near-identical documents by exact Jaccard similarity of word shingles.

Shingles are hashed into groups, and a document becomes the vector of its group counts.
The summed minima of two vectors bound the shingles that their documents can share, and
the upper corner of a box of vectors bounds them for the whole box.  An R-tree over these
vectors finds every partner that may reach the threshold; survivors are compared exactly.

One tree over a large corpus would send each document to most of its leaves.  The trees are
therefore built over neighbourhoods that provably hold both sides of every link:

* Two linked documents differ in at most ``r`` shingles.  Cut the hash range into ``m > r``
  segments, and at least ``m - r`` segments agree exactly.  Documents with an equal segment
  meet by its hash; chains of such meetings are the neighbourhoods.
* A phrase that many documents quote makes a few of their segments equal, and would chain
  strangers into one neighbourhood that grows with the corpus.  Linked documents share ``k``
  segments at least, so they still meet if each leaves out the ``k - 1`` most frequent ones.
* Segments with few shingles would bring strangers together through a common phrase.  They
  are left out while fewer than ``m - r`` of a document's segments are that thin, which keeps
  an agreeing full one; other documents are cut anew with another hash.
* ``m`` depends on a size band, and a document also joins the bands of larger partners.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.components import components
from voltide.llm.shingles import mix, shingle_sets
from voltide.llm.staging import few, read, release_shuffles, slices, staged

RECUTS = 16  # new hashes tried before thin segments are used as well
DIMS = 256  # groups of shingles, the coordinates of a vector
LEAF = 16  # children of a tree node
TEXT_BYTES = 2_000_000  # text hashed at a time, which takes some forty times as much memory
BLOCK_CHARS = 8_000_000  # text in one tree; larger neighbourhoods are joined block by block
PASSES = 2  # shares of the segment keys shuffled one after the other, each on the disk by itself


@lru_cache(4096)
def bands(n: int, percent: int) -> tuple[tuple[int, int, int, int], ...]:
    """(band, segments, allowed thin segments, thin below) for each band where a document of
    ``n`` shingles may meet a partner at least as large."""
    out, top, low = [], 0, 1
    while low * percent <= 100 * n:
        top = max(low, low * 5 // 4)
        differ = 2 * top * (100 - percent) // (100 + percent)
        if top >= n and differ:
            out.append((top, *_segments(max(1, low * percent // 100), differ)))
        low = top + 1
    return tuple(out)


@lru_cache(4096)
def _segments(least: int, differ: int) -> tuple[int, int, int]:
    """Segment count, thin segments allowed and the size below which one is thin, so that a
    document of ``least`` shingles, the smallest in its band, mostly has few enough thin ones."""
    for thin in (2, 1):
        spare = {}
        for m in range(differ + 1, 2 * differ + 6):
            mean = least / m  # counts are close to Poisson
            share = np.exp(-mean) * sum((1, mean)[:thin])
            spare[m] = (m - differ - 0.5 - m * share) / np.sqrt(m * share * (1 - share) + 1e-9)
        m = next((m for m, x in spare.items() if x >= 1.5), max(spare, key=spare.get))
        if spare[m] >= 0.5 or thin == 1:
            return m, m - differ - 1, thin


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments by which a document meets all documents it may link with.

    With each comes its ``cut``: band and hash in the upper 32 bits, and below them how many
    segments of this cut the document shares with any partner that it has to meet there.
    """
    found, cuts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

    def add(keys: np.ndarray, place: int, shared: int) -> None:
        found.append(keys)
        cuts.append(np.full(len(keys), (place & 0x7FFFFFFF) << 32 | shared, np.int64))

    for band, m, allowed, thin in bands(len(shingles), percent):
        for cut in range(RECUTS + 1):
            h = shingles if not cut else np.sort(mix(shingles ^ np.uint64(cut)))
            segment = ((h >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            sizes = np.diff(np.append(first, len(h)))
            full = sizes >= thin
            place = band << 8 | cut
            tag = mix(np.array([place], np.uint64))
            keys = mix(np.add.reduceat(mix(h), first) ^ mix(segment[first] ^ tag))
            spare = allowed - (m - int(full.sum()))
            # Whoever is cut anew only meets documents here that are not, and these know how much is shared.
            add(keys[full], place, max(0, spare) + 1)
            if spare >= 0:
                break
        else:  # thin in every cut: meet by the thin and the empty segments too
            add(keys[~full], place, 1)
            add(mix(np.setdiff1d(np.arange(m, dtype=np.uint64), segment) ^ tag), place, 1)
    return np.concatenate(found), np.concatenate(cuts)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``n`` shingles and their set's fingerprint (``s1``, ``s2``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            a, b = np.array([fingerprint(s) for s in sets], np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b)], ["doc_id", "n", "s1", "s2"])

    return docs.mapInArrow(run, "doc_id long, n long, s1 long, s2 long")


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    return int(shingles.sum(dtype=np.uint64)), int(mix(shingles ^ np.uint64(77)).sum(dtype=np.uint64))


def keyed(docs: DataFrame, words: int, percent: int, share: int = 0, shares: int = 1) -> DataFrame:
    """``doc_id, key, cut`` for each segment by which a document may meet others.

    Of ``shares`` parts of all possible keys, only those in part ``share`` are returned.
    A set already met by the task has no keys again, which thins out large groups of copies
    before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in slices(batches, "text", TEXT_BYTES):
            rows, keys, cuts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, s in enumerate(shingle_sets(batch.column("text").to_pylist(), words)):
                mark = fingerprint(s)
                if mark not in seen:
                    key, cut = segment_keys(s, percent)
                    on = key % np.uint64(shares) == share
                    keys.append(key[on])
                    cuts.append(cut[on])
                    rows.append((row, len(keys[-1])))
                if len(seen) < 500_000:
                    seen.add(mark)
            of = np.repeat(*np.array(rows, np.int64).reshape(-1, 2).T)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of)), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(cuts))], ["doc_id", "key", "cut"])

    return docs.mapInArrow(run, "doc_id long, key long, cut long")


def meetings(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: edges that connect all documents which may link.

    There are hundreds of keys for each document, so they go straight into the shuffle, a share
    at a time, and only those that several documents have are stored.
    """
    parts = []
    for share in range(PASSES):
        keys = keyed(docs, words, percent, share, PASSES).withColumn("holders", F.count("*").over(Window.partitionBy("key")))
        parts.append(staged(keys.where("holders > 1"), "shared"))
        del keys
        release_shuffles(docs.sparkSession)
    frequent = Window.partitionBy("doc_id", "cut").orderBy(F.desc("holders"), "key")
    rare = reduce(DataFrame.union, parts).withColumn("place", F.row_number().over(frequent)).where("place >= (cut & 4294967295)")
    # Whoever shares a segment meets the first document that has it.
    lowest = F.min("doc_id").over(Window.partitionBy("key"))
    return staged(rare.select(F.col("doc_id").alias("a"), lowest.alias("b")).where("a > b").distinct(), "met")


class CountTree:
    """R-tree over count vectors; each node keeps the upper corner and the smallest set of its box."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        points = np.zeros((len(sets), DIMS), np.int32)
        for row, s in zip(points, sets):
            row += np.bincount((s & np.uint64(DIMS - 1)).astype(np.int64), minlength=DIMS).astype(np.int32)
        self.points = points
        # Neighbours in size, then in the coarse shape of the vector, share a leaf.
        shape = points.reshape(len(sets), 4, -1).sum(2)
        self.order = np.lexsort((shape[:, 1], shape[:, 0], self.sizes))
        self.levels = [(points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            upper, least = self.levels[-1]
            cuts = np.arange(0, len(upper), LEAF)
            self.levels.append((np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, vector: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions of the sets whose bound reaches the threshold with a set of ``size``."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            shared = np.minimum(upper[at], vector).sum(1)
            at = at[(100 + percent) * shared >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of ``left``, or those of ``left`` with ``right``, as
    positions in ``left + right``.  Sets that are connected already are not compared again."""
    sets = left + (right or [])
    tree, shift = CountTree(right or left), len(left) if right else 0
    group, found = np.arange(len(sets)), []
    vectors = CountTree(left).points if right else tree.points
    for i, s in enumerate(left):
        near = tree.search(vectors[i], len(s), percent) + shift
        near = near[group[near] != group[i]]
        while len(near):
            j, near = int(near[0]), near[1:]
            shared = len(np.intersect1d(s, sets[j], assume_unique=True))
            if shared and 100 * shared >= percent * (len(s) + len(sets[j]) - shared):
                found.append((i, j))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` long, ``text``): ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  Words are cut at ASCII white space, A-Z in lower case.  A text with fewer words
    has one shingle, the whole sequence; a null, empty or blank text has none and stands alone.
    Repeated rows stay repeated.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = meetings(docs, words, percent)
    sets = staged(describe(docs, words), "sets")
    same = sets.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("first"))
    members = staged(sets.where("n > 0").select("doc_id", "n", "s1", "s2").join(same, ["n", "s1", "s2"]).select("doc_id", "n", "first"), "members").distinct()
    first = members.select(F.col("doc_id"), "first")
    met = met.join(first.toDF("a", "a1"), "a").join(first.toDF("b", "b1"), "b").select(F.col("a1").alias("a"), F.col("b1").alias("b"))
    hoods = components(met).join(members.select(F.col("doc_id").alias("id"), "n"), "id")
    linked = staged(verified(docs, hoods, words, percent), "links")
    release_shuffles(docs.sparkSession)
    groups = components(linked).toDF("first", "linked")
    found = members.join(groups, "first", "left").select("doc_id", F.coalesce("linked", "first").alias("component_id")).distinct()
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def verified(docs: DataFrame, hoods: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` inside the neighbourhoods ``hoods`` (``id``, ``component``, ``n`` shingles), one tree each.

    A neighbourhood with more text than one tree should hold is dealt into blocks of about
    equal set sizes.  Every pair of blocks whose sizes allow a link is joined by a task of its own.
    """
    hoods = staged(hoods, "hoods")
    texts = staged(docs.join(few(hoods.withColumnRenamed("id", "doc_id")), "doc_id"), "texts")
    release_shuffles(docs.sparkSession)
    # The larger of two linked sets has at most 100 / percent times the size of the smaller one,
    # so that their levels differ by one at most.
    level = F.floor(F.log("n") / F.lit(np.log(100.001 / min(percent, 99))))
    chars = texts.groupBy("component", level.alias("level")).agg(F.sum(F.length("text")).alias("chars"))
    whole = chars.groupBy("component").agg((F.sum("chars") <= BLOCK_CHARS).alias("whole"))
    blocks = chars.join(whole, "component").groupBy("component", F.when(F.col("whole"), 0).otherwise(F.col("level")).alias("level"), "whole").agg(F.ceil(F.sum("chars") / F.lit(BLOCK_CHARS)).alias("blocks"))
    blocks = staged(blocks, "blocks")
    near = blocks.select("component", F.col("level").alias("to"), F.col("blocks").alias("others"), F.explode(F.array(*(F.col("level") + k for k in (-1, 0, 1)))).alias("level"))
    near = blocks.join(near, ["component", "level"]).groupBy("component", "level", "whole", "blocks").agg(F.collect_list(F.struct("to", "others")).alias("near"))
    number = lambda at, block: at * F.lit(1_000_000) + block
    dealt = texts.withColumn("at", level).join(near, "component").where(F.col("whole") | (F.col("at") == F.col("level")))
    dealt = dealt.withColumn("own", number(F.col("level"), F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    others = F.flatten(F.transform("near", lambda x: F.transform(F.sequence(F.lit(0).cast("long"), x["others"] - 1), lambda block: number(x["to"], block))))
    dealt = dealt.withColumn("other", F.explode(others))
    dealt = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id", "text")
    # One key for all three, or the pairs of a large neighbourhood would share a task.
    dealt = dealt.withColumn("pair", F.concat_ws(":", "component", "i", "j")).drop("component")

    def hashed(texts: list[str]) -> list[np.ndarray]:
        rows = slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], "text", TEXT_BYTES)
        return [s for some in rows for s in shingle_sets(some.column("text").to_pylist(), words)]

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        left = rows[rows["own"] == i]
        right = rows[rows["own"] == j] if i != j else rows[:0]
        ids = np.concatenate([left["doc_id"], right["doc_id"]]).astype(np.int64)
        found = links(hashed(left["text"].tolist()), hashed(right["text"].tolist()) or None, percent) if len(left) and (i == j or len(right)) else []
        return pd.DataFrame({"a": ids[[x for x, _ in found]], "b": ids[[y for _, y in found]]}) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return dealt.groupBy("pair").applyInPandas(join, "a long, b long")


def similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(read(spark, root, "documents"), words=4, percent=85)
