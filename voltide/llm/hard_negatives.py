"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The index is a tree.  A node has a few split points, and each vector belongs to the nearest,
so that hyperplanes half-way between the points part its subtrees.  For every split point the
node stores the range of distances to the vectors of each subtree.  A search asks for scores
in a window; with the lengths of a subtree's vectors the window becomes an annulus of distances
around the query.  A subtree is left out if no distance in its range, seen from any of the split
points, can meet the annulus.  The leaves that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.pivot_search import choose_pivots, distances, matrix, visiting
from voltide.llm.staging import read, staged

SCALE = 256  # components are compared as floor(SCALE * x)
SAMPLE = 20_000  # vectors among which split points are chosen, about, at most
FAN = 12  # split points of a node
LEAF = 4_096  # a node with more vectors, by the sample, is split
LEAST = 64  # sampled vectors that a node needs to be split
BLOCK = 8_192  # vectors of a leaf compared by one task at a time
QUERIES = 4_096  # searches that meet them there
SLACK = 0.1  # covers rounding of distances


class SplitTree:
    """Nodes with their split points; ``child`` is a node, or a leaf as ``-1 - number``."""

    def __init__(self, vectors: np.ndarray, share: float):
        self.points: list[np.ndarray] = []
        self.child: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(vectors, share)
        self.near: list[np.ndarray] = []  # by node: lowest distance from split point i to subtree j
        self.far: list[np.ndarray] = []
        self.norms: list[np.ndarray] = []  # by node and subtree: lowest and highest squared length

    def _grow(self, vectors: np.ndarray, share: float) -> int:
        points = choose_pivots(vectors, FAN) if len(vectors) > max(LEAST, LEAF * share) else vectors[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(points)
        self.child.append([])
        nearest = distances(vectors, points).argmin(1)
        self.child[node] = [self._grow(vectors[nearest == i], share) for i in range(len(points))]
        return node

    def descend(self, vectors: np.ndarray):
        """Leaf of every vector; and for each node that they pass: its number, the distances of
        the vectors there to its split points, their subtrees and their squared lengths."""
        leaf, passed, todo = np.full(len(vectors), -1 - self.root), [], [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                far = distances(vectors[rows], self.points[node])
                nearest = far.argmin(1)
                passed.append((node, far, nearest, (vectors[rows] ** 2).sum(1)))
                todo += [(c, rows[nearest == i]) for i, c in enumerate(self.child[node])]
        return leaf, passed

    def set_ranges(self, rows: list) -> None:
        """Take over the ranges that ``measure`` found: ``node, point, subtree, low, high``."""
        for points in self.points:
            n = len(points)
            self.near.append(np.full((n, n), np.inf))
            self.far.append(np.full((n, n), -np.inf))
            self.norms.append(np.tile([np.inf, -np.inf], (n, 1)))
        for node, point, subtree, low, high in rows:
            if point < 0:
                self.norms[node][subtree] = low, high
            else:
                self.near[node][point, subtree], self.far[node][point, subtree] = low, high

    def visits(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (query, leaf) where a product from ``low`` to ``high`` may be found."""
        found, norm, todo = [], (vectors**2).sum(1), [(self.root, np.arange(len(vectors)))]
        while todo:
            node, q = todo.pop()
            if node < 0:
                found.append((q, np.full(len(q), -1 - node)))
                continue
            away = distances(vectors[q], self.points[node])
            for j, child in enumerate(self.child[node]):
                least, most = self.norms[node][j]
                if least > most:  # an empty subtree
                    continue
                inner = np.sqrt(np.maximum(norm[q] + least - 2 * high[q], 0))[:, None] - SLACK
                outer = np.sqrt(np.maximum(norm[q] + most - 2 * low[q], 0))[:, None] + SLACK
                reached = np.maximum(np.maximum(away - outer, inner - away), self.near[node][:, j] - SLACK) <= np.minimum(away + outer, self.far[node][:, j] + SLACK)
                left = q[reached.all(1) & (norm[q] + most - 2 * low[q] >= -SLACK)]
                if len(left):
                    todo.append((child, left))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def best_in_window(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Per search the ``k`` best products with ``rows`` inside its window, ties to smaller ids."""
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("search", "vec_id", "score")})
    if not queries.num_rows or not rows.num_rows:
        return empty
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, labels, data = ids[order], rows["label"].to_numpy()[order], matrix(rows["v"])[order]
    out = [empty]
    for at in range(0, queries.num_rows, 256):
        q = queries.slice(at, 256)
        own, label, same = (q[c].to_numpy()[:, None] for c in ("anchor", "label", "same"))
        scores = matrix(q["v"]) @ data.T
        fits = (scores >= q["low"].to_numpy()[:, None]) & (scores <= q["high"].to_numpy()[:, None])
        scores[~(fits & (own != ids) & ((label == labels) == same))] = -np.inf
        floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        i, j = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        by = np.lexsort((j, -scores[i, j], i))
        i, j = i[by], j[by]
        keep = np.arange(len(i)) - np.searchsorted(i, i) < k
        i, j = i[keep], j[keep]
        out.append(pa.table([pa.array(q["search"].to_numpy()[i]), pa.array(ids[j]), pa.array(scores[i, j].astype(np.int64))], ["search", "vec_id", "score"]))
    return pa.concat_tables(out)


class WindowIndex:
    """All vectors by leaf of a ``SplitTree``, searched for products inside a window."""

    def __init__(self, rows: DataFrame):
        """``rows``: ``id`` and ``label`` long, ``v`` array of whole numbers as double, all of one length."""
        share = min(1.0, SAMPLE / max(1, rows.count()))
        sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1_000_000 * share))).orderBy("id").select("v").collect()
        self.tree = tree = SplitTree(np.array([r.v for r in sample], float), share)

        def place(batches):
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.descend(matrix(batch.column("v")))[0].astype(np.int64))], ["id", "label", "v", "leaf"])

        def measure(batches):
            for batch in batches:
                found = []
                for node, far, nearest, norm in tree.descend(matrix(batch.column("v")))[1] if batch.num_rows else ():
                    for j in np.unique(nearest):
                        there = nearest == j
                        found.append((node, -1, j, norm[there].min(), norm[there].max()))
                        found += [(node, i, j, x.min(), x.max()) for i, x in enumerate(far[there].T)]
                if found:
                    *keys, low, high = zip(*found)
                    yield pa.RecordBatch.from_arrays([*(pa.array([int(x) for x in c], pa.int64()) for c in keys), pa.array(low, pa.float64()), pa.array(high, pa.float64())], ["node", "point", "subtree", "low", "high"])

        self.rows = staged(rows.select("id", "label", "v").mapInArrow(place, "id long, label long, v array<double>, leaf long"), "leaves")
        ranges = self.rows.select("v").mapInArrow(measure, "node long, point long, subtree long, low double, high double")
        # The tree has a few hundred nodes at most, so these are a few ten thousand numbers.
        tree.set_ranges([tuple(r) for r in ranges.groupBy("node", "point", "subtree").agg(F.min("low"), F.max("high")).collect()])
        self.sizes = {r["leaf"]: r["count"] for r in self.rows.groupBy("leaf").count().collect()}

    def _compare(self, visits: DataFrame, k: int) -> DataFrame:
        """``visits``: searches with the ``leaf`` to look into.  Blocks of a leaf go to as many
        tasks as its searches need."""
        spark = visits.sparkSession
        visits = staged(visits, "visits")
        groups = {r["leaf"]: -(-r["count"] // QUERIES) for r in visits.groupBy("leaf").count().collect()}
        plan = [(leaf, -(-self.sizes[leaf] // BLOCK), n) for leaf, n in groups.items() if leaf in self.sizes]
        plan = F.broadcast(spark.createDataFrame(plan, "leaf long, blocks long, groups long"))  # a row for each leaf
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        q = visits.join(plan, "leaf").withColumn("group", F.pmod(F.xxhash64("anchor"), "groups")).withColumn("block", every("blocks"))
        rows = self.rows.join(plan, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("group", every("groups"))
        at = ["leaf", "block", "group"]
        q, rows = q.select(*at, *_SEARCH), rows.select(*at, "id", "label", "v")
        return q.groupBy(at).cogroup(rows.groupBy(at)).applyInArrow(lambda a, b: best_in_window(a, b, k), "search long, vec_id long, score long")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``search, rank, vec_id, score``: the ``k`` highest products of each query in its window.

        ``queries``: ``search`` (its number), ``anchor`` (id that isn't its own partner), ``v``,
        ``label``, ``same`` (partners have that label, or another), ``low`` and ``high``.  The
        query's own leaf comes first; its k-th product there narrows the window for the others.
        """
        tree = self.tree

        def home(batches):
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.descend(matrix(batch.column("v")))[0].astype(np.int64))], [*_SEARCH, "leaf"])

        def others(batches):
            def find(batch):
                v = matrix(batch.column("v"))
                q, leaf = tree.visits(v, batch.column("low").to_numpy(), batch.column("high").to_numpy())
                new = leaf != tree.descend(v)[0][q]
                return q[new], pa.RecordBatch.from_arrays([pa.array(leaf[new].astype(np.int64))], ["leaf"])

            for batch in batches:
                yield from visiting(batch, find)

        queries = staged(queries.select(*_SEARCH), "searches")
        kinds = ", ".join(f"{c} {queries.schema[c].dataType.simpleString()}" for c in _SEARCH) + ", leaf long"
        order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
        near = staged(self._compare(queries.mapInArrow(home, kinds), k), "near")
        floors = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("search", F.col("score").alias("floor"))
        left = queries.join(floors, "search", "left").withColumn("low", F.greatest("low", F.col("floor").cast("double"))).select(*_SEARCH)
        found = near.union(self._compare(left.mapInArrow(others, kinds), k))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search", "rank", "vec_id", "score")


_SEARCH = ["search", "anchor", "v", "label", "same", "low", "high"]


def labelled_vectors(vectors: DataFrame, label: str = "label", key: str = "vec_id", column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id, label, v`` with whole-number vectors.  Rows without id or label, and null, empty or
    non-finite vectors are left out, and vectors whose length isn't the most frequent one."""
    x = F.transform(F.col(column), lambda c: c.cast("double"))
    fine = F.coalesce(F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(column) > 0) & fine)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and positive the best rows of another label that don't beat the positive.

    ``rows`` as ``labelled_vectors`` returns them.  Anchors are rows whose id is divisible by
    ``every``, positives their best partners of the same label.  Negatives score from ``percent``
    hundredths of the positive's score up to all of it, so a negative positive score has none.
    Equal scores are ranked by the smaller id; a row with the anchor's id is never its partner.
    Repeated rows count each by itself.  An empty table gives no rows.
    """
    index = WindowIndex(rows)
    anchors = staged(index.rows.where(F.col("id") % every == 0).withColumn("search", F.monotonically_increasing_id()), "anchors")
    infinite = F.lit(float("inf"))
    first = index.search(anchors.select("search", F.col("id").alias("anchor"), "v", "label", F.lit(True).alias("same"), (-infinite).alias("low"), infinite.alias("high")), positives)
    pairs = staged(anchors.join(first, "search").select(
        F.monotonically_increasing_id().alias("search"), F.col("id").alias("anchor"), "v", "label", F.lit(False).alias("same"),
        F.ceil(F.col("score") * percent / 100).cast("double").alias("low"), F.col("score").cast("double").alias("high"), F.col("vec_id").alias("positive")), "positives")
    found = index.search(pairs, negatives)
    return pairs.select("search", "anchor", "positive", F.col("high").cast("long").alias("positive_score")).join(found, "search").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh label is deliberately wrong,
    as labels of a training set are in part."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding", "label")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(labelled_vectors(vectors.withColumn("label", wrong)))
