"""Exact search for the largest inner products, over an index of distances to pivots.

Every vector is keyed by its nearest pivot and by the ring around the pivot that it lies in.
By the triangle inequality, a query at distance ``a`` from a pivot is at least ``|a - b|``
away from all vectors at distance ``b``.  With the longest vector of a ring this bounds the
inner products inside it.  Each query first searches the rings of its own pivot; its k-th
best score there rules out every other ring whose bound is lower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.staging import read, staged

SCALE = 64  # components are compared as floor(SCALE * x)
SAMPLE = 20_000  # vectors among which pivots are chosen, about, at most
PIVOTS = 24
RINGS = 6  # rings between the nearest and the farthest vectors of the sample
BLOCK = 16_384  # vectors searched by one task at a time; larger rings are cut
QUERIES = 4_096  # queries that meet them there
VISITORS = 256  # queries whose further rings are looked up at a time
VISITS = 4_096  # of their visits sent on at a time


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an array column of equal lengths."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def visiting(batch: pa.RecordBatch, find: Callable[[pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch``, each once for every place that it has to visit.

    ``find`` returns the positions of the rows to repeat and the columns that name the places.  A
    query may visit thousands, each time with its whole vector, so few are repeated at a time.
    """
    for at in range(0, batch.num_rows, VISITORS):
        some = batch.slice(at, VISITORS)
        row, places = find(some)
        for k in range(0, len(row), VISITS):
            to = places.slice(k, VISITS)
            yield pa.RecordBatch.from_arrays([*some.take(pa.array(row[k : k + VISITS])).columns, *to.columns], [*some.schema.names, *to.schema.names])


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS, passes: int = 8) -> np.ndarray:
    """Centres of the sample: spread out first, then moved to the middle of their vectors."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1] if vectors.ndim > 1 else 1))
    pivots, far = [vectors[0]], np.full(len(vectors), np.inf)
    while len(pivots) < min(count, len(vectors)):
        far = np.minimum(far, ((vectors - pivots[-1]) ** 2).sum(1))
        if far.max() == 0:
            break
        pivots.append(vectors[far.argmax()])
    pivots = np.array(pivots)
    for _ in range(passes):
        near = distances(vectors, pivots).argmin(1)
        pivots = np.array([vectors[near == i].mean(0) if (near == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and of ``b``."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def scaled(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``id, v``: whole-number vectors.  Null, empty and non-finite ones are left out, and
    those whose length isn't the most frequent one."""
    x = F.transform(F.col(column), lambda c: c.cast("double"))
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(column) > 0) & F.coalesce(fine, F.lit(False))).select(F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * SCALE).cast("double")).alias("v"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def best_products(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """For each query its ``k`` best products with ``rows``, leaving out scores below its floor."""
    if not queries.num_rows or not rows.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    ids, names, floors = rows["id"].to_numpy(), queries["query_id"].to_numpy(), queries["floor"].to_numpy()
    order = np.argsort(ids, kind="stable")  # ties go to the smaller id
    ids, data = ids[order], matrix(rows["v"])[order]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(names), 256):
        scores = matrix(queries["v"].slice(at, 256)) @ data.T
        scores[ids[None, :] == names[at : at + 256, None]] = -np.inf
        for name, floor, s in zip(names[at : at + 256], floors[at : at + 256], scores):
            if len(s) > k:
                floor = max(floor, np.partition(s, -k)[-k])
            hit = np.flatnonzero((s >= floor) & (s > -np.inf))
            hit = hit[np.argsort(-s[hit], kind="stable")[:k]]
            found.append((np.full(len(hit), name), ids[hit], s[hit].astype(np.int64)))
    return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of every ``every``-th vector.

    Queries are the rows whose id is divisible by ``every``, partners all rows with another id.
    Equal scores are ranked by the smaller id.  Null, empty and non-finite vectors take no
    part.  Scores are exact below 2**53.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = scaled(vectors.select(key, column), key, column)
    share = min(1.0, SAMPLE / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1_000_000 * share))).orderBy("id").collect()
    points = np.array([r.v for r in sample], float)
    pivots = choose_pivots(points)
    width = float(np.ptp(distances(points, pivots).min(1)) / RINGS) if len(points) else 0.0
    width = width or 1.0

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                data = matrix(batch.column("v"))
                far = distances(data, pivots)
                near = far.argmin(1)
                d = far[np.arange(len(far)), near]
                ring = np.minimum(d / width, 1_000).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(ring), pa.array(d), pa.array((data * data).sum(1))], ["id", "v", "pivot", "ring", "d", "norm"])

    placed = staged(rows.mapInArrow(place, "id long, v array<double>, pivot long, ring long, d double, norm double"), "index")
    # At most 24 pivots times 1,001 rings, a few hundred in practice.
    rings = placed.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("d").alias("low"), F.max("d").alias("high"), F.max("norm").alias("norm")).orderBy("pivot", "ring")
    found = rings.collect()
    queries = placed.where(F.col("id") % every == 0).select(F.col("id").alias("query_id"), "v", "pivot")
    groups = max(1, -(-queries.count() // QUERIES))
    cuts = F.broadcast(spark.createDataFrame([(r.pivot, r.ring, -(-r.n // BLOCK)) for r in found], "pivot long, ring long, cuts long"))
    blocks = placed.join(cuts, ["pivot", "ring"]).select("id", "v", "pivot", "ring", F.pmod(F.xxhash64("id"), F.col("cuts")).alias("cut"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    at = ["pivot", "ring", "cut", "group"]
    group = F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group")

    def search(visits: DataFrame) -> DataFrame:
        """``visits``: queries with the pivot and ring to search, and the score they have to reach."""
        dealt = visits.join(cuts, ["pivot", "ring"]).select("query_id", "v", "floor", "pivot", "ring", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut"), group)
        dealt = dealt.select(*(F.col(c).alias(c) for c in dealt.columns))  # columns of its own, apart from those of the blocks
        return dealt.groupBy(at).cogroup(blocks.groupBy(at)).applyInArrow(lambda q, b: best_products(q, b, k), "query_id long, vec_id long, score long")

    home = staged(search(queries.join(cuts.select("pivot", "ring"), "pivot").withColumn("floor", F.lit(float("-inf")))), "home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))

    around = np.array([(r.pivot, r.ring, r.low, r.high, r.norm) for r in found], float).reshape(-1, 5)
    center = around[:, 0].astype(int)

    def expand(batches):
        """The rings of other pivots that may still hold a score as good as the query's k-th."""
        def find(batch):
            data, own = matrix(batch.column("v")), batch.column("own").to_numpy()
            away = distances(data, pivots)[:, center]
            gap = np.maximum(0, np.maximum(around[:, 2] - away, away - around[:, 3]) - 1e-6)
            bound = ((data * data).sum(1)[:, None] + around[:, 4] - gap**2) / 2 + 1e-3
            q, r = np.nonzero((bound >= batch.column("floor").to_numpy()[:, None]) & (center[None, :] != own[:, None]))
            return q, pa.RecordBatch.from_arrays([pa.array(center[r], pa.int64()), pa.array(around[r, 1].astype(np.int64))], ["pivot", "ring"])

        for batch in batches:
            yield from visiting(batch, find)

    open_ = queries.join(floors, "query_id", "left").select("query_id", "v", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), F.col("pivot").alias("own"))
    others = search(open_.mapInArrow(expand, "query_id long, v array<double>, floor double, own long, pivot long, ring long"))
    ranked = home.union(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding, to judge an approximate index against."""
    return top_k(read(spark, root, "embeddings"))
