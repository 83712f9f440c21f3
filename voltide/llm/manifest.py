"""Merkle manifest of a dataset: one root hash that commits to every row, and a proof for each.

Rows are leaves.  Inside a group they are ordered, and every ``FAN`` consecutive nodes become
the hash of their digests until one node is left, the group's subroot; the subroots become one
root in the same way.  The digests of a level are kept as one string of fixed-width hex text
for each aligned block of ``BLOCK`` nodes.  Fixed-width substrings of it are hashed to the
level above, and the substrings that flank a node are its siblings.  The blocks' own roots are
the nodes of the next pass, so that no task ever holds more than one block, however large a
group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.llm.staging import read, staged

FAN = 3  # nodes hashed into one
DEPTH = 6  # levels that a block climbs
BLOCK = FAN**DEPTH
HEX = 64  # characters of a digest


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its UTF-8 length, a colon and the value; NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place of each in its ``tree`` by ``order``, and the tree's ``size``.

    Ranges of (tree, order) are sorted by many tasks; only counts for each range and tree are
    added up, so a tree with a large share of the rows needs no task of its own.
    """
    keys = ["tree", *order]
    n = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("nth", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("nth", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = n.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return n.withColumn("part", part).join(counts, ["tree", "part"]).withColumn("at", F.col("nth") + F.col("shift")).drop("part", "shift", "nth")


def _cut(level: Column, node: Column, count: Column | int) -> Column:
    return F.substring(level, (node * HEX + 1).cast("int"), (F.lit(count) * HEX).cast("int"))


def _blocks(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """One row for each aligned block of a tree: its ``members`` in order, the hex strings
    ``level0`` to ``level6`` (NULL above the tree's root) and its own root ``top``."""
    member = F.struct("at", "node", *payload)
    rows = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size").agg(F.sort_array(F.collect_list(member)).alias("members"))
    rows = rows.withColumn("level0", F.array_join("members.node", "").cast("binary"))
    for i in range(DEPTH):
        level = F.col(f"level{i}")
        runs = F.sequence(F.lit(0), F.floor((F.length(level) / HEX - 1) / FAN).cast("int"))
        above = F.array_join(F.transform(runs, lambda run: F.sha2(_cut(level, run * FAN, FAN), 256)), "").cast("binary")
        rows = rows.withColumn(f"level{i + 1}", F.when((F.col("size") > BLOCK) | (F.length(level) > HEX), above))
    return rows.withColumn("top", F.coalesce(*(F.col(f"level{i}") for i in range(DEPTH, -1, -1))).cast("string"))


def _siblings(at: Column) -> Column:
    """Digests to the left and to the right of the member ``at`` on each level of its block."""
    found = []
    for i in range(DEPTH):
        level, node = F.col(f"level{i}"), F.floor(F.pmod(at, F.lit(BLOCK)) / FAN**i)
        nth = F.pmod(node, F.lit(FAN))
        pair = F.struct(_cut(level, node - nth, nth).cast("string").alias("left"), _cut(level, node + 1, FAN - 1 - nth).cast("string").alias("right"))
        found.append(F.when(F.col(f"level{i + 1}").isNotNull(), pair))
    return F.array_compact(F.array(*found))


def _climb(nodes: DataFrame, payload: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every pass until each tree has one node, and these nodes as ``tree, node``."""
    passes, done = [], []
    while True:
        passes.append(staged(_blocks(nodes, payload), "blocks"))
        nodes = passes[-1].select("tree", F.col("block").alias("at"), F.col("top").alias("node"), F.ceil(F.col("size") / BLOCK).alias("size"))
        done.append(nodes.where("size = 1").select("tree", "node"))
        nodes, payload = nodes.where("size > 1"), []
        if nodes.isEmpty():
            return passes, reduce(DataFrame.union, done)


def _descend(passes: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Members of the first pass with their ``path`` of siblings up to what ``ends`` gives for
    their tree: ``subroot`` and the ``path`` above it."""
    ends = ends.select("tree", F.lit(0).cast("long").alias("block"), "subroot", F.col("path").alias("above"))
    above = None
    for rows in reversed(passes):
        # A tree that ends in this pass continues with its end, any other with the pass above.
        last = rows.where(F.col("size") <= BLOCK).join(ends, ["tree", "block"])
        if above is not None:
            last = last.unionByName(rows.where(F.col("size") > BLOCK).join(above, ["tree", "block"]))
        members = F.transform("members", lambda m: F.struct(m.alias("m"), _siblings(m["at"]).alias("own")))
        out = last.select("tree", "subroot", "above", F.inline(members)).select("tree", "subroot", "m.*", F.concat("own", "above").alias("path"))
        above = out.select("tree", F.col("at").alias("block"), "subroot", F.col("path").alias("above"))
    return out


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Root, proof and check of every row of ``rows``.

    ``rows``: ``key`` long, ``group`` string, ``leaf`` and ``claimed`` (digests as hex).  Leaves
    ascend by ``key`` within their group (NULL first, ties by leaf), groups by their UTF-8 bytes
    (NULL first).  Returns ``key, leaf, subroot, root``, ``path`` (siblings to the left and right
    on every level), ``proof`` (digest of all of them) and ``folded``, the root that follows from
    ``claimed`` and the path.  Repeated rows are leaves of their own.  An empty table has no rows.
    """
    # A NULL group sorts before every other and never equals one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("tree")
    leaves = staged(rows.select(tree, "key", F.col("leaf").alias("node"), "claimed", F.monotonically_increasing_id().alias("row")), "leaves")
    passes, subroots = _climb(_placed(leaves, ["key", "node", "row"]), ["key", "claimed"])

    tops, root = _climb(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]), ["name"])
    root = root.first()
    root = F.lit(root["node"] if root else None).cast("string")
    none = F.array().cast("array<struct<left:string,right:string>>")
    end = rows.sparkSession.range(1).select(F.lit("").alias("tree"), root.alias("subroot"), none.alias("path"))
    ends = _descend(tops, end).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "path")

    found = _descend(passes, ends)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("claimed"), lambda node, s: digest(s["left"], node, s["right"]))
    return found.select("key", F.col("node").alias("leaf"), "subroot", root.alias("root"), "path", digest(siblings).alias("proof"), folded.alias("folded"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hash tree over all documents by source, tried out on copies of which half lost their line ends.

    A document whose id has an even checksum is presented without its line feeds.  Its proof then
    fails, unless it had none: ``verified`` tells unchanged documents from changed ones.
    """
    docs = read(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    values = [F.col(c) for c in docs.columns]
    cut = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)) == 0
    changed = F.when(cut & F.contains("text", F.lit("\n")), row_digest(*values[:-1], F.replace("text", F.lit("\n"), F.lit(""))))
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("source").alias("group"), row_digest(*values).alias("leaf"), changed.alias("changed"))
    found = merkle_proofs(rows.select("key", "group", "leaf", F.coalesce("changed", "leaf").alias("claimed")))
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
