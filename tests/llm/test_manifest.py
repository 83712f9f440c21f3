"""Merkle manifest: against a tree built node by node, and its answer to every kind of change."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from voltide.llm import manifest

ROWS = "key long, `group` string, text string, path string"  # path: a column that the operator makes itself


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes``, and for each the siblings (left, right) on its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for i in owners[j]:
                    paths[i].append(("".join(nodes[run[0]:j]), "".join(nodes[j + 1 : run[-1] + 1])))
        nodes, owners = ["".join(H("".join(nodes[run[0] : run[-1] + 1]))) for run in runs], [sum((owners[j] for j in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [1, 6])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)  # 1: blocks of three nodes, so that many passes follow each other
    monkeypatch.setattr(manifest, "BLOCK", 3**depth)
    rows = [(i, g, f"text {i}", "x") for g, n in ((None, 1), ("a", 31), ("é", 3), ("", 4), ("b", 10)) for i in range(n)]
    rows += [(None, "a", None, "x"), (5, "a", "text 5", "x"), (5, "a", "other", "x")]  # NULL, a repeated row and a tie
    leaves = spark.createDataFrame(rows, ROWS).select("key", "group", manifest.row_digest(F.col("key"), F.col("text")).alias("leaf"))
    found = manifest.merkle_proofs(leaves.withColumn("claimed", F.when(F.col("key") == 2, F.lit(H("changed"))).otherwise(F.col("leaf")))).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for key, group, text, _ in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, H(part(key) + part(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = [tree([x[2] for x in sorted(groups[g])]) for g in order]
    root, tops = tree([t[0] for t in subtrees])
    expected = []
    for group, (subroot, paths), top in zip(order, subtrees, tops):
        for (known, key, leaf), path in zip(sorted(groups[group]), paths):
            expected.append((key if known else None, leaf, subroot, root, H("".join(a + b for a, b in path + top)), known and key == 2))
    assert sorted(map(repr, ((r.key, r.leaf, r.subroot, r.root, r.proof, r.folded != r.root) for r in found))) == sorted(map(repr, expected))


def test_one_row_and_no_row(spark):
    rows = spark.createDataFrame([(1, None, "a", "a")], "key long, `group` string, leaf string, claimed string")
    row = manifest.merkle_proofs(rows).first()
    assert (row.leaf, row.subroot, row.root, row.folded, row.proof, row.path) == ("a", "a", "a", "a", H(""), [])
    assert manifest.merkle_proofs(rows.limit(0)).collect() == []
