"""Hard negatives: the tree search against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from voltide.llm import hard_negatives as N

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, score int"  # with clashing names


def brute(rows, every, k, percent):
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), np.floor(N.SCALE * np.array([r[1] for r in rows], np.float32).astype(float))
    for a, label, v in zip(ids, labels, x):
        if a % every:
            continue
        s = (x @ v).astype(int)
        order = [j for j in np.lexsort((ids, -s)) if ids[j] != a]
        for p in [j for j in order if labels[j] == label][:k]:
            near = [j for j in order if labels[j] != label and percent * s[p] <= 100 * s[j] <= 100 * s[p]]
            yield from ((int(a), int(ids[p]), r + 1, int(ids[j]), int(s[p]), int(s[j])) for r, j in enumerate(near[:k]))


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several levels of the tree, blocks of a leaf and groups of searches
        for name, value in {"FAN": 4, "LEAF": 30, "LEAST": 10, "BLOCK": 16, "QUERIES": 3}.items():
            monkeypatch.setattr(N, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(1_000 + i, rows[0][1], i % 2) for i in range(60)]  # many copies of one vector, all tied
    odd = [(2_000, None, 1), (2_010, [], 1), (2_020, [None] * 8, 1), (2_030, [float("nan")] * 8, 1), (2_040, rows[1][1], None), (None, rows[1][1], 1), (2_050, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    found = N.hard_negatives(N.labelled_vectors(table), every=10, positives=3, negatives=3)
    assert sorted(map(tuple, found.collect())) == sorted(brute(rows, 10, 3, 80))


def test_empty_table(spark):
    assert N.hard_negatives(N.labelled_vectors(spark.createDataFrame([], SCHEMA))).collect() == []
