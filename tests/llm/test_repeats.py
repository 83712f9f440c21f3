"""Repeated passages: suffix arrays and whole results against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from voltide.llm import repeats


def covered(texts, width=repeats.WIDTH):
    """For each text the bytes covered by a string that also starts elsewhere, string by string."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - width + 1):
            seen[b[i : i + width]] = seen.get(b[i : i + width], 0) + 1
    for b in raw:
        hit = np.zeros(len(b), bool)
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                hit[i : i + width] = True
        yield b, hit


@pytest.mark.parametrize("letters, n", [(1, 700), (2, 2_000), (200, 3_000), (1, 1)])
def test_suffix_array_and_common_prefixes(letters, n):
    data = np.random.default_rng(1).integers(0, letters, n).astype(np.uint8)
    data = np.concatenate([data, data[: n // 2]])
    order = repeats.suffix_array(data)
    suffixes = [data.tobytes()[i:] for i in order]
    assert suffixes == sorted(suffixes) and sorted(order.tolist()) == list(range(len(data)))

    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    assert repeats.common_prefixes(data, order).tolist() == [0] + [min(repeats.WIDTH, common(a, b)) for a, b in zip(suffixes, suffixes[1:])]


@pytest.mark.parametrize("shard", [repeats.SHARD, 2])
def test_removes_what_brute_force_removes(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)  # 2: common anchors are cut over many shards
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passage, page = word(450), word(900)
    texts = [word(300) + passage[rng.randrange(200) :] + word(rng.randrange(300)) for _ in range(12)]
    texts += [page, page, page[:400] + "é" + page[401:], page[100:299], page[100:300], page[3:203] * 2]
    texts += [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 700, word(250), passage]
    rows = spark.createDataFrame([(i % 20, t, 0, "a") for i, t in enumerate(texts)], "doc_id long, text string, _row int, low string")
    found = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.without_repeats(rows).collect())
    expected = []
    for i, (b, hit) in enumerate(covered(texts)):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        expected.append((i % 20, len(b), list(zip(edge[::2].tolist(), edge[1::2].tolist())), np.frombuffer(b, np.uint8)[~hit].tobytes()))
    assert found == sorted(expected)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
