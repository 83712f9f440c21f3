"""Steps of the corpus operators that hold or store only a part of their work at a time."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from voltide.llm import pivot_search, similarity_join


def texts(spark):
    """Made-up word salad: 40 texts, each with near copies, and one passage that all of them share."""
    deal = random.Random(5)
    common, rows = [f"c{i}" for i in range(60)], []
    for i in range(40):
        words = common + [f"w{deal.randrange(10**6)}" for _ in range(40 + 12 * i)]
        for k in range(3):
            rows.append((len(rows), " ".join(words[: len(words) - k])))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_shares_of_keys_add_up(spark):
    rows = lambda *share: sorted(map(tuple, similarity_join.keyed(texts(spark), 5, 80, *share).collect()))
    parts = [rows(i, 3) for i in range(3)]
    assert all(parts) and sorted(sum(parts, [])) == rows()


def test_large_neighbourhoods_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_CHARS", 3_000)
    found = {r.doc_id: r.component_id for r in similarity_join.near_duplicates(texts(spark), 5, 80).collect()}
    assert found == {i: i - i % 3 for i in range(120)}


def test_a_common_passage_makes_no_neighbours(spark, monkeypatch):
    hoods, verified = [], similarity_join.verified
    monkeypatch.setattr(similarity_join, "verified", lambda docs, found, *rest: hoods.append(found) or verified(docs, found, *rest))
    similarity_join.near_duplicates(texts(spark).where("doc_id >= 60"), 5, 80).collect()
    sizes = [r["count"] for r in hoods[0].groupBy("component").count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 12


def test_stages_leave_texts_where_they_are(spark, workdir):
    root, docs = f"{workdir}/stay", texts(spark).withColumn("text", F.concat("text", F.lit(" a@b.example")))
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{root}/labels.parquet")
    docs.selectExpr("doc_id as item_id", "text").limit(1).write.parquet(f"{root}/benchmark.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        for _, stage in corpus_pipeline.STAGES:
            plan = stage(spark, docs.localCheckpoint(), root)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_visits_are_sent_on_in_pieces():
    batch = pa.RecordBatch.from_arrays([pa.array(range(600))], ["query"])
    every = lambda some: (np.repeat(np.arange(some.num_rows), 50), pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(50), some.num_rows))], ["leaf"]))
    pieces = list(pivot_search.visiting(batch, every))
    assert max(p.num_rows for p in pieces) <= pivot_search.VISITS
    assert sorted((r["query"], r["leaf"]) for p in pieces for r in p.to_pylist()) == [(q, k) for q in range(600) for k in range(50)]
