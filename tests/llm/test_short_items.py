"""Short benchmark items are reported as leaks, but remove no documents."""

from __future__ import annotations

from voltide.llm import decontaminate


def test_short_items_remove_no_documents(spark):
    passage = "which of these rivers flows through the old town"
    docs = spark.createDataFrame([(1, "yes and no"), (2, "so yes"), (3, f"he asked {passage} again"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, passage), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == {(1, 1), (2, 1), (3, 2)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [1, 2, 4]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark, least_words=1).collect()) == [4]
