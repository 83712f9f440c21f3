"""Documents may have columns named like those that the operators add for themselves."""

import corpus_pipeline
from voltide.llm import decontaminate, personal_data


def test_stages_keep_columns_with_clashing_names(spark, workdir):
    # Invented texts; the address and the insults are made up for the test.
    columns = "doc_id long, text string, _row string, __row int, _spans string, digest string, label int, copy string"
    text = "a made up line about the river and the stone near the old bridge"
    docs = spark.createDataFrame([(i, f"{t} {text}", "a", 1, "b", "c", 2, "d") for i, t in enumerate(["write to a@b.example", "one two three four five six"])] + [(7, None, "a", None, None, None, None, None)], columns)
    item = spark.createDataFrame([(1, "some other item of quite a few words that nobody quotes")], "item_id long, text string")
    assert sorted(r.text or "" for r in personal_data.redacted(docs).collect()) == ["", f"one two three four five six {text}", f"write to [EMAIL] {text}"]
    assert sorted(map(str, decontaminate.without_leaks(docs, item).collect())) == sorted(map(str, docs.collect()))
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{workdir}/names/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, f"{workdir}/names")
        assert kept.columns == docs.columns
        assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
