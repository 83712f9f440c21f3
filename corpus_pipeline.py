"""Cleaning a training corpus in five stages, each over all that the one before has kept.

Every stage takes the documents so far and the folder of landed tables.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm import byte_pairs, decontaminate, personal_data, similarity_join, toxicity
from voltide.llm.staging import few, free_name, numbered, read, staged, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.without_toxic(docs, read(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id; null ids come last.

    Groups are linked by five-word shingles at a similarity of 0.8.  Documents without words
    belong to no group and stay.
    """
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    groups = similarity_join.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words=5, percent=80)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(row).alias("row"))
    first = members.groupBy("component_id").agg(F.min(order)["row"].alias(row))
    others = staged(groups.select(F.col("doc_id").alias(row)).join(first, row, "left_anti"), "copies")
    return rows.join(few(others), row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.redacted(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    coded = byte_pairs.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
