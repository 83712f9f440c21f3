"""Connected components of a large edge list, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a``, ``b``), ``component`` the smallest id.

    Nulls and loops are ignored.  Each pass hangs a node's neighbours on the smallest of
    them, first the larger neighbours, then the smaller; paths shorten by half at least.
    Passes are written to the shared checkpoint folder, and only counts reach the driver.
    """
    now = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = staged(small.select("e.*").where("a != b").distinct(), "edges")
        # A forest of stars: nobody hangs on a node that hangs on another.
        done = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty()
        now = after
        if done:
            stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.union(now.select("b", "b").distinct())
