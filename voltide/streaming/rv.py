"""Daily realized volatility kept current as bar files land.

A file stream of landed bars drives ``foreachBatch``.  Each micro-batch:

1. normalises and session-filters its bars and appends them to a landed-session table
   partitioned by (trade_date, batch); the batch folder is overwritten on replay, so a
   batch re-run after a failure never duplicates rows;
2. recomputes RV for the trade dates the batch touched, from every landed bar of those
   dates (a late bar in a later file therefore updates its own day), and replaces those
   dates' partitions of the RV table.

Progress lives in the stream's checkpoint, so a stopped query resumes with the files it
has not processed; the result equals a batch run over all the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import realized as R
from voltide.schemas import MINUTE_BARS, RV_COLUMNS
from voltide.sources.sinks import write_table
from voltide.sources.tables import backlog, read_parquet


def _rv_batch(spark: SparkSession, state_path: str, out_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        sess = R.session_filter(R.epoch_normalize(batch)).withColumn("batch", F.lit(batch_id))
        # One task writes a day, or each would get a small file from every task.
        write_table(sess.repartition("trade_date"), state_path, ["trade_date", "batch"])
        stored = read_parquet(spark, state_path, sess.schema)
        days = [r[0] for r in stored.where(F.col("batch") == batch_id).select("trade_date").distinct().collect()]
        if not days:
            return
        rets = R.log_returns(R.resample_close(stored.where(F.col("trade_date").isin(days)).drop("batch")))
        rv = R.daily_rv(rets).select(*RV_COLUMNS)
        write_table(rv.repartition("trade_date"), out_path, ["trade_date"])

    return run


def start_rv_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                    files_per_trigger: int | None = None, glob: str | None = None):
    """Start the stream over Parquet bar files in ``source``; returns the StreamingQuery.

    Runs with ``availableNow``: it processes everything landed so far, in large
    micro-batches or in such of ``files_per_trigger`` files, then stops; schedule it again
    to pick up new files.
    """
    reader = backlog(spark, files_per_trigger).schema(MINUTE_BARS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    return (
        stream.writeStream.foreachBatch(_rv_batch(spark, f"{checkpoint}/_landed_session", out_path))
        .option("checkpointLocation", f"{checkpoint}/_progress")
        .trigger(availableNow=True)
        .start()
    )


def read_rv(spark: SparkSession, out_path: str) -> DataFrame:
    """The RV table maintained by the stream."""
    return read_parquet(spark, out_path).select(*RV_COLUMNS)
