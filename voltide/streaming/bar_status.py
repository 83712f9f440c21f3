"""Running load status per trading day as bar files and their rows land.

Two streams feed two small state tables: the file manifest (appended per batch, keyed
by file name) and a running per-file count of universe rows (a streaming aggregation in
update mode).  Every batch writes its counts to a folder of its own, which a replay
replaces, so an interrupted write never touches earlier counts.  The day status is then a cheap batch join of
those two small tables with the calendar, equal to the batch status over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import audit as A
from voltide.session import cut
from voltide.schemas import BAR_FILES, MINUTE_BARS
from voltide.sources.sinks import write_table
from voltide.sources.tables import read_parquet


def _count_batch(counts_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # Update mode delivers the new running total of every file touched.
        rows = cut(batch.select("source_file", "n", F.lit(batch_id).alias("batch")))
        if not rows.isEmpty():
            write_table(rows, counts_path, ["batch"])

    return run


def start_bar_status_streams(spark: SparkSession, files_source: str, bars_source: str, universe: DataFrame,
                             state: str, files_glob: str | None = None, bars_glob: str | None = None):
    """Start both streams (``availableNow``); returns the two StreamingQuery objects."""
    fr = spark.readStream.schema(BAR_FILES)
    if files_glob:
        fr = fr.option("pathGlobFilter", files_glob)
    files = fr.parquet(files_source)
    q_files = (
        files.writeStream.format("parquet").option("path", f"{state}/manifest")
        .option("checkpointLocation", f"{state}/_progress_files").trigger(availableNow=True).start()
    )
    br = spark.readStream.schema(MINUTE_BARS)
    if bars_glob:
        br = br.option("pathGlobFilter", bars_glob)
    bars = br.parquet(bars_source)
    u = universe.select(F.col("symbol").alias("_u"))
    kept = bars.join(u, F.upper("ticker") == F.col("_u"), "left_semi")
    counts = kept.groupBy("source_file").agg(F.count("*").alias("n"))
    q_rows = (
        counts.writeStream.outputMode("update").foreachBatch(_count_batch(f"{state}/file_rows"))
        .option("checkpointLocation", f"{state}/_progress_rows").trigger(availableNow=True).start()
    )
    return q_files, q_rows


def current_status(spark: SparkSession, state: str, holidays: DataFrame) -> DataFrame:
    """Day status from the streamed manifest and per-file row counts."""
    manifest = read_parquet(spark, f"{state}/manifest")
    try:
        # Totals only grow, so the largest is the latest.
        counts = read_parquet(spark, f"{state}/file_rows").groupBy("source_file").agg(F.max("n").alias("n"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        counts = spark.createDataFrame([], "source_file string, n bigint")
    return A.status_from_counts(manifest, counts, holidays)
