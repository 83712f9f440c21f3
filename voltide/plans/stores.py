"""Stored tables: key merges (upserts), year-partitioned writes and per-symbol exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import curves as C
from voltide.operators.ingest import keep_first
from voltide.plans.ingest import quote_ingest, quotes_export, read_quotes_back
from voltide.schemas import QUOTE_COLUMNS
from voltide.session import cut, scratch_path
from voltide.sources.sinks import write_by_year, write_table
from voltide.sources.tables import read_parquet, read_partitions, read_quotes, read_table

LATEST_KEY = ["stocks_id", "c_date", "expiration_date", "price_strike", "call_put"]
LATEST_ORDER = ["_neg_load", "iv", "delta", "vega", "ask", "bid", "underlying_price", "dte"]


def merge_by_key(history: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows win; history rows whose key is not in the batch stay.  Idempotent."""
    kept = history.join(batch.select(*key).distinct(), key, "left_anti")
    return batch.unionByName(kept.select(*batch.columns))


def curve_header_upsert(spark: SparkSession, root: str, history_before: str = "2020-01-01",
                        batch_from: str = "2019-12-01") -> DataFrame:
    """Merge a batch of headers (legs from ``batch_from``) into a history (legs before
    ``history_before``): overlapping slices take the batch's row."""
    q = read_quotes(spark, root)
    history = C.build_curve_tables(q.where(F.col("c_date") < F.lit(history_before).cast("date")))["curve_header"]
    batch = C.build_curve_tables(q.where(F.col("c_date") >= F.lit(batch_from).cast("date")))["curve_header"]
    return merge_by_key(history, batch, C.SLICE)


def upsert_stored(spark: SparkSession, path: str, batch: DataFrame, key: list[str], date_col: str = "c_date",
                  merge=None) -> DataFrame:
    """Merge ``batch`` into the year-partitioned table at ``path`` by ``key``, in place.

    Only the years the batch touches are read, merged, checkpointed (which cuts the
    lineage back to the files about to be replaced) and rewritten; other years' files
    are not touched.  ``merge(stored, batch)`` decides the surviving rows (default: the
    batch's row wins per key).  Merging the same batch again changes nothing.
    """
    batch = batch.withColumn("year", F.year(date_col))
    try:
        touched = read_partitions(spark, path, "year", batch)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        write_table(batch, path, ["year"])
        return read_parquet(spark, path)
    batch = batch.select(*touched.columns)
    merged = cut(merge(touched, batch) if merge else merge_by_key(touched, batch, key))
    write_table(merged, path, ["year"])
    return read_parquet(spark, path)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per (security, day, expiry, strike, upper side) the row of the latest load; among
    rows of that load the smallest iv, delta, vega, ask, bid, spot, dte (NULLs last)."""
    q = quotes.withColumn("call_put", F.upper("call_put")).where(F.col("call_put").isNotNull())
    q = q.withColumn("_neg_load", -F.col("load_id"))
    return keep_first(q, LATEST_KEY, LATEST_ORDER, QUOTE_COLUMNS)


def quotes_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current quote table after applying every load in load order."""
    return latest_quotes(read_table(spark, root, "option_quotes"))


def apply_load(current: DataFrame, load: DataFrame) -> DataFrame:
    """Merge one load into the current table: a later delivery replaces the stored leg.
    Re-applying a load changes nothing."""
    return latest_quotes(current.unionByName(load.select(*QUOTE_COLUMNS)))


def apply_load_stored(spark: SparkSession, path: str, load: DataFrame) -> DataFrame:
    """Merge one quote load into the stored current-quote table (partitioned by year):
    per leg key the latest load wins; re-applying a load changes nothing."""
    def latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_quotes(stored.drop("year").unionByName(batch.drop("year"))).withColumn("year", F.year("c_date"))

    first = latest_quotes(load)
    return upsert_stored(spark, path, first, LATEST_KEY, merge=latest)


def pairs_partitioned_write(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Store the pairs as a year-partitioned table and report rows written per year."""
    out_path = out_path or scratch_path(spark, "pairs")
    write_by_year(C.option_pairs(read_quotes(spark, root)), out_path)
    return read_parquet(spark, out_path).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count("*").alias("n_rows"))


def export_label(rows: DataFrame, dte=(0, 520), band=(0.20, 0.80)) -> str:
    """Output name suffix from the request parameters: date range, DTE band, delta band."""
    span = rows.agg(F.min("c_date"), F.max("c_date")).first()
    lo, hi = (span[0] or dt.date.min), (span[1] or dt.date.min)
    return f"{lo:%Y%m%d}-{hi:%Y%m%d}_dte{dte[0]}-{dte[1]}_delta{band[0]:.2f}-{band[1]:.2f}"


def quotes_export_by_symbol(spark: SparkSession, root: str, out_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Export the loaded quotes per symbol and combined; report rows written per symbol."""
    out_root = out_root or scratch_path(spark, "quotes")
    rows = cut(quote_ingest(spark, root))
    label = export_label(rows)
    quotes_export(rows, out_root, fmt, label)
    back = read_quotes_back(spark, f"{out_root}/by_symbol_{label}", fmt)
    return back.groupBy("symbol").agg(F.count("*").alias("n_rows"))
