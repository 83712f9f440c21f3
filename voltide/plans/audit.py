"""Audit reports over a folder of landed tables: quality, coverage and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltide.operators import audit as A
from voltide.plans.ingest import symbol_universe
from voltide.session import cut
from voltide.sources.tables import LANDED_TABLES, read_parquet, read_quotes, read_table


def quote_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each rule the curve build relies on."""
    return A.quote_contract_check(read_quotes(spark, root))


def coverage_report(spark: SparkSession, root: str, since: str = "2007-01-01") -> DataFrame:
    """First date, last date and rows per security since ``since``, largest first."""
    return A.coverage(read_table(spark, root, "option_quotes"), since)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each landed table."""
    return A.table_row_counts({name: read_table(spark, root, name) for name in LANDED_TABLES})


def quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable quote legs with the first reason each breaks."""
    return A.quarantined(A.label_quotes(read_table(spark, root, "option_quotes")))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable minute bars with the first reason each breaks."""
    return A.quarantined(A.label_bars(read_table(spark, root, "minute_bars")))


def quarantine_job(spark: SparkSession, root: str, out_root: str, table: str = "option_quotes") -> DataFrame:
    """Split a landed table into ``<out_root>/clean`` and ``<out_root>/quarantine``.

    The labelled rows are checkpointed once, so both writes read the same labels and
    every input row lands in exactly one of the two tables.  Returns the quarantine.
    """
    raw = read_table(spark, root, table)
    labelled = cut(A.label_quotes(raw) if table == "option_quotes" else A.label_bars(raw))
    A.clean(labelled).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_root}/clean")
    A.quarantined(labelled).write.mode("overwrite").option("compression", "zstd").parquet(f"{out_root}/quarantine")
    return read_parquet(spark, f"{out_root}/quarantine")


def bar_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date and readability of each landed bar file."""
    return A.bar_file_dates(read_table(spark, root, "bar_files"))


def bar_load_status(spark: SparkSession, root: str) -> DataFrame:
    """OK / EMPTY / MISSING / ERROR per expected trading day."""
    return A.bar_load_status(
        read_table(spark, root, "bar_files"), read_table(spark, root, "minute_bars"),
        read_table(spark, root, "holidays"), symbol_universe(spark, root),
    )


def bar_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines announced versus rows landed, late bars and bad stamps per file."""
    return A.bar_file_audit(read_table(spark, root, "bar_files"), read_table(spark, root, "minute_bars"))


def bar_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting bars per file and symbol, to chase bad deliveries."""
    return A.bar_duplicate_report(read_table(spark, root, "minute_bars"))


def off_calendar_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quote and bar rows dated on weekends or holidays."""
    return A.off_calendar_rows(
        read_table(spark, root, "option_quotes"), read_table(spark, root, "minute_bars"),
        read_table(spark, root, "holidays"),
    )


def quote_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing trading days per security between its first and last quote."""
    return A.quote_coverage_gaps(read_table(spark, root, "option_quotes"), read_table(spark, root, "holidays"))


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, outcomes, rows and bytes per symbol and year."""
    return A.ledger_summary(read_table(spark, root, "load_ledger"))


def ledger_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose latest attempt failed."""
    return A.ledger_retry_queue(read_table(spark, root, "load_ledger"))


def ledger_load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Reported versus landed rows per successful request, plus unledgered loads."""
    return A.ledger_load_reconcile(read_table(spark, root, "load_ledger"), read_table(spark, root, "option_quotes"))


def universe_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Where each known symbol appears: list, master, quotes, bars."""
    return A.universe_reconcile(
        symbol_universe(spark, root), read_table(spark, root, "securities"),
        read_table(spark, root, "option_quotes"), read_table(spark, root, "minute_bars"),
    )


def rv_resume(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar files the daily RV job has not finished."""
    return A.rv_resume(read_table(spark, root, "bar_files"), read_table(spark, root, "rv_runs"))


def approx_distinct_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct contracts quoted per day."""
    return A.approx_distinct_contracts(read_table(spark, root, "option_quotes"))


def quote_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Trade dates delivered by each successful load and the delay to its request."""
    return A.quote_load_latency(read_table(spark, root, "load_ledger"), read_table(spark, root, "option_quotes"))
