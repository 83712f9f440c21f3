"""Loading reports and jobs: universe, request grid, quote and bar ingestion."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.session import cut, scratch_path
from voltide.operators import audit as A
from voltide.operators import ingest as I
from voltide.sources.sinks import append_table, write_by_symbol, write_daily, write_quotes, write_table
from voltide.sources.tables import read_landed_bars, read_parquet, read_partitions, read_table


def _raw_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "option_quotes")


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """The user's ticker list as a distinct upper-case symbol set."""
    return I.symbol_universe(read_table(spark, root, "ticker_list"), upper=True)


def date_chunks(spark: SparkSession, root: str) -> DataFrame:
    """31-day request chunks of every calendar year with quotes."""
    years = I.year_ranges(_raw_quotes(spark, root))
    return I.date_chunks(years).select("year", "chunk_start", "chunk_end")


def request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Backfill requests: symbol (case kept) x chunk x side, with delta and DTE bands."""
    symbols = I.symbol_universe(read_table(spark, root, "ticker_list"), upper=False)
    return I.request_grid(symbols, date_chunks(spark, root))


def select_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed legs that some backfill request would have returned."""
    return I.select_quotes(_raw_quotes(spark, root), request_grid(spark, root), read_table(spark, root, "securities"))


def dedup_quotes(spark: SparkSession, root: str) -> DataFrame:
    """First delivered row per contract key."""
    return I.dedup_quotes(_raw_quotes(spark, root))


def delta_band(spark: SparkSession, root: str) -> DataFrame:
    """Delivered legs inside the 0.20-0.50 delta band."""
    return I.delta_band(_raw_quotes(spark, root), 0.20, 0.50)


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The combined quote load: selected, de-duplicated, band-checked, symbol-tagged."""
    return I.quote_ingest(_raw_quotes(spark, root), request_grid(spark, root), read_table(spark, root, "securities"))


def quote_ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the grid that still lack a successful ledger entry."""
    return A.pending_requests(request_grid(spark, root), read_table(spark, root, "load_ledger"))


def _request_counts(spark: SparkSession, root: str) -> DataFrame:
    return I.request_row_counts(_raw_quotes(spark, root), request_grid(spark, root), read_table(spark, root, "securities"))


def ingestion_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The audit row of every request: parameters, rows matched and outcome."""
    return A.ledger_rows(_request_counts(spark, root), first_id=1)


def bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bars of readable files whose ticker is in the universe, ticker upper-cased."""
    return I.bar_ingest(
        read_table(spark, root, "minute_bars"), read_table(spark, root, "bar_files"), symbol_universe(spark, root)
    )


def trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Exchange session dates over the span of the quotes."""
    return I.trading_days(I.span_of(_raw_quotes(spark, root), "c_date"), read_table(spark, root, "holidays"))


def quote_ingest_job(spark: SparkSession, root: str, out_root: str, ledger_path: str, fmt: str = "parquet") -> DataFrame:
    """Run the quote load against landed files and store it like the loader's raw folder.

    Writes one output per symbol (``<out_root>/by_symbol/symbol=...``) and, apart from
    it, one combined output (``<out_root>/combined``); readers use one or the other,
    never both, so no leg is read twice.  Appends one ledger row per request.
    """
    rows = cut(quote_ingest(spark, root))
    write_by_symbol(rows, f"{out_root}/by_symbol", fmt)
    write_quotes(rows, f"{out_root}/combined", fmt)
    try:
        first = read_parquet(spark, ledger_path).agg(F.max("id")).first()[0] or 0
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        first = 0
    append_table(A.ledger_rows(_request_counts(spark, root), first_id=first + 1), ledger_path)
    return rows


def quote_backfill_job(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Load the quotes of every year that isn't finished yet, one year at a time; returns the ledger.

    A year's quotes replace ``<out_root>/quotes/year=...``.  Its ledger rows, one for each request,
    go to ``<out_root>/ledger/year=...`` after them and make the year count: readers take finished
    years only (``read_backfill``), and a run that was stopped anywhere does the open year again
    from its start.  So any number of stops and restarts ends in the same stored quotes.
    """
    symbols = I.symbol_universe(read_table(spark, root, "ticker_list"), upper=False)
    securities, chunks = read_table(spark, root, "securities"), cut(date_chunks(spark, root))
    done, last_id = _finished(spark, out_root)
    years = sorted(r["year"] for r in chunks.select("year").distinct().collect())  # calendar years
    for year in years:
        if year in done:
            continue
        first, end = (F.lit(f"{year}-{day}").cast("date") for day in ("01-01", "12-31"))
        quotes = _raw_quotes(spark, root).where(F.col("c_date").between(first, end))
        grid = I.request_grid(symbols, chunks.where(F.col("year") == year))
        this = spark.range(year, year + 1).select(F.col("id").cast("int").alias("year"))
        rows = cut(I.quote_ingest(quotes, grid, securities).withColumn("year", F.lit(year)))
        write_table(rows.repartitionByRange("c_date", "stocks_id", "price_strike"), f"{out_root}/quotes", ["year"], scope=this)
        ledger = cut(A.ledger_rows(I.request_row_counts(quotes, grid, securities), first_id=last_id + 1).withColumn("year", F.lit(year)))
        write_table(ledger, f"{out_root}/ledger", ["year"])
        last_id = ledger.agg(F.max("id")).first()[0] or last_id
    return read_parquet(spark, f"{out_root}/ledger") if years else A.ledger_rows(_request_counts(spark, root)).withColumn("year", F.lit(0))


def _finished(spark: SparkSession, out_root: str) -> tuple[set[int], int]:
    """Years with ledger rows, and the largest id among them."""
    try:
        found = read_parquet(spark, f"{out_root}/ledger").groupBy("year").agg(F.max("id").alias("id")).collect()
    except AnalysisException:  # the first run
        found = []
    return {r["year"] for r in found}, max((r["id"] for r in found), default=0)


def read_backfill(spark: SparkSession, out_root: str) -> DataFrame:
    """Stored quotes of all finished years, with their ``year``."""
    return read_partitions(spark, f"{out_root}/quotes", "year", read_parquet(spark, f"{out_root}/ledger"))


def quote_backfill(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the backfill of all years and report requests, stored rows and stored bytes for each."""
    out_root = out_root or scratch_path(spark, "backfill")
    ledger = quote_backfill_job(spark, root, out_root)
    count = lambda status: F.count_if(F.col("status") == status)
    requests = ledger.groupBy("year").agg(F.count("*").alias("n_requests"), count("ok").alias("n_ok"), count("empty").alias("n_empty"))
    if requests.isEmpty():
        stored = requests.select("year", F.lit(0).alias("n_rows"), F.lit(0).alias("bytes"))
    else:
        files = read_backfill(spark, out_root).groupBy("year", "_metadata.file_path").agg(
            F.count("*").alias("n"), F.max("_metadata.file_size").alias("size"))
        stored = files.groupBy("year").agg(F.sum("n").alias("n_rows"), F.sum("size").alias("bytes"))
    return requests.join(stored, "year", "left").select(
        F.col("year").cast("int").alias("year"), "n_requests", "n_ok", "n_empty",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "bytes")))


def bar_ingest_job(spark: SparkSession, root: str, out_path: str, landed: str | None = None) -> DataFrame:
    """Load bars, write one output per file date and print the tally; returns the day status table.

    Bars come from the gzip files below the folder ``landed`` that the manifest names, or,
    without it, from the ``minute_bars`` table.  A day with no kept rows writes nothing;
    its status says EMPTY, MISSING or ERROR.  Files whose name has no date belong to no
    day: they aren't loaded, and the tally counts them as UNDATED.
    """
    from voltide.functions.columns import file_date

    manifest, universe = read_table(spark, root, "bar_files"), symbol_universe(spark, root)
    bars = read_landed_bars(spark, manifest, landed) if landed else read_table(spark, root, "minute_bars")
    kept = cut(I.bar_ingest(bars, manifest, universe).withColumn("file_date", file_date("source_file")).where(F.col("file_date").isNotNull()))
    write_daily(kept, out_path, "file_date", ["ticker", "window_start"], scope=True)
    status = A.status_from_counts(manifest, kept.groupBy("source_file").agg(F.count("*").alias("n")), read_table(spark, root, "holidays"))
    undated = A.bar_file_dates(manifest).where("file_date is null").select(F.lit("UNDATED").alias("status"))
    print(A.tally_line(status.select("status").union(undated)))
    return status


def flatfile_load(spark: SparkSession, root: str, landed: str, out_path: str) -> DataFrame:
    """Load the bar files below ``landed`` for the requested universe; returns the stored bars.

    ``trade_date`` is the date in the file's name, so that a late bar stays with the file it came
    in.  Files without a date or a ticker field give no rows and don't stop the others.
    """
    bar_ingest_job(spark, root, out_path, landed)
    columns = ["ticker", "volume", "open", "close", "high", "low", "window_start", "transactions", "source_file"]
    try:
        bars = read_parquet(spark, out_path)
    except AnalysisException:  # no file had a bar of the universe, so nothing is stored
        bars = read_table(spark, root, "minute_bars").limit(0).withColumn("file_date", F.lit(None))
    return bars.select(F.col("file_date").cast("date").alias("trade_date"), *columns)


def quotes_export(rows: DataFrame, out_root: str, fmt: str = "parquet", label: str = "") -> None:
    """Write quotes per symbol and combined, named by symbol and request parameters."""
    tag = f"_{label}" if label else ""
    write_by_symbol(rows, f"{out_root}/by_symbol{tag}", fmt)
    write_quotes(rows, f"{out_root}/combined{tag}", fmt)


def read_quotes_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    from voltide.schemas import OPTION_QUOTES

    if fmt == "parquet":
        return read_parquet(spark, path)
    return spark.read.option("header", True).schema(OPTION_QUOTES).csv(path)

