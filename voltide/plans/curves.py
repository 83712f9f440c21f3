"""Curve reports and jobs over a folder of landed tables.

Report functions take ``(spark, root)``, where ``root`` holds ``option_quotes.parquet``
and its neighbours, and return a DataFrame without side effects.  Job functions also
write curated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.session import cut
from voltide.operators import curves as C
from voltide.schemas import ATM_COLUMNS
from voltide.sources.sinks import write_by_year, write_maturities, write_table
from voltide.sources.tables import read_parquet, read_quotes

CURVE_TABLES = ("pairs", "atm", "smile_slope", "curve_header")


def _quotes_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    # Date bounds are literal filters on c_date, so Parquet row groups and year
    # partitions are pruned at the scan.
    q = read_quotes(spark, root)
    if start is not None:
        q = q.where(F.col("c_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        q = q.where(F.col("c_date") <= F.lit(str(end)).cast("date"))
    return q


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return C.build_curve_tables(read_quotes(spark, root))


def option_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Scored call/put pairs passing the quality gates."""
    return C.option_pairs(read_quotes(spark, root))


def atm_vol(spark: SparkSession, root: str) -> DataFrame:
    """ATM volatility per slice with the fallback rule."""
    return _tables(spark, root)["atm"]


def atm_bracket(spark: SparkSession, root: str) -> DataFrame:
    """ATM volatility only for slices whose strikes bracket spot."""
    return C.atm_bracket(C.option_pairs(read_quotes(spark, root)))


def smile_slope(spark: SparkSession, root: str) -> DataFrame:
    """Weighted near-the-money smile slope per slice."""
    return _tables(spark, root)["smile_slope"]


def curve_header(spark: SparkSession, root: str) -> DataFrame:
    """Level and slope of every curve."""
    return _tables(spark, root)["curve_header"]


def smile_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    """Model volatility at each quoted strike beside the market mid."""
    t = _tables(spark, root)
    return C.smile_reconstruct(t["curve_header"], t["pairs"])


def smile_surface_grid(spark: SparkSession, root: str) -> DataFrame:
    """Model volatility of each curve on a fixed log-moneyness grid."""
    return C.smile_surface_grid(_tables(spark, root)["curve_header"])


def atm_panel(spark: SparkSession, root: str) -> DataFrame:
    """Curve header with the quote-tightness flag."""
    return C.atm_panel(C.option_pairs(read_quotes(spark, root)))


def _fronts(spark: SparkSession, root: str) -> DataFrame:
    return C.front_maturities(_tables(spark, root)["atm"])


def front_maturities(spark: SparkSession, root: str) -> DataFrame:
    """ATM volatility of the five nearest expiries per security and day."""
    return _fronts(spark, root)


def iv_rank_1y(spark: SparkSession, root: str) -> DataFrame:
    """30-day volatility within its security's own past year, to screen for dear and cheap options."""
    return C.iv_rank_1y(constant_maturity_atm(spark, root).where("tenor_days = 30"))


def term_spread(spark: SparkSession, root: str) -> DataFrame:
    """Second-nearest minus nearest expiry ATM volatility."""
    return C.term_spread(_fronts(spark, root))


def atm_iv_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of front-expiry ATM volatility."""
    return C.atm_iv_change(_fronts(spark, root))


def slope_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cross-sectional rank of the front-expiry smile slope."""
    return C.slope_rank_daily(_tables(spark, root)["curve_header"])


def constant_maturity_atm(spark: SparkSession, root: str) -> DataFrame:
    """ATM volatility at fixed tenors, interpolated in total variance."""
    return C.constant_maturity_atm(_tables(spark, root)["atm"])


def atm_skew_25d(spark: SparkSession, root: str) -> DataFrame:
    """Put-wing minus call-wing volatility at 25 delta per slice."""
    return C.atm_skew_25d(C.option_pairs(read_quotes(spark, root)))


def spread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quote tightness per security and year."""
    return C.spread_stats(C.option_pairs(read_quotes(spark, root)))


def curve_build(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Curve headers computed only from legs of ``year`` (every year when None)."""
    start, end = (None, None) if year is None else (dt.date(year, 1, 1), dt.date(year, 12, 31))
    return C.build_curve_tables(_quotes_between(spark, root, start, end))["curve_header"]


def curve_rebuild_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Curve headers computed only from legs with ``start <= c_date <= end`` (inclusive)."""
    return C.build_curve_tables(_quotes_between(spark, root, start, end))["curve_header"]


def write_curve_tables(tables: dict[str, DataFrame], out_root: str, years: DataFrame | None = None) -> None:
    """Write the four curve tables, each partitioned by year; only the years present are
    replaced, and those of ``years`` that have no rows any more are emptied.  The first
    failing write raises, leaving later tables and other years as they were."""
    for name in CURVE_TABLES:
        write_by_year(tables[name], f"{out_root.rstrip('/')}/{name}", scope=years)


def _computed_once(quotes: DataFrame) -> dict[str, DataFrame]:
    """The four curve tables for storing.

    Each is written by itself, so the pairs and the slice statistics behind them are checkpointed
    to the shared checkpoint folder once rather than recomputed per table.
    """
    pairs = cut(C.option_pairs(quotes))
    stats = cut(C.curve_stats(pairs))
    return {
        "pairs": pairs,
        "atm": stats.select(*ATM_COLUMNS),
        "smile_slope": stats.where(F.col("n_band") > 0).select(*C.SLICE, "slope"),
        "curve_header": C.curve_header(stats),
    }


def build_curves_job(spark: SparkSession, root: str, out_root: str, year: int | None = None) -> DataFrame:
    """Build and store pairs, ATM, slope and header for one year (or all years).

    Rebuilding a year overwrites only that year's partitions.
    """
    start, end = (None, None) if year is None else (dt.date(year, 1, 1), dt.date(year, 12, 31))
    quotes = _quotes_between(spark, root, start, end)
    write_curve_tables(_computed_once(quotes), out_root, _years(spark, out_root) if year is None else spark.range(year, year + 1).toDF("year"))
    return read_stored(spark, out_root, "curve_header", start, end)


def _years(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Years of the stored pairs, or None before the first build."""
    try:
        return read_parquet(spark, f"{out_root.rstrip('/')}/pairs").select("year").distinct()
    except AnalysisException:
        return None


def read_stored(spark: SparkSession, out_root: str, name: str, start=None, end=None) -> DataFrame:
    """A stored curve table, optionally limited to a date range (pruned by year)."""
    df = read_parquet(spark, f"{out_root.rstrip('/')}/{name}")
    if start is not None:
        df = df.where((F.col("year") >= start.year) & (F.col("c_date") >= F.lit(str(start)).cast("date")))
    if end is not None:
        df = df.where((F.col("year") <= end.year) & (F.col("c_date") <= F.lit(str(end)).cast("date")))
    return df.drop("year")


def _progress_path(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/_progress"


def finished_years(spark: SparkSession, out_root: str, run_key: str) -> set[int]:
    """Years that a stopped range rebuild with this key has finished (the restart record).

    A run that completed leaves a mark without a year; what lies before it counts no more.
    """
    try:
        done = read_parquet(spark, _progress_path(out_root)).where(F.col("run_key") == run_key)
        marks = [(r["finished_at"], r["year"]) for r in done.collect()]  # a row per year and run
        last = max((at for at, year in marks if year is None), default=None)
        return {year for at, year in marks if year is not None and (last is None or at > last)}
    except AnalysisException:
        return set()


def _mark(spark: SparkSession, out_root: str, run_key: str, year: int | None) -> None:
    row = spark.createDataFrame([(run_key, year)], "run_key string, year int")
    row.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(_progress_path(out_root))


def rebuild_range_job(spark: SparkSession, root: str, out_root: str, start=None, end=None) -> DataFrame:
    """Backfill the curve tables for trade dates in [start, end], one year at a time.

    For each year, the stored rows of that year outside the range are kept and the
    rows inside are recomputed from legs in the range; the merged year is checkpointed
    (cutting its lineage to the stored files) and then replaces that year's partition.
    A progress row per finished year lets a restart skip years already done, so a
    stopped run followed by a rerun leaves the same tables as one uninterrupted run.
    After a completed run the next one rebuilds every year again.
    """
    quotes = read_quotes(spark, root)
    if start is None or end is None:
        span = quotes.agg(F.min("c_date").alias("s"), F.max("c_date").alias("e")).first()
        start = start or span["s"]
        end = end or span["e"]
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    run_key = f"{start.isoformat()}..{end.isoformat()}"
    done = finished_years(spark, out_root, run_key)
    for year in range(start.year, end.year + 1):
        if year in done:
            continue
        lo, hi = max(start, dt.date(year, 1, 1)), min(end, dt.date(year, 12, 31))
        fresh = _computed_once(_quotes_between(spark, root, lo, hi))
        merged = {}
        for name in CURVE_TABLES:
            new = fresh[name].withColumn("year", F.lit(year))
            try:
                old = read_parquet(spark, f"{out_root.rstrip('/')}/{name}").where(F.col("year") == year)
                old = old.where((F.col("c_date") < F.lit(str(lo)).cast("date")) | (F.col("c_date") > F.lit(str(hi)).cast("date")))
                new = old.unionByName(new.select(*old.columns))
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
            merged[name] = cut(new)
        for name in CURVE_TABLES:
            write_table(merged[name], f"{out_root.rstrip('/')}/{name}", ["year"], scope=spark.range(year, year + 1).toDF("year"))
        _mark(spark, out_root, run_key, year)
    _mark(spark, out_root, run_key, None)
    return read_stored(spark, out_root, "curve_header", start, end)


def write_front_maturities(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Store the five nearest maturities, one output per rank, ordered by day and security."""
    fronts = _fronts(spark, root)
    write_maturities(fronts, out_path)
    return read_parquet(spark, out_path)


def write_atm_panel(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Store the ATM panel as a signal table partitioned by year."""
    write_by_year(atm_panel(spark, root), out_path)
    return read_parquet(spark, out_path).drop("year")

