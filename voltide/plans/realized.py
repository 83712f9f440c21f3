"""Realized-volatility reports and the incremental daily job."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.columns import file_date, utc_now
from voltide.session import cut, scratch_path
from voltide.operators import curves as C
from voltide.operators import realized as R
from voltide.operators.correlation import realized_correlation as correlate
from voltide.operators.audit import claimed_days, tally_line
from voltide.operators.audit import spot_reconcile as spot_join
from voltide.schemas import RV_RUNS
from voltide.sources.sinks import append_table, empty_partitions, write_daily, write_table
from voltide.sources.tables import read_parquet, read_quotes, read_table


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars")


def _session(spark: SparkSession, root: str) -> DataFrame:
    return R.session_filter(R.epoch_normalize(_bars(spark, root)))


def _returns(spark: SparkSession, root: str, ks=R.DEFAULT_KS) -> DataFrame:
    return R.log_returns(R.resample_close(_session(spark, root), ks))


def epoch_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Bars with their stamp in epoch milliseconds; unusable stamps dropped."""
    return R.epoch_normalize(_bars(spark, root))


def session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Regular-session bars in New York time."""
    return _session(spark, root)


def resample_close(spark: SparkSession, root: str) -> DataFrame:
    """Last close per K-minute bucket for K = 1, 5, 15, 30."""
    return R.resample_close(_session(spark, root))


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log returns between successive buckets."""
    return _returns(spark, root)


def rv_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility, anchored grid (the default job)."""
    return R.realized_vol(_bars(spark, root), "anchored")


def rv_clock(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility on the clock grid, 09:30 to 16:00."""
    return R.realized_vol(_bars(spark, root), "clock")


def rv_summed(spark: SparkSession, root: str, min_returns: dict[int, int] | None = None) -> DataFrame:
    """Monitor report: sum-of-squares daily variance with a minimum-returns gate."""
    return R.realized_vol(_bars(spark, root), "summed", min_returns=min_returns)


def write_rv_summed(spark: SparkSession, root: str, out_path: str, min_returns: dict[int, int] | None = None) -> DataFrame:
    """Write the monitor report as one combined output ordered by trade_date, symbol, K.

    A range partitioning on the sort keys gives a total order across the output files
    without sending everything through one task.
    """
    rv = rv_summed(spark, root, min_returns)
    rv.repartitionByRange("trade_date", "symbol", "K").sortWithinPartitions("trade_date", "symbol", "K") \
        .write.mode("overwrite").option("compression", "zstd").parquet(out_path)
    return read_parquet(spark, out_path)


def _rv5(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sum_rv(_returns(spark, root, (5,)), 5)


def rv_rolling_21d(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 21-data-day realized volatility from five-minute returns."""
    return R.rv_rolling(_rv5(spark, root), 21)


def rv_term_structure(spark: SparkSession, root: str) -> DataFrame:
    """Daily volatility at 1, 5, 15 and 30 minutes side by side, to compare their noise."""
    return R.rv_term_structure(rv_daily(spark, root))


def rv_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Continuous and jump part of each day's variance, so that single moves don't distort forecasts."""
    return R.rv_jumps(_returns(spark, root, (5,)))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and volume per symbol, from the session's minute bars."""
    return R.daily_bars(R.epoch_normalize(_bars(spark, root)))


def daily_bars_job(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Store the daily bars, one folder per day, and read them back."""
    write_daily(cut(daily_bars(spark, root)), out_path, "trade_date", ["symbol"])
    return read_parquet(spark, out_path)


def rv_signature_ratio(spark: SparkSession, root: str) -> DataFrame:
    """One-minute over thirty-minute realized variance per symbol and day."""
    return R.signature_ratio(_returns(spark, root, (1, 30)))


def realized_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two symbols on each day, from five-minute returns."""
    return correlate(_returns(spark, root, (5,)))


def bar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Session coverage and longest gap per symbol and day."""
    return R.bar_gap_report(_session(spark, root))


def approx_rv_quantiles(spark: SparkSession, root: str, probs=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of annualized RV per K and year (rank error about 1/accuracy)."""
    rv = rv_daily(spark, root).where(F.col("sigma_annualized").isNotNull())
    ps = F.array(*[F.lit(float(p)) for p in probs])
    g = rv.groupBy("K", F.year("trade_date").cast("int").alias("year")).agg(
        F.percentile_approx("sigma_annualized", ps, accuracy).alias("qs")
    )
    return g.select(
        "K", "year", F.posexplode("qs").alias("i", "q")
    ).select("K", "year", ps[F.col("i")].alias("p"), "q")


def iv_rv_spread(spark: SparkSession, root: str) -> DataFrame:
    """Front-expiry ATM volatility minus annualized five-minute realized volatility."""
    fronts = C.front_maturities(C.build_curve_tables(read_quotes(spark, root))["atm"])
    f1 = fronts.where(F.col("maturity_rank") == 1).select(
        "stocks_id", F.col("c_date").alias("trade_date"), "expiration_date", F.col("iv_atm").alias("iv_front"))
    rv = _rv5(spark, root).select("symbol", "trade_date", F.sqrt(F.lit(252.0) * F.col("rv")).alias("rv_ann"))
    sec = read_table(spark, root, "securities").select("stocks_id", "symbol")
    j = f1.join(sec, "stocks_id").join(rv, ["symbol", "trade_date"])
    return j.select(
        "stocks_id", "symbol", "trade_date", "expiration_date", "iv_front", "rv_ann",
        (F.col("iv_front") - F.col("rv_ann")).alias("spread"),
    )


def spot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Quote spot against the last session close of the same day's bars."""
    closes = R.last_session_close(_session(spark, root))
    return spot_join(read_table(spark, root, "option_quotes"), closes, read_table(spark, root, "securities"))


HAR_OUT = "symbol string, n_obs bigint, b0 double, b_d double, b_w double, b_m double"


def har_fit(design: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Per-symbol least squares of ``target`` on (1, d, w, m) from Spark-side sums.

    The sums of cross-products are additive, so Spark aggregates them partially before
    the shuffle; only one row of 15 numbers per symbol reaches Python.  With
    ``symbols``, every listed symbol gets a row, with ``n_obs = 0`` when it has no
    usable day.
    """
    cols = {"1": F.lit(1.0), "d": F.col("d"), "w": F.col("w"), "m": F.col("m"), "y": F.col("target")}
    names = ["1", "d", "w", "m"]
    aggs = [F.count("*").alias("n_obs")]
    for i, a in enumerate(names):
        for b in names[i:]:
            key = f"s_{min(a, b)}{max(a, b)}"
            aggs.append(F.sum(cols[a] * cols[b]).alias(key))
        aggs.append(F.sum(cols[a] * cols["y"]).alias(f"s_{a}y"))
    sums = design.groupBy("symbol").agg(*aggs)
    if symbols is not None:
        sums = symbols.select("symbol").distinct().join(sums, "symbol", "left").fillna(0, subset=["n_obs"])

    # Defined here so that it travels to the Python workers by value.
    def _solve_har(batches):
        # Each input row holds one symbol's sums of cross-products; the 4x4 normal
        # equations are solved here.  Rows are per symbol, so batches stay small.
        names = ["1", "d", "w", "m"]
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                row = row._asdict()
                n = int(row["n_obs"])
                coef = [None] * 4
                if n >= 10:
                    xtx = np.array([[row[f"s_{min(a, b)}{max(a, b)}"] for b in names] for a in names], dtype=float)
                    xty = np.array([row[f"s_{a}y"] for a in names], dtype=float)
                    scale = np.sqrt(np.diag(xtx))
                    if np.all(scale > 0):
                        m = xtx / np.outer(scale, scale)
                        if np.linalg.matrix_rank(m, tol=1e-10) == 4:
                            coef = list(np.linalg.solve(m, xty / scale) / scale)
                out.append((row["symbol"], n, *coef))
            yield pd.DataFrame(out, columns=["symbol", "n_obs", "b0", "b_d", "b_w", "b_m"])

    return sums.mapInPandas(_solve_har, HAR_OUT)


def har_rv_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Heterogeneous autoregressive fit of next-day variance per symbol."""
    daily = _rv5(spark, root)
    return har_fit(R.har_design(daily), daily)


def rv_job(spark: SparkSession, bars: DataFrame, out_path: str, overwrite: bool = False, preset: str = "anchored",
           files: DataFrame | None = None) -> DataFrame:
    """Compute daily RV for the input files' days and write one output per trade_date.

    ``files`` (a ``source_file`` column) names the files to process, by default all that
    ``bars`` has.  A day is written when its own file is among them, from all of ``bars``
    that belong to it; late bars that arrive in another day's file never stand for a day.
    Days whose output already exists are skipped unless ``overwrite``; a recomputed day
    replaces its partition whole, also when it has no rows any more.  Returns one log row per input file: OK with the rows
    written, possibly none, SKIP when its day existed, ERR when its name has no date.
    """
    files = (bars if files is None else files).select("source_file").distinct().withColumn("file_date", file_date("source_file"))
    done = existing_days(spark, out_path)
    own = files.select(F.col("file_date").alias("trade_date")).distinct()
    rv = R.realized_vol(bars, preset).join(own, "trade_date", "left_semi")
    skipped = own.limit(0)
    if done is not None and not overwrite:
        skipped = cut(done)  # as it was before this run writes
        rv = rv.join(done, "trade_date", "left_anti")
    rv = cut(rv)
    _store_days(rv, out_path, own if done is None else own.join(skipped, "trade_date", "left_anti"))
    per_day = rv.groupBy("trade_date").agg(F.count("*").alias("n_rows"))
    log = files.join(per_day.withColumnRenamed("trade_date", "file_date"), "file_date", "left")
    log = log.join(skipped.select(F.col("trade_date").alias("file_date"), F.lit(True).alias("existed")), "file_date", "left")
    status = (
        F.when(F.col("file_date").isNull(), "ERR")
        .when(F.col("existed"), "SKIP")
        .otherwise("OK")
    )
    return log.select(
        F.col("source_file").alias("file_name"), status.alias("status"),
        F.when(status == "OK", F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
        F.when(status == "ERR", F.lit("no date in file name")).when(status == "SKIP", F.lit("exists")).alias("message"),
    )


def _store_days(rv: DataFrame, out_path: str, days: DataFrame) -> None:
    """Replace ``days`` (``trade_date``) of the stored table by their rows in ``rv``, possibly none."""
    if not rv.isEmpty():
        write_table(rv.repartition("trade_date").sortWithinPartitions("trade_date", "symbol", "K"), out_path, ["trade_date"])
    empty_partitions(rv, out_path, "trade_date", days)


def rv_restart_job(spark: SparkSession, root: str, out_path: str, log_path: str) -> DataFrame:
    """Process the landed files that the stored run log doesn't show as finished.

    Each day is computed from all landed bars and written whole, so the order in which files are
    processed doesn't matter; days of finished files stay untouched.  The outcomes are appended
    to ``log_path`` after the days are stored, so a run that stops before does them again with
    the same result.  Prints the tally and returns the new log rows, with their ``trade_date``.
    """
    try:
        runs = cut(read_parquet(spark, log_path))
    except AnalysisException:  # the first run
        runs = spark.createDataFrame([], RV_RUNS)
    claims = cut(claimed_days(read_table(spark, root, "bar_files"), runs))
    days = claims.where("status = 'OK'").select("trade_date")
    rv = cut(R.realized_vol(_bars(spark, root), "anchored").join(days, "trade_date", "left_semi"))
    _store_days(rv, out_path, days)
    first = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    n_rows = F.when(F.col("status") == "OK", F.coalesce("n", F.lit(0))).cast("bigint")
    message = F.when(F.col("status") == "ERR", "no date or no ticker field").when(F.col("status") == "SKIP", "day taken")
    log = cut(claims.join(rv.groupBy("trade_date").agg(F.count("*").alias("n")), "trade_date", "left").select(
        (F.lit(first) + F.monotonically_increasing_id()).alias("run_id"), "file_name", "status", n_rows.alias("n_rows"),
        message.alias("message"), utc_now().alias("finished_at"), "trade_date"))
    append_table(log.drop("trade_date"), log_path)
    print(tally_line(log))
    return log


def rv_restart_run(spark: SparkSession, root: str, out_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Restart the stopped job from the landed run log; the outcome of each unfinished file.

    The landed log is copied to ``log_path`` first if nothing is there, and only the copy grows.
    """
    out_path, log_path = out_path or scratch_path(spark, "rv"), log_path or scratch_path(spark, "rv-log")
    try:
        read_parquet(spark, log_path)
    except AnalysisException:
        append_table(read_table(spark, root, "rv_runs"), log_path)
    return rv_restart_job(spark, root, out_path, log_path).select("file_name", "trade_date", "status", "n_rows")


def existing_days(spark: SparkSession, out_path: str) -> DataFrame | None:
    """Days already present in a per-day output table, or None when nothing was written."""
    try:
        return read_parquet(spark, out_path).select("trade_date").distinct()
    except AnalysisException:
        return None
