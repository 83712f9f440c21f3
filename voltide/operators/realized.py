"""Realized volatility from one-minute bars.

Pipeline: epoch stamps → milliseconds → New York wall clock → session filter →
K-minute buckets (last close) → log returns → daily aggregate.

Plan shape.  Session bars are first reduced to one bar per (symbol, day, stamp) by an
aggregate that combines map-side, so copies of a bar collapse where they are read.
The distinct stamps are then hash-partitioned once by (symbol, trade_date); the bucket
aggregate, the ``lag`` window and the daily aggregate all group on a superset of those
keys and run without another shuffle.  Every K is produced by exploding an array of
widths over one scan, never by a union of K scans.  Distinct stamps of one symbol-day
are bounded by the session length, so a hot ticker spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import (
    at_minute,
    bucket_start_minute,
    epoch_to_ms,
    hms,
    minute_of_day,
    nan_to_null,
    ny_wall_clock,
    project_once,
    time_of_day,
)
from voltide.schemas import RV_COLUMNS

DEFAULT_KS = (1, 5, 15, 30)
TRADING_DAYS = 252
MINUTES_PER_DAY = 1440
# Minimum non-null returns per day for the summed report, by bucket width; other widths need 1.
SUMMED_MIN_RETURNS = {1: 330, 5: 66, 15: 22, 30: 11}

# Session presets: first and last local time kept, and the grid anchor (minute of day).
# ``anchored`` is the default daily job, ``clock`` its earlier form, ``summed`` the monitor report.
PRESETS = {
    "anchored": {"open": "09:29:00", "close": "15:59:00", "anchor": 9 * 60 + 29},
    "clock": {"open": "09:30:00", "close": "16:00:00", "anchor": 0},
    "summed": {"open": "09:30:00", "close": "16:00:59.999999", "anchor": 0},
}


def epoch_normalize(bars: DataFrame, col: str = "window_start") -> DataFrame:
    """Add ``ws_ms``: the stamp in epoch ms, its unit detected per row; unusable stamps dropped."""
    return bars.withColumn("ws_ms", epoch_to_ms(col)).where(F.col("ws_ms").isNotNull())


def session_filter(
    bars: DataFrame,
    open_time: str = "09:29:00",
    close_time: str = "15:59:00",
    ticker_col: str = "ticker",
    close_col: str = "close",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Localise normalised bars to New York time and keep the session, both ends inclusive.

    Bars with no ticker or with a NULL, NaN or non-positive close are dropped, since a log
    return needs two positive prices.  Output: symbol, ts_ny, trade_date, close and the ``extra`` columns.
    """
    ts = ny_wall_clock("ws_ms")
    close = nan_to_null(F.col(close_col))
    local = project_once(bars, F.upper(F.col(ticker_col)).alias("symbol"), ts.alias("ts_ny"), close.alias("close"), *(F.col(c) for c in extra))
    tod = time_of_day("ts_ny")
    return local.where(
        F.col("symbol").isNotNull()
        & (F.col("close") > 0)
        & (tod >= hms(open_time))
        & (tod <= hms(close_time))
    ).select("symbol", "ts_ny", F.to_date("ts_ny").alias("trade_date"), "close", *extra)


def last_per_stamp(session: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date, ts_ny): tied stamps keep the larger close.

    A plain hash aggregate, so repeated bars collapse before anything is multiplied by
    the number of bucket widths, and every later "last close" is an ordinary ``max_by``
    over distinct stamps.
    """
    return session.groupBy("symbol", "trade_date", "ts_ny").agg(F.max("close").alias("close"))


def resample_close(
    session: DataFrame, ks: tuple[int, ...] = DEFAULT_KS, anchor: int = PRESETS["anchored"]["anchor"],
    partition: bool = True,
) -> DataFrame:
    """Last close in each K-minute bucket, for every K, on a grid through minute ``anchor``.

    The latest bar of a bucket wins; bars with the same stamp go to the larger close.
    Empty buckets produce no row.  Output: symbol, trade_date, K, t_bucket, close_k.
    """
    stamps = last_per_stamp(session)
    if partition:
        stamps = stamps.repartition("symbol", "trade_date")
    ks_arr = F.array(*[F.lit(int(k)) for k in ks])
    b = stamps.select(
        "symbol", "trade_date", "ts_ny", "close", F.explode(ks_arr).alias("K"),
        minute_of_day("ts_ny").alias("m"),
    ).withColumn("b", bucket_start_minute("m", "K", anchor))
    g = b.groupBy("symbol", "trade_date", "K", "b").agg(F.max_by("close", "ts_ny").alias("close_k"))
    return g.select(
        "symbol", "trade_date", F.col("K").cast("int").alias("K"),
        at_minute("trade_date", "b").alias("t_bucket"), "close_k",
    )


def log_returns(kbars: DataFrame) -> DataFrame:
    """Log return between successive non-empty buckets of one symbol, day and K."""
    w = Window.partitionBy("symbol", "trade_date", "K").orderBy("t_bucket")
    return kbars.withColumn("r", F.ln(F.col("close_k") / F.lag("close_k").over(w)))


def daily_rv(returns: DataFrame, mean: bool = True, annual_minutes: int | None = MINUTES_PER_DAY) -> DataFrame:
    """Daily realized variance per (symbol, trade_date, K).

    ``mean=True`` gives the mean of r^2 (per-bucket variance), annualised with
    sqrt(252 * minutes_per_day / K); ``mean=False`` gives the sum of r^2, annualised with
    sqrt(252).  ``rv`` is NULL on a day with no return.
    """
    r = F.col("r")
    g = returns.groupBy("symbol", "trade_date", "K").agg(
        F.count("*").alias("n_buckets"),
        F.count(r).alias("n_ret"),
        (F.avg(r * r) if mean else F.sum(r * r)).alias("rv"),
    )
    sigma = F.sqrt(F.col("rv"))
    if mean:
        ann = sigma * F.sqrt(F.lit(float(TRADING_DAYS * annual_minutes)) / F.col("K"))
    else:
        ann = sigma * F.sqrt(F.lit(float(TRADING_DAYS)))
    return g.select(
        "symbol", "trade_date", "n_buckets", "n_ret", "rv", sigma.alias("sigma_daily"),
        ann.alias("sigma_annualized"), "K",
    )


def min_returns_gate(rv: DataFrame, min_returns: dict[int, int] | None = None) -> DataFrame:
    """Keep days with enough returns for their K (the monitor report's coverage gate)."""
    gate = min_returns or SUMMED_MIN_RETURNS
    need = F.lit(1)
    for k, n in sorted(gate.items(), reverse=True):
        need = F.when(F.col("K") == k, F.lit(int(n))).otherwise(need)
    return rv.where(F.col("n_ret") >= need)


def _summed_session(bars: DataFrame) -> DataFrame:
    # The monitor compares HH:MM, so any second of 16:00 is still in session.
    ts = ny_wall_clock("ws_ms")
    local = project_once(bars, F.upper("ticker").alias("symbol"), ts.alias("ts_ny"), nan_to_null(F.col("close")).alias("close"))
    m = minute_of_day("ts_ny")
    return local.where(
        F.col("symbol").isNotNull() & (F.col("close") > 0) & m.between(9 * 60 + 30, 16 * 60)
    ).select("symbol", "ts_ny", F.to_date("ts_ny").alias("trade_date"), "close")


def realized_vol(
    bars: DataFrame,
    preset: str = "anchored",
    ks: tuple[int, ...] = DEFAULT_KS,
    min_returns: dict[int, int] | None = None,
    minutes_per_day: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Daily realized volatility from raw minute bars under one of three presets.

    ``anchored`` (default): session 09:29–15:59, grid through 09:29, mean of r^2.
    ``clock``: session 09:30–16:00, clock grid, mean of r^2.
    ``summed``: session by HH:MM 09:30–16:00, minute-of-hour grid, sum of r^2, with a
    minimum-returns gate per K (``min_returns``, default 330/66/22/11 for 1/5/15/30).
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    p = PRESETS[preset]
    norm = epoch_normalize(bars)
    if preset == "summed":
        sess = _summed_session(norm)
    else:
        sess = session_filter(norm, p["open"], p["close"])
    rets = log_returns(resample_close(sess, ks, p["anchor"]))
    if preset == "summed":
        out = min_returns_gate(daily_rv(rets, mean=False), min_returns)
        return out.select("symbol", "trade_date", "K", "n_buckets", "n_ret", "rv", "sigma_daily", "sigma_annualized")
    return daily_rv(rets, mean=True, annual_minutes=minutes_per_day).select(*RV_COLUMNS)


def daily_sum_rv(returns: DataFrame, k: int) -> DataFrame:
    """Per (symbol, trade_date): sum of r^2 of width ``k``; days without a return dropped."""
    r = F.col("r")
    return (
        returns.where((F.col("K") == k) & r.isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(F.sum(r * r).alias("rv"))
    )


def rv_rolling(daily: DataFrame, days: int = 21) -> DataFrame:
    """Rolling mean of daily variance over the current and up to ``days - 1`` earlier data days."""
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(days - 1), 0)
    return daily.select(
        "symbol", "trade_date",
        F.count("*").over(w).cast("int").alias("n_days"),
        F.avg("rv").over(w).alias("rv_21"),
    ).withColumn("vol_21", F.sqrt(F.lit(float(TRADING_DAYS)) * F.col("rv_21")))


def signature_ratio(returns: DataFrame, fine: int = 1, coarse: int = 30) -> DataFrame:
    """Ratio of fine- to coarse-bucket realized variance per symbol and day."""
    r = F.col("r")
    sq = F.when(r.isNotNull(), r * r)
    g = returns.groupBy("symbol", "trade_date").agg(
        F.sum(F.when(F.col("K") == fine, sq)).alias("rv1"),
        F.sum(F.when(F.col("K") == coarse, sq)).alias("rv30"),
    )
    ratio = F.when(F.col("rv30") != 0, F.col("rv1") / F.col("rv30"))
    return g.select("symbol", "trade_date", "rv1", "rv30", ratio.alias("ratio"))


def bar_gap_report(session: DataFrame, open_minute: int = 9 * 60 + 29, close_minute: int = 15 * 60 + 59) -> DataFrame:
    """Session coverage per symbol and day: minutes with bars, minutes missing, longest gap.

    Gaps are measured between successive distinct minutes with a bar, plus the runs
    before the first and after the last bar of the session.
    """
    n_session = close_minute - open_minute + 1
    mins = session.select("symbol", "trade_date", "ts_ny", minute_of_day("ts_ny").alias("m"))
    per_min = mins.groupBy("symbol", "trade_date", "m").agg(F.min("ts_ny").alias("t0"), F.max("ts_ny").alias("t1"))
    w = Window.partitionBy("symbol", "trade_date").orderBy("m")
    gaps = per_min.withColumn("gap", F.col("m") - F.coalesce(F.lag("m").over(w), F.lit(open_minute - 1)) - 1)
    g = gaps.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("n_minutes"),
        F.max("gap").alias("inner_gap"),
        F.max("m").alias("last_m"),
        F.min("t0").alias("first_bar"),
        F.max("t1").alias("last_bar"),
    )
    tail = F.lit(close_minute) - F.col("last_m")
    return g.select(
        "symbol", "trade_date",
        F.col("n_minutes").cast("int").alias("n_minutes"),
        (F.lit(n_session) - F.col("n_minutes")).cast("int").alias("n_missing"),
        F.greatest(F.col("inner_gap"), tail).cast("int").alias("longest_gap"),
        "first_bar", "last_bar",
    )


def last_session_close(session: DataFrame) -> DataFrame:
    """Close of the latest session bar per symbol and day (ties to the larger close)."""
    return last_per_stamp(session).groupBy("symbol", "trade_date").agg(
        F.max_by("close", "ts_ny").alias("bar_close")
    )


HAR_FEATURES = ("d", "w", "m")


def har_design(daily: DataFrame, week: int = 5, month: int = 22) -> DataFrame:
    """Rows of the heterogeneous autoregressive model: today's, weekly and monthly mean
    variance, and tomorrow's variance as target, over the days that have data."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    x = daily.select(
        "symbol", "trade_date", F.col("rv").alias("d"),
        F.avg("rv").over(w.rowsBetween(-(week - 1), 0)).alias("w"),
        F.avg("rv").over(w.rowsBetween(-(month - 1), 0)).alias("m"),
        F.count("*").over(w.rowsBetween(-(month - 1), 0)).alias("n_hist"),
        F.lead("rv").over(w).alias("target"),
    )
    return x.where((F.col("n_hist") == month) & F.col("target").isNotNull())


def rv_term_structure(daily: DataFrame) -> DataFrame:
    """Annualized volatility at every bucket width side by side, per symbol and day.

    ``slope`` is that of log variance against log width.  Independent returns give about 1;
    noise between buckets lowers it.  NULL when fewer than two widths have a variance.
    """
    k, rv = F.col("K"), F.col("rv")
    vols = [F.max(F.when(k == n, F.col("sigma_annualized"))).alias(f"vol_{n}") for n in DEFAULT_KS]
    slope = F.regr_slope(F.when(rv > 0, F.ln(rv)), F.ln(k.cast("double")))
    return daily.groupBy("symbol", "trade_date").agg(*vols, slope.alias("slope"))


def rv_jumps(returns: DataFrame) -> DataFrame:
    """Daily variance split into a continuous part (bipower variation) and jumps.

    ``returns`` hold one bucket width.  A jump enters the squared returns, but hardly the
    products of neighbours.  Days with fewer than two returns have no row.
    """
    r, n = F.col("r"), F.col("n_ret")
    w = Window.partitionBy("symbol", "trade_date").orderBy("t_bucket")
    x = returns.where(r.isNotNull()).withColumn("both", F.abs(r) * F.abs(F.lag("r").over(w)))
    days = x.groupBy("symbol", "trade_date").agg(F.count("*").alias("n_ret"), F.sum(r * r).alias("rv"), F.sum("both").alias("both"))
    days = days.where(n >= 2).withColumn("bv", F.pi() / 2 * n / (n - 1) * F.col("both"))
    jump = F.greatest(F.col("rv") - F.col("bv"), F.lit(0.0))
    return days.select("symbol", "trade_date", "n_ret", "rv", "bv", jump.alias("jump"),
                       F.when(F.col("rv") > 0, jump / F.col("rv")).alias("jump_share"))


def daily_bars(bars: DataFrame) -> DataFrame:
    """One price and volume bar per symbol and day from the normalised minute bars of the session.

    Of several bars with one stamp the largest counts, by close, volume, transactions, open,
    high and low; both steps combine map-side.
    """
    prices = ("open", "high", "low")
    plain = bars.select(*(nan_to_null(F.col(c)).alias(c) if c in prices else c for c in bars.columns))
    sess = session_filter(plain, extra=("volume", "transactions", *prices))
    # Structs compare field by field with NULL lowest, so a known value wins.
    best = F.max(F.struct("close", "volume", "transactions", *prices)).alias("b")
    stamps = sess.groupBy("symbol", "trade_date", "ts_ny").agg(best).select("symbol", "trade_date", "ts_ny", "b.*")
    return stamps.groupBy("symbol", "trade_date").agg(
        F.min_by("open", "ts_ny").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts_ny").alias("close"), F.sum("volume").alias("volume"),
        F.sum("transactions").alias("transactions"), F.count("*").alias("n_bars"),
    )
