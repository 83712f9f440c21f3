"""Implied-volatility curves: call/put pairs, at-the-money volatility, smile slope, headers.

Plan shape.  The pairing aggregate (slice, strike) combines legs map-side before its
shuffle, so repeated and re-delivered copies of a leg collapse where they are read,
however many there are.  The pairs (at most one per strike) are then shuffled by slice
(security, trade date, expiry) once, and ATM level, smile slope and header all come out
of that single slice aggregate: one scan of the legs feeds every curve table.  A slice
is small (one expiry of one security on one day), so a security that holds a large
share of all rows still spreads over many partitions through its days and expiries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.schemas import ATM_COLUMNS, HEADER_COLUMNS, PAIRS_COLUMNS

SLICE = ["stocks_id", "c_date", "expiration_date"]

# Quality gates of a pair, as the curve build defines them.
MIN_IVOL, MAX_IVOL = 0.01, 5.0
MIN_DTE, MAX_DTE = 1.0, 730.0
MAX_ABS_X = 1.0
# Floors that keep divisions finite.
DTE_FLOOR = 1e-6
TAU_FLOOR = 1e-6
WEIGHT_EPS = 1e-6
# Near-the-money band of the smile fit, in log-moneyness.
SLOPE_BAND = 0.3
# Moneyness scaling of the smile slope: X = SLOPE_SCALE * x / sqrt(tau).
SLOPE_SCALE = 10.0

_LEG_VALUES = ["iv", "delta", "vega", "ask", "bid", "underlying_price", "dte"]


def quote_legs(quotes: DataFrame) -> DataFrame:
    """Legs usable for pairing: side 'c' or 'p' (case-insensitive), iv, vega and dte present.

    ``quotes`` must already have NaN turned into NULL (``sources.tables.clean_quotes``).
    """
    side = F.lower(F.col("call_put"))
    return (
        quotes.select(*SLICE, F.col("price_strike").alias("K"), side.alias("side"), "load_id", *_LEG_VALUES)
        .where(F.col("side").isin("c", "p"))
        .where(F.col("iv").isNotNull() & F.col("vega").isNotNull() & F.col("dte").isNotNull())
    )


def _best_leg(side: str) -> Column:
    """The preferred leg of one side of a strike, as a struct.

    ``min`` over a struct compares field by field, so the leading fields are the choice
    rule: the largest load_id (latest delivery), then the smallest iv, ask and bid with
    NULLs last.  Legs still tied are told apart by their other values, smallest first
    and again NULLs last, so a complete leg is preferred to a copy with a missing value.
    """
    fields = [(-F.col("load_id")).alias("neg_load"), F.col("iv").alias("iv")]
    for c, name in (("ask", "ask"), ("bid", "bid"), ("delta", "delta"), ("vega", "vega"),
                    ("underlying_price", "spot"), ("dte", "dte")):
        fields += [F.col(c).isNull().alias(f"{name}_null"), F.col(c).alias(name)]
    return F.min(F.when(F.col("side") == side, F.struct(*fields))).alias(side)


def resolved_legs(quotes: DataFrame) -> DataFrame:
    """One row per slice and strike ``K`` with the preferred call ``c`` and put ``p``, NULL if there is none.

    Choosing the legs is a single aggregate that combines repeated deliveries before its shuffle.
    """
    return quote_legs(quotes).groupBy(*SLICE, "K").agg(_best_leg("c"), _best_leg("p"))


def option_pairs(quotes: DataFrame) -> DataFrame:
    """Match each call with the put of the same slice and strike, score it, apply the gates.

    Per (slice, strike, side) the latest-delivered leg wins, so repeated and re-delivered
    legs never multiply pairs.  Choosing the leg and pairing are a single aggregate on
    (slice, strike) with map-side combining; there is no join.
    """
    both = resolved_legs(quotes).where(F.col("c").isNotNull() & F.col("p").isNotNull())
    c, p = F.col("c"), F.col("p")
    mean_dte = (c["dte"] + p["dte"]) / F.lit(2.0)
    delta_c01 = F.coalesce(F.least(F.greatest(c["delta"], F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    pairs = both.select(
        "c_date", "stocks_id", "expiration_date", "K",
        ((c["spot"] + p["spot"]) / F.lit(2.0)).alias("S"),
        F.greatest(mean_dte, F.lit(DTE_FLOOR)).alias("dte"),
        (mean_dte / F.lit(365.0)).alias("tau"),
        delta_c01.alias("delta_c01"),
        c["iv"].alias("iv_c"), p["iv"].alias("iv_p"),
        c["vega"].alias("vega_c"), p["vega"].alias("vega_p"),
        F.least(c["ask"] - c["bid"], p["ask"] - p["bid"]).alias("width_lo"),
    )
    vega_sum = F.col("vega_c") + F.col("vega_p")
    pairs = pairs.select(
        "*",
        (F.col("iv_c") * (1 - F.col("delta_c01")) + F.col("iv_p") * F.col("delta_c01")).alias("ivol_mid"),
        F.when((F.col("width_lo") > 0) & (vega_sum > 0), F.col("width_lo") / vega_sum).alias("half_spread_norm"),
        F.when(F.col("S") > 0, F.ln(F.col("K") / F.col("S"))).alias("x"),
    )
    return pairs.where(
        (F.col("vega_c") > 0)
        & (F.col("vega_p") > 0)
        & F.col("ivol_mid").between(MIN_IVOL, MAX_IVOL)
        & (F.abs(F.col("x")) < MAX_ABS_X)
        & F.col("dte").between(MIN_DTE, MAX_DTE)
    ).select(*PAIRS_COLUMNS)


def _below_above() -> list[Column]:
    """Nearest strike at or below, and at or above, each pair's own spot, with its mid vol."""
    below = F.when(F.col("K") <= F.col("S"), F.col("K"))
    above = F.when(F.col("K") >= F.col("S"), F.col("K"))
    return [
        F.max(below).alias("K_below"),
        F.max_by("ivol_mid", below).alias("iv_below"),
        F.min(above).alias("K_above"),
        F.min_by("ivol_mid", above).alias("iv_above"),
    ]


def _iv_atm() -> Column:
    kb, ka, ib, ia, s = (F.col(n) for n in ("K_below", "K_above", "iv_below", "iv_above", "S"))
    interp = F.when(
        kb.isNotNull() & ka.isNotNull() & (ka != kb),
        ib + (ia - ib) * (s - kb) / (ka - kb),
    )
    return F.coalesce(F.col("iv_exact"), interp, ib, ia)


def _slope_sums(band: float) -> list[Column]:
    """Weighted moments of the near-the-money smile, over pairs with ``|x| <= band``.

    Y is the mid volatility itself: the fit has an intercept, so subtracting the slice's
    ATM level (a constant within the slice) leaves the slope unchanged, and ATM level and
    slope can come out of one aggregate without a join back to the ATM table.
    """
    hsn = F.col("half_spread_norm")
    near = F.abs(F.col("x")) <= band
    X = F.lit(SLOPE_SCALE) * F.col("x") / F.sqrt(F.greatest(F.col("tau"), F.lit(TAU_FLOOR)))
    Y = F.col("ivol_mid")
    w = F.when(hsn.isNull() | (hsn <= 0), F.lit(1.0)).otherwise(1.0 / (hsn * hsn + WEIGHT_EPS))

    def s(e: Column, name: str) -> Column:
        return F.sum(F.when(near, e)).alias(name)

    return [
        F.count(F.when(near, 1)).alias("n_band"),
        s(w, "sw"), s(w * X, "swx"), s(w * Y, "swy"), s(w * X * X, "swxx"), s(w * X * Y, "swxy"),
        F.min(F.when(near, X)).alias("x_min"), F.max(F.when(near, X)).alias("x_max"),
    ]


def _slope() -> Column:
    # NULL when every X of the slice is equal, rather than a quotient of rounding noise.
    num = F.col("swxy") - F.col("swx") * F.col("swy") / F.col("sw")
    den = F.col("swxx") - F.col("swx") * F.col("swx") / F.col("sw")
    return F.when(F.col("x_max") > F.col("x_min"), F.try_divide(num, den))


def curve_stats(pairs: DataFrame, band: float = SLOPE_BAND, *more: Column) -> DataFrame:
    """One row per slice with everything the ATM, slope and header tables need, and ``more`` aggregates.

    A single aggregate by slice: nearest strikes on each side of spot, the exact-strike
    volatility, and the weighted moments of the smile fit.  Pairs are partitioned by
    slice and sorted by strike first, so every slice is summed in one task in strike
    order: floating-point sums, and so the slope, come out bit-for-bit the same on every
    run and rebuild, whatever order the shuffle delivers rows in.
    """
    ordered = pairs.repartition(*SLICE).sortWithinPartitions(*SLICE, "K")
    g = ordered.groupBy(*SLICE).agg(
        F.min("S").alias("S"),
        F.min("tau").alias("tau"),
        *_below_above(),
        F.min(F.when(F.col("K") == F.col("S"), F.col("ivol_mid"))).alias("iv_exact"),
        *_slope_sums(band),
        *more,
    )
    extra = g.columns[len(g.columns) - len(more) :]
    return g.select(
        *SLICE, *extra, "S", "tau", "K_below", "iv_below", "K_above", "iv_above",
        _iv_atm().alias("iv_atm"), "n_band", _slope().alias("slope"),
    )


def atm_vol(pairs: DataFrame) -> DataFrame:
    """ATM volatility per slice: exact strike at spot, else interpolated, else nearest side.

    Every slice with a pair gets a row.  S and tau are the slice's smallest values,
    which makes the choice deterministic when the legs' spots differ by a tick.
    """
    return curve_stats(pairs).select(*ATM_COLUMNS)


def atm_bracket(pairs: DataFrame) -> DataFrame:
    """Strict ATM volatility: only slices whose strikes bracket spot, linearly interpolated.

    S and tau are those of the pair at the lower strike; slices with strikes on one side
    only have no row.
    """
    below = F.when(F.col("K") <= F.col("S"), F.col("K"))
    g = pairs.groupBy(*SLICE).agg(
        *_below_above(),
        F.max_by("S", below).alias("S"),
        F.max_by("tau", below).alias("tau"),
    ).where(F.col("K_below").isNotNull() & F.col("K_above").isNotNull())
    kb, ka, ib, ia, s = (F.col(n) for n in ("K_below", "K_above", "iv_below", "iv_above", "S"))
    iv = F.when(ka == kb, ib).otherwise((ib * (ka - s) + ia * (s - kb)) / (ka - kb))
    return g.select(*SLICE, "S", "tau", "K_below", "K_above", iv.alias("iv_atm"))


def smile_slope(pairs: DataFrame, band: float = SLOPE_BAND) -> DataFrame:
    """Weighted least-squares slope of the near-the-money smile per slice.

    Over pairs with ``|x| <= band``: X = 10 x / sqrt(tau), Y = ivol_mid - iv_atm and
    w = 1 / (half_spread_norm^2 + 1e-6) (1 when the spread is missing or not positive).
    The fit has an intercept; only the slope is kept.  Slices without a pair in the band
    have no row; the slope is NULL when every X of the slice is equal.
    """
    return curve_stats(pairs, band).where(F.col("n_band") > 0).select(*SLICE, "slope")


def curve_header(stats: DataFrame) -> DataFrame:
    """Level and slope of each curve from ``curve_stats``; slope NULL without a band pair."""
    return stats.select(*HEADER_COLUMNS)


def build_curve_tables(quotes: DataFrame) -> dict[str, DataFrame]:
    """The four curve tables from cleaned quotes: one shuffle of the legs by slice, one
    pairing aggregate and one slice aggregate feed all of them."""
    return build_curve_tables_from_pairs(option_pairs(quotes))


def build_curve_tables_from_pairs(pairs: DataFrame) -> dict[str, DataFrame]:
    """ATM, slope and header tables from pairs, all through one slice aggregate."""
    stats = curve_stats(pairs)
    return {
        "pairs": pairs,
        "atm": stats.select(*ATM_COLUMNS),
        "smile_slope": stats.where(F.col("n_band") > 0).select(*SLICE, "slope"),
        "curve_header": curve_header(stats),
    }


def model_vol(iv_atm: Column, slope: Column, tau: Column, x: Column) -> Column:
    """The linear smile: iv_atm + slope * (10 / sqrt(tau)) * x; NULL with a NULL slope."""
    return iv_atm + slope * (F.lit(SLOPE_SCALE) / F.sqrt(F.greatest(tau, F.lit(TAU_FLOOR)))) * x


def smile_reconstruct(headers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Model volatility from each header at every quoted strike, beside the market mid."""
    h = headers.select(*SLICE, F.col("S").alias("S_h"), F.col("tau").alias("tau_h"), "iv_atm", "slope")
    j = pairs.select(*SLICE, "K", "ivol_mid").join(h, SLICE)
    iv_model = model_vol(F.col("iv_atm"), F.col("slope"), F.col("tau_h"), F.ln(F.col("K") / F.col("S_h")))
    return j.select(
        *SLICE, "K", "ivol_mid", iv_model.alias("iv_model"),
    ).withColumn("residual", F.col("ivol_mid") - F.col("iv_model"))


def smile_surface_grid(headers: DataFrame, grid: tuple[float, ...] = (-0.2, -0.1, 0.0, 0.1, 0.2)) -> DataFrame:
    """Model volatility of every curve with a slope on a fixed log-moneyness grid."""
    xs = F.array(*[F.lit(float(v)) for v in grid])
    return (
        headers.where(F.col("slope").isNotNull())
        .select(*SLICE, "iv_atm", "slope", "tau", F.explode(xs).alias("x"))
        .select(*SLICE, "x", model_vol(F.col("iv_atm"), F.col("slope"), F.col("tau"), F.col("x")).alias("iv"))
    )


def atm_panel(pairs: DataFrame, tight: float = 0.05) -> DataFrame:
    """Curve header plus ``is_tight``: the slice's median normalised half-spread <= ``tight``.

    The median is exact and ignores NULLs; a slice whose spreads are all NULL is not tight.  It
    comes out of the aggregate that gives the header.
    """
    stats = curve_stats(pairs, SLOPE_BAND, F.median("half_spread_norm").alias("median_hsn"))
    return stats.select(
        *SLICE, "tau", "S", "iv_atm", "slope",
        F.coalesce(F.col("median_hsn") <= tight, F.lit(False)).alias("is_tight"),
    )


def front_maturities(atm: DataFrame, n: int = 5) -> DataFrame:
    """ATM volatility of the 1st to n-th nearest expiry per security and day.

    The rank counts the expiries that have an ATM row that day.  ``row_number <= n``
    plans as a per-partition group limit, so only n rows per group survive the sort.
    """
    w = Window.partitionBy("stocks_id", "c_date").orderBy("expiration_date")
    return (
        atm.select("c_date", "stocks_id", "iv_atm", "expiration_date", F.row_number().over(w).alias("maturity_rank"))
        .where(F.col("maturity_rank") <= n)
        .select("c_date", "stocks_id", "iv_atm", "expiration_date", F.col("maturity_rank").cast("int"))
    )


def term_spread(fronts: DataFrame) -> DataFrame:
    """Second-nearest minus nearest expiry ATM volatility per security and day."""
    g = fronts.where(F.col("maturity_rank") <= 2).groupBy("stocks_id", "c_date").agg(
        F.max(F.when(F.col("maturity_rank") == 1, F.col("expiration_date"))).alias("exp_1"),
        F.max(F.when(F.col("maturity_rank") == 1, F.col("iv_atm"))).alias("iv_1"),
        F.max(F.when(F.col("maturity_rank") == 2, F.col("expiration_date"))).alias("exp_2"),
        F.max(F.when(F.col("maturity_rank") == 2, F.col("iv_atm"))).alias("iv_2"),
    )
    return g.where(F.col("exp_1").isNotNull() & F.col("exp_2").isNotNull()).select(
        "stocks_id", "c_date", "exp_1", "iv_1", "exp_2", "iv_2", (F.col("iv_2") - F.col("iv_1")).alias("term_spread")
    )


def atm_iv_change(fronts: DataFrame) -> DataFrame:
    """Day-over-day change of the front-expiry ATM volatility between quoted days."""
    w = Window.partitionBy("stocks_id").orderBy("c_date")
    f = fronts.where(F.col("maturity_rank") == 1)
    return f.select(
        "stocks_id", "c_date", F.col("iv_atm").alias("iv_front"),
        F.lag("c_date").over(w).alias("prev_c_date"),
        (F.col("iv_atm") - F.lag("iv_atm").over(w)).alias("d_iv"),
    )


def slope_rank_daily(headers: DataFrame) -> DataFrame:
    """Cross-sectional rank of the front-expiry smile slope across securities each day.

    A security whose nearest expiry has no slope takes no part that day.
    """
    nearest = Window.partitionBy("stocks_id", "c_date").orderBy("expiration_date")
    x = headers.withColumn("_nth", F.row_number().over(nearest)).where((F.col("_nth") == 1) & F.col("slope").isNotNull())
    x = x.select("c_date", "stocks_id", "slope")
    w = Window.partitionBy("c_date").orderBy("slope", "stocks_id")
    wn = Window.partitionBy("c_date")
    x = x.select(
        "c_date", "stocks_id", "slope",
        F.row_number().over(w).cast("int").alias("slope_rank"),
        F.count("*").over(wn).cast("int").alias("n"),
    )
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise((F.col("slope_rank") - 1) / (F.col("n") - 1))
    return x.withColumn("pct", pct.cast("double"))


CM_TENORS = (30, 60, 91, 182, 365)


def constant_maturity_atm(atm: DataFrame, tenors: tuple[int, ...] = CM_TENORS) -> DataFrame:
    """ATM volatility at fixed tenors, linear in total variance between listed expiries.

    For each tenor T the bracketing expiries are the largest tau <= T and the smallest
    tau >= T (ties to the earlier expiry); without both there is no row.  One group by
    (security, day, tenor) does the lookup with ordered ``min``/``max`` over structs.
    """
    t = F.explode(F.array(*[F.lit(int(d)) for d in tenors])).alias("tenor_days")
    rows = atm.where(F.col("iv_atm").isNotNull()).select("stocks_id", "c_date", "expiration_date", "tau", "iv_atm", t)
    T = F.col("tenor_days") / F.lit(365.0)
    lo_key = F.when(F.col("tau") <= T, F.struct(F.col("tau"), (-F.datediff("expiration_date", F.lit("1970-01-01"))).alias("e"), "iv_atm", "expiration_date"))
    hi_key = F.when(F.col("tau") >= T, F.struct(F.col("tau"), F.col("expiration_date"), "iv_atm"))
    g = rows.groupBy("stocks_id", "c_date", "tenor_days").agg(F.max(lo_key).alias("lo"), F.min(hi_key).alias("hi"))
    g = g.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")
    w_lo = lo["iv_atm"] * lo["iv_atm"] * lo["tau"]
    w_hi = hi["iv_atm"] * hi["iv_atm"] * hi["tau"]
    T = F.col("tenor_days") / F.lit(365.0)
    same = lo["expiration_date"] == hi["expiration_date"]
    w_t = w_lo + (w_hi - w_lo) * (T - lo["tau"]) / (hi["tau"] - lo["tau"])
    iv = F.when(same, lo["iv_atm"]).otherwise(F.when(w_t >= 0, F.sqrt(w_t / T)))
    return g.select("stocks_id", "c_date", F.col("tenor_days").cast("int"), iv.alias("iv_cm"))


def spread_stats(pairs: DataFrame) -> DataFrame:
    """Quote tightness per security and year: count, median spread, share without one, width.

    The exact median comes from a running count over the distinct spreads, which spills to
    disk where a security's year has too many of them for memory.
    """
    key, hsn = ["stocks_id", "year"], F.col("half_spread_norm")
    values = pairs.groupBy("stocks_id", F.year("c_date").alias("year"), hsn).agg(
        F.count("*").alias("n"), F.sum("width_lo").alias("width"), F.count("width_lo").alias("n_width"))
    group = Window.partitionBy(*key)
    known = F.when(hsn.isNotNull(), F.col("n")).otherwise(0)
    upto = F.sum(known).over(group.orderBy(hsn).rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.withColumn("upto", upto).withColumn("total", F.sum(known).over(group))
    twice = 2 * F.col("upto")
    middle = [F.min(F.when(hsn.isNotNull() & c, hsn)) for c in (twice >= F.col("total"), twice > F.col("total"))]
    return ranked.groupBy(*key).agg(
        F.sum("n").alias("n_pairs"),
        ((middle[0] + middle[1]) / 2).alias("median_hsn"),
        ((F.sum("n") - F.max("total")) / F.sum("n")).alias("share_null"),
        (F.sum("width") / F.sum("n_width")).alias("mean_width"),
    )


SKEW_DELTAS = (0.25, 0.75)


def _at_delta(target: float, name: str) -> list[Column]:
    # Nearest pairs at or below and at or above a call delta; ties on delta go to the
    # larger strike below and the smaller strike above.
    d = F.col("delta_c01")
    lo = F.max(F.when(d <= target, F.struct(d.alias("d"), F.col("K").alias("k"), F.col("ivol_mid").alias("iv"))))
    hi = F.min(F.when(d >= target, F.struct(d.alias("d"), (-F.col("K")).alias("k"), F.col("ivol_mid").alias("iv"))))
    return [lo.alias(f"{name}_lo"), hi.alias(f"{name}_hi")]


def _interp_delta(target: float, name: str) -> Column:
    lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
    same = lo["d"] == hi["d"]
    return F.when(
        lo.isNotNull() & hi.isNotNull(),
        F.when(same, lo["iv"]).otherwise(lo["iv"] + (hi["iv"] - lo["iv"]) * (F.lit(target) - lo["d"]) / (hi["d"] - lo["d"])),
    )


def atm_skew_25d(pairs: DataFrame) -> DataFrame:
    """25-delta skew per slice: put-wing minus call-wing mid volatility.

    The call wing is the mid volatility at call delta 0.25 and the put wing at call delta
    0.75 (a 25-delta put), each interpolated linearly in delta between the nearest pairs
    on either side; no extrapolation.  Slices without both wings have no row.  Pairs
    whose call leg came without a delta carry 0 there and take no part.  One aggregate by
    slice, on the pairs' own partitioning.
    """
    c, p = SKEW_DELTAS
    g = pairs.where(F.col("delta_c01") > 0).groupBy(*SLICE).agg(*_at_delta(c, "c25"), *_at_delta(p, "p25"))
    out = g.select(*SLICE, _interp_delta(c, "c25").alias("iv_25c"), _interp_delta(p, "p25").alias("iv_25p"))
    return out.where(F.col("iv_25c").isNotNull() & F.col("iv_25p").isNotNull()).withColumn(
        "skew_25d", F.col("iv_25p") - F.col("iv_25c"))


def iv_rank_1y(series: DataFrame, days: int = 365) -> DataFrame:
    """Where each volatility stands in its security's past year: range, rank and percentile.

    ``series`` has one ``iv_cm`` per security and day, so a window holds at most ``days`` rows.
    """
    iv, day = F.col("iv_cm"), F.datediff("c_date", F.lit("1970-01-01"))
    w = Window.partitionBy("stocks_id").orderBy(day).rangeBetween(1 - days, 0)
    year = series.where(iv.isNotNull()).select("stocks_id", "c_date", "iv_cm", F.collect_list("iv_cm").over(w).alias("past"))
    low, high, n = F.array_min("past"), F.array_max("past"), F.size("past")
    return year.select(
        "stocks_id", "c_date", "iv_cm", n.cast("bigint").alias("n_days"), low.alias("iv_low"), high.alias("iv_high"),
        F.when(high > low, (iv - low) / (high - low)).alias("iv_rank"),
        (F.size(F.filter("past", lambda v: v < iv)) / n).alias("iv_percentile"),
    )
