"""Option prices and what they say: implied volatility from a price, volatility of the whole strip
of strikes, and quotes that would allow a riskless profit.

Prices are undiscounted: no interest and no dividends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import nan_to_null
from voltide.operators.curves import SLICE, resolved_legs

MIN_VOL, MAX_VOL = 0.01, 5.0  # range searched for a volatility
PRICE_EPS = 0.001  # a price must differ by more from those at the ends of the range
STEPS = 40  # of the root search at most; it stops moving after about ten
GAIN_EPS = 1e-6  # profits up to this are rounding

# Rational approximation of the normal distribution function (Hart 1968, as given by West 2005),
# right to about 15 digits: numerator and denominator, highest power first.
_NUMERATOR = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_DENOMINATOR = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
_ROOT_TWO_PI = 2.506628274631


def _cdf(x: np.ndarray) -> np.ndarray:
    z = np.abs(x)
    near = np.polyval(_NUMERATOR, z) / np.polyval(_DENOMINATOR, z)
    far = 1 / (z + 1 / (z + 2 / (z + 3 / (z + 4 / (z + 0.65))))) / _ROOT_TWO_PI
    tail = np.exp(-z * z / 2) * np.where(z < 7.07106781186547, near, far)  # probability beyond z
    return np.where(x > 0, 1 - tail, tail)


def normal_cdf(x: Column) -> Column:
    """The standard normal distribution function."""

    @F.pandas_udf("double")
    def cdf(v: pd.Series) -> pd.Series:
        return pd.Series(_cdf(v.to_numpy(float)))

    return cdf(x)


def _time_value(spot: np.ndarray, strike: np.ndarray, root_t: np.ndarray, vol: np.ndarray | float) -> np.ndarray:
    """Price at ``vol`` of the side that is out of the money, which has no intrinsic value."""
    sign, width = np.where(strike >= spot, 1.0, -1.0), vol * root_t
    d = np.log(spot / strike) / width
    return sign * (spot * _cdf(sign * (d + width / 2)) - strike * _cdf(sign * (d - width / 2)))


def _solve(target: np.ndarray, spot: np.ndarray, strike: np.ndarray, root_t: np.ndarray) -> np.ndarray:
    """Volatility at which the side out of the money costs ``target``; NaN outside the range."""
    out = np.full(len(target), np.nan)
    inside = (target > _time_value(spot, strike, root_t, MIN_VOL) + PRICE_EPS) & (target < _time_value(spot, strike, root_t, MAX_VOL) - PRICE_EPS)
    at = np.flatnonzero(inside)
    target, spot, strike, root_t = (x[at] for x in (target, spot, strike, root_t))
    low, high, vol = np.full(len(at), MIN_VOL), np.full(len(at), MAX_VOL), np.full(len(at), 0.5)
    for _ in range(STEPS):
        here = _time_value(spot, strike, root_t, vol)
        low, high = np.where(here < target, vol, low), np.where(here < target, high, vol)
        d = np.log(spot / strike) / (vol * root_t) + vol * root_t / 2
        vega = spot * root_t * np.exp(-d * d / 2) / _ROOT_TWO_PI
        newton = vol + here * (np.log(target) - np.log(here)) / vega  # not finite at a price of 0
        there = np.abs(newton - vol) < 1e-12
        vol = np.where(there | (newton > low) & (newton < high), newton, (low + high) / 2)
        done = there | (high - low < 1e-13)
        out[at[done]] = vol[done]
        at, target, spot, strike, root_t, low, high, vol = (x[~done] for x in (at, target, spot, strike, root_t, low, high, vol))
        if not len(at):
            break
    out[at] = vol
    return out


def implied_vol(price: Column, call: Column, spot: Column, strike: Column, years: Column) -> Column:
    """The volatility from ``MIN_VOL`` to ``MAX_VOL`` at which the option costs ``price``, or NULL.

    Call and put of a strike differ by spot minus strike at any volatility, so every price is
    first turned into that of the side that is out of the money.  The root is searched with
    Newton steps on the logarithm of the price, kept inside a bracket that each step narrows,
    for a batch of options at a time.
    """
    intrinsic = F.greatest(F.when(call, spot - strike).otherwise(strike - spot), F.lit(0.0))

    @F.pandas_udf("double")
    def solve(target: pd.Series, spot: pd.Series, strike: pd.Series, root_t: pd.Series) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(_solve(*(x.to_numpy(float) for x in (target, spot, strike, root_t))))

    return nan_to_null(solve(price - intrinsic, spot, strike, F.sqrt(years)))


def iv_recompute(quotes: DataFrame) -> DataFrame:
    """Each usable quote's own implied volatility from its mid price, beside the vendor's.

    ``quotes`` has one row per leg, as ``plans.stores.latest_quotes`` returns them.
    """
    q = quotes.select("*", *(nan_to_null(c).alias(f"_{c}") for c in ("bid", "ask", "underlying_price", "price_strike", "iv")))
    bid, ask, spot, strike = (F.col(f"_{c}") for c in ("bid", "ask", "underlying_price", "price_strike"))
    usable = F.col("call_put").isin("C", "P") & (bid >= 0) & (bid <= ask) & (spot > 0) & (strike > 0) & (F.col("dte") >= 1)
    mid = (bid + ask) / 2
    return q.where(usable).select(
        "c_date", "stocks_id", "expiration_date", "call_put", "price_strike", mid.alias("mid"), F.col("_iv").alias("iv"),
        implied_vol(mid, F.col("call_put") == "C", spot, strike, F.col("dte") / 365.0).alias("iv_model"))


def model_free_vol(quotes: DataFrame) -> DataFrame:
    """Volatility of each slice from the prices of all its strikes, as volatility indexes compute it.

    The forward ``F`` comes from put-call parity where call and put cost nearly the same.  Prices
    of the side out of the money are summed over the strikes, each weighted by half the distance
    of its neighbours.  All steps are windows over one slice, so the strikes are shuffled once.
    """
    c, p = F.col("c"), F.col("p")
    quoted = lambda leg: (leg["bid"] > 0) & (leg["bid"] <= leg["ask"])
    mid = lambda leg: (leg["bid"] + leg["ask"]) / 2
    strikes = resolved_legs(quotes).where((F.col("K") > 0) & quoted(c) & quoted(p)).select(*SLICE, "K", mid(c).alias("call"), mid(p).alias("put"))
    slice_ = Window.partitionBy(*SLICE)
    by_strike = slice_.orderBy("K")
    gap = F.round(F.abs(F.col("call") - F.col("put")), 6)
    parity = F.min(F.struct(gap.alias("gap"), "K", (F.col("K") + F.col("call") - F.col("put")).alias("F"))).over(slice_)["F"]
    below, above = F.lag("K").over(by_strike), F.lead("K").over(by_strike)
    rows = strikes.select("*", parity.alias("F"), ((F.coalesce(above, "K") - F.coalesce(below, "K")) / F.when(above.isNotNull() & below.isNotNull(), 2.0).otherwise(1.0)).alias("dK"))
    rows = rows.withColumn("K0", F.max(F.when(F.col("K") <= F.col("F") + 1e-6, F.col("K"))).over(slice_))
    price = F.when(F.col("K") < F.col("K0"), F.col("put")).when(F.col("K") > F.col("K0"), F.col("call")).otherwise((F.col("call") + F.col("put")) / 2)
    strip = rows.groupBy(*SLICE).agg(
        F.count("*").alias("n_strikes"), F.first("F").alias("F"), F.first("K0").alias("K0"),
        F.sum(price * F.col("dK") / (F.col("K") * F.col("K"))).alias("strip"))
    years = F.datediff("expiration_date", "c_date") / 365.0
    strip = strip.where((years > 0) & (F.col("n_strikes") > 1) & F.col("K0").isNotNull())
    off = F.col("F") / F.col("K0") - 1
    v = 2 / years * F.col("strip") - off * off / years
    return strip.select(*SLICE, "n_strikes", "F", F.when(v >= 0, F.sqrt(v)).alias("mf_vol"))


def quote_arbitrage(quotes: DataFrame) -> DataFrame:
    """Neighbouring quotes that could be traded against each other at a riskless profit ``gain``.

    ``vertical``: two strikes of an expiry; ``butterfly``: three; ``calendar``: two expiries of a
    strike.  Only quotes with a sound bid and ask count, and neighbours are adjacent among them.
    """
    legs = resolved_legs(quotes).select(*SLICE, "K", F.inline(F.array(*(
        F.struct(F.lit(side).alias("call_put"), F.col(side)["bid"].alias("bid"), F.col(side)["ask"].alias("ask")) for side in ("c", "p")))))
    legs = legs.where((F.col("bid") >= 0) & (F.col("bid") <= F.col("ask")))
    by_strike = Window.partitionBy(*SLICE, "call_put").orderBy("K")
    by_expiry = Window.partitionBy("stocks_id", "c_date", "call_put", "K").orderBy("expiration_date")
    near = {f"{c}{n}": F.lag(c, n).over(by_strike) for c in ("K", "bid", "ask") for n in (1, 2)}
    rows = legs.select("*", *(v.alias(k) for k, v in near.items()), F.lead("ask").over(by_expiry).alias("later_ask"))
    K, bid, ask = F.col("K"), F.col("bid"), F.col("ask")
    vertical = F.when(F.col("call_put") == "c", bid - F.col("ask1")).otherwise(F.col("bid1") - ask)
    w = (K - F.col("K1")) / (K - F.col("K2"))
    butterfly = F.col("bid1") - w * F.col("ask2") - (1 - w) * ask
    case = lambda kind, strike, gain: F.struct(F.lit(kind).alias("kind"), strike.alias("K"), gain.alias("gain"))
    cases = F.array(case("vertical", K, vertical), case("butterfly", F.col("K1"), butterfly), case("calendar", K, bid - F.col("later_ask")))
    return rows.select(*SLICE, "call_put", F.inline(cases)).where(F.col("gain") > GAIN_EPS)
