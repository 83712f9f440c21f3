"""Hand-computed cases for option prices, arbitrage, outcomes and correlations."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.test_curves import leg
from voltide.operators import correlation, outcomes
from voltide.operators import pricing as P
from voltide.plans import options
from voltide.plans.stores import latest_quotes
from voltide.schemas import OPTION_QUOTES
from voltide.sources.tables import clean_quotes, read_parquet

D = dt.date
DAY, EXPIRY = D(2024, 1, 2), D(2024, 2, 1)


def cdf(x):
    return math.erfc(-x / math.sqrt(2)) / 2


def price(side, spot, strike, years, vol):
    d1 = math.log(spot / strike) / (vol * math.sqrt(years)) + vol * math.sqrt(years) / 2
    d2 = d1 - vol * math.sqrt(years)
    return spot * cdf(d1) - strike * cdf(d2) if side == "C" else strike * cdf(-d2) - spot * cdf(-d1)


def quoted(side, strike, bid, ask, **more):
    return leg(side=side, strike=float(strike), bid=bid, ask=ask, **more)


def table(spark, rows):
    return clean_quotes(spark.createDataFrame(rows, OPTION_QUOTES))


def test_normal_distribution(spark):
    xs = [0.0, 0.3, -0.3, 2.0, -2.0, 7.0, -7.2, -20.0, 40.0]
    found = spark.createDataFrame([(x,) for x in xs], "x double").select(P.normal_cdf(F.col("x"))).collect()
    assert [r[0] for r in found] == pytest.approx([cdf(x) for x in xs], rel=1e-8, abs=1e-15)


def test_recomputed_volatility_returns_the_one_that_made_the_price(spark):
    cases = [(side, strike, vol, dte) for side in "CP" for strike in (60, 100, 101, 170) for vol in (0.05, 0.3, 2.5) for dte in (1, 30, 700)]
    rows, expected = [], {}
    for i, (side, strike, vol, dte) in enumerate(cases):
        mid = price(side, 100.0, strike, dte / 365, vol)
        rows.append(quoted(side, strike, mid, mid, dte=dte, sid=i, iv=float("nan")))
        known = price(side, 100.0, strike, dte / 365, 0.01) + 0.001 < mid < price(side, 100.0, strike, dte / 365, 5.0) - 0.001
        expected[i] = pytest.approx(vol, abs=1e-6) if known else None
    found = P.iv_recompute(latest_quotes(spark.createDataFrame(rows, OPTION_QUOTES))).collect()
    assert {r["stocks_id"]: r["iv_model"] for r in found} == expected
    assert all(r["iv"] is None for r in found) and sum(e is None for e in expected.values()) > 5


def test_recomputed_volatility_needs_a_sound_quote(spark):
    bad = [dict(bid=2.3), dict(bid=-1.0), dict(bid=None), dict(ask=float("nan")), dict(spot=0.0), dict(spot=None), dict(strike=0.0), dict(dte=0), dict(dte=None), dict(side="X")]
    rows = [leg(**{"sid": i, **b}) for i, b in enumerate(bad)] + [leg(side="c", sid=99), leg(side="C", sid=99, bid=1.0, load_id=0)]
    (r,) = P.iv_recompute(latest_quotes(spark.createDataFrame(rows, OPTION_QUOTES))).collect()
    assert (r["stocks_id"], r["call_put"], r["mid"]) == (99, "C", pytest.approx(2.1))


def test_model_free_volatility_by_hand(spark):
    # Calls and puts at 90, 100, 110 with mids (12, 1), (4.5, 4), (1, 10): the forward is 100.5.
    mids = {90: (12.0, 1.0), 100: (4.5, 4.0), 110: (1.0, 10.0)}
    rows = [quoted(s, k, m - 0.1, m + 0.1) for k, pair in mids.items() for s, m in zip("CP", pair)]
    rows += [quoted("C", 120, 0.4, 0.6), quoted("C", 80, 0.0, 21.0), quoted("P", 80, 0.1, 0.2)]  # one side missing, no bid
    (r,) = P.model_free_vol(table(spark, rows)).collect()
    years = 30 / 365
    v = 2 / years * 10 * (1 / 90**2 + 4.25 / 100**2 + 1 / 110**2) - (100.5 / 100 - 1) ** 2 / years
    assert (r["n_strikes"], r["F"], r["mf_vol"]) == (3, pytest.approx(100.5), pytest.approx(math.sqrt(v)))
    assert P.model_free_vol(table(spark, rows[:2])).isEmpty()  # a single strike


def test_arbitrage_by_hand(spark):
    rows = [
        quoted("C", 90, 9.9, 10.0), quoted("C", 100, 10.5, 10.6), quoted("C", 110, 1.0, 1.1),  # 100 is too dear
        quoted("C", 100, 5.0, 6.0, expiry=D(2024, 3, 1)),  # and dearer than next month
        quoted("C", 100, 99.0, 1.0, expiry=D(2024, 2, 10)),  # crossed: no neighbour
        quoted("P", 90, 3.0, 3.1), quoted("P", 100, 2.0, 2.5), quoted("C", 90, 9.9, 10.0),
    ]
    found = {(r["call_put"], r["kind"], r["K"], r["expiration_date"]): r["gain"] for r in P.quote_arbitrage(table(spark, rows)).collect()}
    assert found == {
        ("c", "vertical", 100.0, EXPIRY): pytest.approx(0.5), ("c", "butterfly", 100.0, EXPIRY): pytest.approx(10.5 - 5.0 - 0.55),
        ("c", "calendar", 100.0, EXPIRY): pytest.approx(4.5), ("p", "vertical", 100.0, EXPIRY): pytest.approx(0.5)}


def test_outcomes_by_hand(spark):
    spots = {D(2024, 1, 2): 100.0, D(2024, 1, 5): 110.0, D(2024, 1, 9): 99.0, D(2024, 1, 20): 99.0}
    quotes = table(spark, [leg(day=d, spot=s) for d, s in spots.items()] + [leg(day=D(2024, 1, 30), sid=8, spot=0.0)])
    first = D(2024, 1, 2)
    rows = [(7, first, D(2024, 1, 9), 0.5), (7, first, D(2024, 1, 15), 0.5), (7, first, D(2024, 1, 3), 0.5), (7, D(2024, 1, 20), D(2024, 1, 25), 0.5), (7, first, D(2024, 1, 31), 0.5), (7, first, D(2024, 1, 30), None)]
    atm = spark.createDataFrame(rows, "stocks_id long, c_date date, expiration_date date, iv_atm double")
    found = {(r["c_date"], r["expiration_date"]): (r["n_ret"], r["realized"]) for r in outcomes.implied_vs_outcome(atm, quotes).collect()}
    two = math.sqrt(365 * (math.log(1.1) ** 2 + math.log(0.9) ** 2) / 7)
    assert found == {  # the path to the 15th ends with the spot of the 9th; the 31st lies ahead
        (first, D(2024, 1, 9)): (2, pytest.approx(two)), (first, D(2024, 1, 15)): (2, pytest.approx(two)),
        (first, D(2024, 1, 3)): (0, None), (D(2024, 1, 20), D(2024, 1, 25)): (0, None)}


def test_premium_bands_by_hand(spark):
    ranks = [0.0, 0.2, 0.39999, 0.8, 1.0, None]
    days = [D(2024, 1, i + 1) for i in range(len(ranks))]
    signals = spark.createDataFrame([(1, d, r) for d, r in zip(days, ranks)], "stocks_id long, c_date date, iv_rank double")
    results = spark.createDataFrame([(1, d, EXPIRY, 0.5, 0.1 * i, 0.5 - 0.2 * i) for i, d in enumerate(days)] + [(1, days[0], DAY, 0.5, None, None)],
                                    "stocks_id long, c_date date, expiration_date date, iv_atm double, realized double, premium double")
    found = outcomes.premium_by_band(outcomes.signals_with_outcomes(results, signals)).orderBy("band").collect()
    assert [(r["year"], r["band"], r["n"], r["n_securities"], r["share_positive"]) for r in found] == [(2024, 1, 1, 1, 1.0), (2024, 2, 2, 1, 1.0), (2024, 5, 2, 1, 0.0)]
    assert [r["mean_premium"] for r in found] == pytest.approx([0.5, 0.2, -0.2])


def test_backtest_stores_what_it_sums_up(spark, sf001, workdir):
    found = options.premium_backtest(spark, sf001, f"{workdir}/premiums")
    assert sum(r["n"] for r in found.collect()) == read_parquet(spark, f"{workdir}/premiums").count() > 0


@pytest.mark.parametrize("block", [1, 2, 500])
def test_correlation_by_hand(spark, block):
    r = {"A": {1: 0.1, 2: -0.2, 3: 0.3}, "B": {1: 0.2, 2: 0.1}, "a": {3: 0.5, 4: 0.1}, "C": {1: 0.0, 2: None}}
    rows = [(s, DAY, t, v) for s, x in r.items() for t, v in x.items()] + [("B", EXPIRY, 1, 0.1)]
    found = correlation.realized_correlation(spark.createDataFrame(rows, "symbol string, trade_date date, t_bucket int, r double"), block).collect()
    assert {(x["symbol_a"], x["symbol_b"]): (x["n_ret"], x["cov"], x["corr"]) for x in found} == {
        ("A", "B"): (2, pytest.approx(0.0), pytest.approx(0.0)), ("A", "a"): (1, pytest.approx(0.15), pytest.approx(1.0)),
        ("A", "C"): (1, 0.0, None), ("B", "C"): (1, 0.0, None)}
