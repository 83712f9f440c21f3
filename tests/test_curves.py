"""Hand-computed cases for pairing, ATM volatility, smile slope and the reports built on them."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltide.operators import curves as C
from voltide.schemas import OPTION_QUOTES, PAIRS_COLUMNS
from voltide.sources.tables import clean_quotes

D = dt.date(2024, 1, 2)
E = dt.date(2024, 2, 1)


def leg(side="C", iv=0.20, delta=0.4, vega=0.10, bid=2.0, ask=2.2, spot=100.0, dte=30, strike=100.0,
        load_id=1, sid=7, day=D, expiry=E):
    return (day, sid, expiry, side, strike, iv, delta, vega, ask, bid, spot, dte, f"X{side}", None, load_id)


CALL = dict(side="C", iv=0.20, delta=0.4, vega=0.10, bid=2.0, ask=2.2, spot=100.0)
PUT = dict(side="P", iv=0.30, delta=-0.6, vega=0.30, bid=1.0, ask=1.4, spot=102.0)


def pairs_of(spark, rows):
    q = clean_quotes(spark.createDataFrame(rows, OPTION_QUOTES))
    return [r.asDict() for r in C.option_pairs(q).collect()]


def test_pair_scores(spark):
    (p,) = pairs_of(spark, [leg(**CALL), leg(**PUT)])
    assert p["S"] == pytest.approx(101.0)
    assert p["tau"] == pytest.approx(30 / 365)
    assert p["ivol_mid"] == pytest.approx(0.24)
    assert p["width_lo"] == pytest.approx(0.2)
    assert p["half_spread_norm"] == pytest.approx(0.5)
    assert p["x"] == pytest.approx(math.log(100 / 101))
    assert p["dte"] == pytest.approx(30.0)


@pytest.mark.parametrize("change, column, expected", [
    (dict(delta=None), "ivol_mid", 0.20),
    (dict(delta=1.3), "ivol_mid", 0.30),
    (dict(delta=float("nan")), "ivol_mid", 0.20),
    (dict(ask=None), "width_lo", 0.4),
    (dict(ask=None), "half_spread_norm", 1.0),
    (dict(ask=2.0), "half_spread_norm", None),
])
def test_pair_call_changes(spark, change, column, expected):
    (p,) = pairs_of(spark, [leg(**{**CALL, **change}), leg(**PUT)])
    if expected is None:
        assert p[column] is None
    else:
        assert p[column] == pytest.approx(expected)


def test_pair_mean_dte_and_lower_case_sides(spark):
    (p,) = pairs_of(spark, [leg(**{**CALL, "side": "c"}), leg(**{**PUT, "side": "p", "dte": 31})])
    assert p["dte"] == pytest.approx(30.5)
    assert p["ivol_mid"] == pytest.approx(0.24)


@pytest.mark.parametrize("rows", [
    [leg(**CALL)],                                                     # lone call
    [leg(**{**CALL, "vega": 0.0}), leg(**PUT)],                        # zero vega
    [leg(**{**CALL, "vega": float("nan")}), leg(**PUT)],               # NaN vega is no vega
    [leg(**{**CALL, "dte": 0}), leg(**{**PUT, "dte": 0})],             # too short
    [leg(**{**CALL, "dte": 731}), leg(**{**PUT, "dte": 731})],         # too long
    [leg(**{**CALL, "spot": 0.0}), leg(**{**PUT, "spot": 0.0})],       # no spot
    [leg(**{**CALL, "strike": 300.0}), leg(**{**PUT, "strike": 300.0})],  # too far from spot
    [leg(**{**CALL, "side": " C"}), leg(**PUT)],                       # padded side is not a side
])
def test_pair_rejected(spark, rows):
    assert pairs_of(spark, rows) == []


def test_redelivered_leg_replaces_earlier_and_repeats_do_not_multiply(spark):
    rows = [leg(**CALL), leg(**CALL), leg(**PUT),
            leg(**{**CALL, "iv": 0.40, "load_id": 2})]
    (p,) = pairs_of(spark, rows)
    assert p["iv_c"] == pytest.approx(0.40)
    # Within one load the smaller iv wins.
    (p,) = pairs_of(spark, [leg(**CALL), leg(**{**CALL, "iv": 0.10}), leg(**PUT)])
    assert p["iv_c"] == pytest.approx(0.10)


def pairs_frame(spark, rows):
    """Pairs given directly: (K, S, tau, ivol_mid, half_spread_norm, x) per strike of one slice."""
    full = []
    for K, S, tau, iv, hsn, x in rows:
        full.append((D, 7, E, float(K), float(S), tau * 365, tau, 0.5, iv, iv, 0.1, 0.1, 0.1, iv, hsn,
                     x if x is not None else math.log(K / S)))
    return spark.createDataFrame(full, ",".join(
        f"{c} {'date' if c in ('c_date', 'expiration_date') else 'bigint' if c == 'stocks_id' else 'double'}"
        for c in PAIRS_COLUMNS))


@pytest.mark.parametrize("spot, fallback, bracket", [
    (101, 0.23, 0.23), (100, 0.24, 0.24), (110, 0.19, None), (90, 0.24, None),
])
def test_atm_modes(spark, spot, fallback, bracket):
    pairs = pairs_frame(spark, [(100, spot, 0.1, 0.24, None, None), (105, spot, 0.1, 0.19, None, None)])
    (a,) = C.atm_vol(pairs).collect()
    assert a["iv_atm"] == pytest.approx(fallback)
    b = C.atm_bracket(pairs).collect()
    if bracket is None:
        assert b == []
    else:
        assert b[0]["iv_atm"] == pytest.approx(bracket)


SMILE = [(90.48, 100, 0.25, 0.26, None, -0.1), (100, 100, 0.25, 0.20, None, 0.0), (110.52, 100, 0.25, 0.18, None, 0.1)]


def test_slope_unweighted_and_reconstruction(spark):
    pairs = pairs_frame(spark, SMILE)
    (s,) = C.smile_slope(pairs).collect()
    assert s["slope"] == pytest.approx(-0.02)
    t = C.build_curve_tables_from_pairs(pairs)
    (h,) = t["curve_header"].collect()
    assert h["iv_atm"] == pytest.approx(0.20)
    grid = {r["x"]: r["iv"] for r in C.smile_surface_grid(t["curve_header"]).collect()}
    assert grid[0.1] == pytest.approx(0.16)
    assert grid[0.0] == pytest.approx(0.20)


def test_slope_weighted(spark):
    rows = SMILE[:2] + [SMILE[2][:4] + (0.5, 0.1)]
    (s,) = C.smile_slope(pairs_frame(spark, rows)).collect()
    assert s["slope"] == pytest.approx(-0.0185714, rel=1e-5)


def test_slope_one_strike_is_null_and_no_band_means_no_row(spark):
    (s,) = C.smile_slope(pairs_frame(spark, [SMILE[1]])).collect()
    assert s["slope"] is None
    far = pairs_frame(spark, [(140, 100, 0.25, 0.3, None, 0.5)])
    assert C.smile_slope(far).collect() == []
    (h,) = C.build_curve_tables_from_pairs(far)["curve_header"].collect()
    assert h["slope"] is None and h["iv_atm"] == pytest.approx(0.3)


def test_slope_ignores_the_atm_level(spark):
    # Shifting every mid volatility of a slice by a constant leaves the slope unchanged.
    base = C.smile_slope(pairs_frame(spark, SMILE)).first()["slope"]
    shifted = [r[:3] + (r[3] + 0.05,) + r[4:] for r in SMILE]
    assert C.smile_slope(pairs_frame(spark, shifted)).first()["slope"] == pytest.approx(base)


def test_atm_panel_median_and_front_ranks(spark):
    rows = [(100, 100, 0.25, 0.2, 0.04, None), (105, 100, 0.25, 0.19, 0.06, None), (110, 100, 0.25, 0.18, None, None)]
    pairs = pairs_frame(spark, rows)
    t = C.build_curve_tables_from_pairs(pairs)
    (p,) = C.atm_panel(pairs).collect()
    assert p["is_tight"] is True  # median of 0.04 and 0.06 is 0.05
    pairs2 = pairs_frame(spark, [(100, 100, 0.25, 0.2, None, None)])
    (p2,) = C.atm_panel(pairs2).collect()
    assert p2["is_tight"] is False


def test_front_maturities_rank_present_expiries(spark):
    atm = spark.createDataFrame(
        [(7, D, D + dt.timedelta(days=d), 0.2 + d / 1000) for d in (40, 10, 70, 100, 130, 160, 190)],
        "stocks_id bigint, c_date date, expiration_date date, iv_atm double")
    f = C.front_maturities(atm).orderBy("maturity_rank").collect()
    assert [r["maturity_rank"] for r in f] == [1, 2, 3, 4, 5]
    assert f[0]["expiration_date"] == D + dt.timedelta(days=10)
    ts = C.term_spread(C.front_maturities(atm)).first()
    assert ts["term_spread"] == pytest.approx(0.03)


def test_constant_maturity_interpolates_total_variance(spark):
    atm = spark.createDataFrame(
        [(7, D, D + dt.timedelta(days=20), 20 / 365, 0.30), (7, D, D + dt.timedelta(days=40), 40 / 365, 0.20)],
        "stocks_id bigint, c_date date, expiration_date date, tau double, iv_atm double")
    rows = {r["tenor_days"]: r["iv_cm"] for r in C.constant_maturity_atm(atm).collect()}
    w = 0.09 * 20 / 365 + (0.04 * 40 / 365 - 0.09 * 20 / 365) * (30 - 20) / 20
    assert rows == {30: pytest.approx(math.sqrt(w / (30 / 365)))}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [leg(**{**CALL, "strike": k, "sid": s}) for k in (95.0, 100.0, 105.0) for s in (1, 2, 3)]
    rows += [leg(**{**PUT, "strike": k, "sid": s}) for k in (95.0, 100.0, 105.0) for s in (1, 2, 3)]
    q = clean_quotes(spark.createDataFrame(rows, OPTION_QUOTES))
    a = sorted(map(tuple, C.build_curve_tables(q)["curve_header"].collect()))
    b = sorted(map(tuple, C.build_curve_tables(q.repartition(5).sortWithinPartitions(F.rand(1)))["curve_header"].collect()))
    assert a == b and len(a) == 3


def test_reconstructed_smile_by_hand(spark):
    headers = spark.createDataFrame([(7, D, E, 100.0, 0.25, 0.2, -0.01), (8, D, E, 100.0, 0.25, 0.2, None)], "stocks_id long, c_date date, expiration_date date, S double, tau double, iv_atm double, slope double")
    quoted = spark.createDataFrame([(7, D, E, 90.0, 0.24), (8, D, E, 90.0, 0.24), (9, D, E, 90.0, 0.24)], "stocks_id long, c_date date, expiration_date date, K double, ivol_mid double")
    found = {r["stocks_id"]: (r["iv_model"], r["residual"]) for r in C.smile_reconstruct(headers, quoted).collect()}
    model = 0.2 - 0.01 * 10 / 0.5 * math.log(0.9)  # a year's quarter: the root is one half
    assert found == {7: (pytest.approx(model), pytest.approx(0.24 - model)), 8: (None, None)}
