"""Hand-computed cases for epoch units, the session, buckets, returns and daily RV."""

from __future__ import annotations

import datetime as dt
import math
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from voltide.operators import realized as R
from voltide.plans.realized import har_fit
from voltide.schemas import MINUTE_BARS

NY = ZoneInfo("America/New_York")


def epoch_ms(day: dt.date, hh: int, mm: int) -> int:
    local = dt.datetime(day.year, day.month, day.day, hh, mm, tzinfo=NY)
    return int(local.timestamp() * 1000)


def session_bars(day, start=(9, 29), n=391, unit="ms", ticker="ABC", scale=1.0, step=0.001):
    """``n`` one-minute bars from ``start`` New York time, close = 100 exp(step * i)."""
    factor = {"s": 1 / 1000, "ms": 1, "us": 1000, "ns": 1_000_000}[unit]
    base = epoch_ms(day, *start)
    rows = []
    for i in range(n):
        ms = base + i * 60_000
        ws = int(ms // 1000) if unit == "s" else ms * int(factor)
        rows.append((ticker, 1, 1.0, scale * 100 * math.exp(step * i), 1.0, 1.0, ws, 1, f"f/{day}.csv.gz"))
    return rows


def rv_table(spark, rows, preset="anchored", **kw):
    df = spark.createDataFrame(rows, MINUTE_BARS)
    return {(r["K"]): r.asDict() for r in R.realized_vol(df, preset, **kw).collect()}


EXPECTED = {1: (391, 390, 1.0e-6, 0.6024), 5: (79, 78, 2.46923e-5, 1.3387),
            15: (27, 26, 2.16385e-4, 2.2880), 30: (14, 13, 8.30846e-4, 3.1702)}


@pytest.mark.parametrize("day", [dt.date(2024, 3, 8), dt.date(2024, 3, 11)])
def test_full_session_anchored(spark, day):
    got = rv_table(spark, session_bars(day))
    for k, (nb, nr, rv, ann) in EXPECTED.items():
        assert got[k]["n_buckets"] == nb and got[k]["n_ret"] == nr
        assert got[k]["rv"] == pytest.approx(rv, rel=1e-5)
        assert got[k]["sigma_annualized"] == pytest.approx(ann, abs=1e-4)
        assert got[k]["trade_date"] == day


def test_clock_preset_one_minute_later_is_the_same(spark):
    day = dt.date(2024, 1, 2)
    got = rv_table(spark, session_bars(day, start=(9, 30)), "clock")
    for k, (nb, nr, rv, _) in EXPECTED.items():
        assert (got[k]["n_buckets"], got[k]["n_ret"]) == (nb, nr)
        assert got[k]["rv"] == pytest.approx(rv, rel=1e-5)


def test_summed_preset_and_gate(spark):
    day = dt.date(2024, 1, 2)
    got = rv_table(spark, session_bars(day, start=(9, 30)), "summed")
    assert got[1]["rv"] == pytest.approx(3.9e-4, rel=1e-6)
    assert got[1]["sigma_annualized"] == pytest.approx(math.sqrt(3.9e-4 * 252))
    # Half a session fails the default gate for every width.
    assert rv_table(spark, session_bars(day, start=(9, 30), n=200), "summed") == {}
    loose = rv_table(spark, session_bars(day, start=(9, 30), n=200), "summed", min_returns={1: 10, 5: 10, 15: 10, 30: 5})
    assert set(loose) == {1, 5, 15, 30}


@pytest.mark.parametrize("unit", ["s", "us", "ns"])
def test_epoch_unit_and_price_scale_do_not_matter(spark, unit):
    day = dt.date(2024, 1, 2)
    base = rv_table(spark, session_bars(day))
    other = rv_table(spark, session_bars(day, unit=unit, scale=37.5))
    for k in EXPECTED:
        assert other[k]["rv"] == pytest.approx(base[k]["rv"], rel=1e-9)
        assert other[k]["n_buckets"] == base[k]["n_buckets"]


def test_epoch_forms_and_bad_sizes(spark):
    s = 1704205800
    rows = [(s,), (s * 1000,), (s * 1_000_000,), (s * 1_000_000_000 + 999_999,), (123456789,), (12345678901,), (None,)]
    df = spark.createDataFrame(rows, "window_start bigint")
    out = R.epoch_normalize(df).select("ws_ms").collect()
    assert [r["ws_ms"] for r in out] == [s * 1000] * 4
    local = R.session_filter(R.epoch_normalize(
        spark.createDataFrame([("x", 1.0, s)], "ticker string, close double, window_start bigint"))).first()
    assert local["ts_ny"] == dt.datetime(2024, 1, 2, 9, 30)


def test_session_ends_and_drops(spark):
    day = dt.date(2024, 3, 11)
    mk = lambda hh, mm, close=1.0, t="abc": (t, 1, 1.0, close, 1.0, 1.0, epoch_ms(day, hh, mm), 1, "f")
    rows = [mk(9, 28), mk(9, 29), mk(15, 59), mk(16, 0), mk(10, 0, 0.0), mk(10, 1, float("nan")), mk(10, 2, None),
            mk(10, 3, t=None)]
    out = R.session_filter(R.epoch_normalize(spark.createDataFrame(rows, MINUTE_BARS))).collect()
    assert sorted(r["ts_ny"].time() for r in out) == [dt.time(9, 29), dt.time(15, 59)]
    assert {r["symbol"] for r in out} == {"ABC"}


def test_gap_tie_one_bar_day_and_interleaved_symbols(spark):
    day = dt.date(2024, 1, 3)
    mk = lambda t, hh, mm, close: (t, 1, 1.0, close, 1.0, 1.0, epoch_ms(day, hh, mm), 1, "f")
    rows = [mk("A", 10, 0, 100.0), mk("B", 10, 0, 50.0), mk("A", 10, 1, 101.0), mk("A", 10, 1, 102.0),
            mk("A", 10, 5, 103.0), mk("B", 11, 0, 55.0), mk("C", 12, 0, 10.0)]
    got = {(r["symbol"], r["K"]): r for r in R.realized_vol(spark.createDataFrame(rows, MINUTE_BARS)).collect()}
    a1 = got[("A", 1)]
    # Tied stamp at 10:01 keeps the larger close; the 10:05 return spans the gap.
    r = [math.log(102 / 100), math.log(103 / 102)]
    assert (a1["n_buckets"], a1["n_ret"]) == (3, 2)
    assert a1["rv"] == pytest.approx(sum(x * x for x in r) / 2)
    b1 = got[("B", 1)]
    assert b1["rv"] == pytest.approx(math.log(55 / 50) ** 2)
    c1 = got[("C", 1)]
    assert (c1["n_buckets"], c1["n_ret"], c1["rv"]) == (1, 0, None)


def test_gap_report(spark):
    day = dt.date(2024, 1, 3)
    mk = lambda hh, mm: ("A", 1, 1.0, 1.0, 1.0, 1.0, epoch_ms(day, hh, mm), 1, "f")
    rows = [mk(9, 31), mk(9, 32), mk(9, 40), mk(15, 50)]
    sess = R.session_filter(R.epoch_normalize(spark.createDataFrame(rows, MINUTE_BARS)))
    (g,) = R.bar_gap_report(sess).collect()
    assert (g["n_minutes"], g["n_missing"]) == (4, 387)
    # 09:41 .. 15:49 is the longest hole: 369 minutes.
    assert g["longest_gap"] == 369
    assert g["first_bar"] == dt.datetime(2024, 1, 3, 9, 31)


def test_rolling_and_signature(spark):
    daily = spark.createDataFrame([("A", dt.date(2024, 1, d), float(d)) for d in range(1, 31)],
                                  "symbol string, trade_date date, rv double")
    rows = {r["trade_date"].day: r for r in R.rv_rolling(daily, 21).collect()}
    assert rows[5]["n_days"] == 5 and rows[5]["rv_21"] == pytest.approx(3.0)
    assert rows[30]["n_days"] == 21 and rows[30]["rv_21"] == pytest.approx(sum(range(10, 31)) / 21)
    rets = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1, 0.1), ("A", dt.date(2024, 1, 2), 30, 0.2),
                                  ("B", dt.date(2024, 1, 2), 1, None)],
                                 "symbol string, trade_date date, K int, r double")
    sig = {r["symbol"]: r for r in R.signature_ratio(rets).collect()}
    assert sig["A"]["ratio"] == pytest.approx(0.25)
    assert sig["B"]["rv1"] is None and sig["B"]["ratio"] is None


def test_har_fit_matches_least_squares(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    n = 80
    rv = np.abs(rng.normal(1e-4, 3e-5, n))
    daily = spark.createDataFrame([("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(rv)],
                                  "symbol string, trade_date date, rv double")
    (got,) = har_fit(R.har_design(daily)).collect()
    X, y = [], []
    for t in range(21, n - 1):
        X.append([1.0, rv[t], rv[t - 4:t + 1].mean(), rv[t - 21:t + 1].mean()])
        y.append(rv[t + 1])
    beta = np.linalg.lstsq(np.array(X), np.array(y), rcond=None)[0]
    assert got["n_obs"] == len(y)
    assert [got["b0"], got["b_d"], got["b_w"], got["b_m"]] == pytest.approx(list(beta), rel=1e-6, abs=1e-9)
    few = daily.where(F.col("trade_date") < dt.date(2020, 1, 28))
    (short,) = har_fit(R.har_design(few)).collect() or [None]
    assert short is None or short["b0"] is None


def test_session_time_zone_does_not_matter(spark):
    day = dt.date(2024, 3, 11)
    base = rv_table(spark, session_bars(day))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert rv_table(spark, session_bars(day)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
