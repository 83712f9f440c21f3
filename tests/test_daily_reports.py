"""Daily reports on small tables, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from voltide.operators import audit as A
from voltide.operators import curves as C
from voltide.operators import realized as R
from voltide.schemas import MINUTE_BARS

DAY = dt.date(2024, 1, 2)
STAMP = 1704205800  # 09:30 in New York on that day


def test_jumps_by_hand(spark):
    rows = [("A", DAY, dt.datetime(2024, 1, 2, 10, 5 * i), r) for i, r in enumerate([None, 0.1, -0.1, 0.5])] + [("B", DAY, dt.datetime(2024, 1, 2, 10), 0.1)]
    (got,) = R.rv_jumps(spark.createDataFrame(rows, "symbol string, trade_date date, t_bucket timestamp_ntz, r double")).collect()
    bv = math.pi / 2 * 3 / 2 * (0.01 + 0.05)
    assert (got["symbol"], got["n_ret"]) == ("A", 3)
    assert [got["rv"], got["bv"], got["jump"], got["jump_share"]] == pytest.approx([0.27, bv, 0.27 - bv, (0.27 - bv) / 0.27])


def test_term_structure_slope_of_independent_returns_is_one(spark):
    rows = [("A", DAY, k, 0.001 * k, 0.2) for k in (1, 5, 15)] + [("A", DAY, 30, None, None), ("B", DAY, 1, 0.001, 0.3)]
    got = {r["symbol"]: r for r in R.rv_term_structure(spark.createDataFrame(rows, "symbol string, trade_date date, K int, rv double, sigma_annualized double")).collect()}
    assert got["A"]["slope"] == pytest.approx(1) and got["A"]["vol_30"] is None
    assert got["B"]["slope"] is None and got["B"]["vol_1"] == 0.3


def test_duplicates_and_daily_bar(spark):
    bar = lambda ticker, second, close, volume=10, name="f": (ticker, volume, 1.0, close, 3.0, 0.5, (STAMP + second) * 10**9, 1, name)
    bars = spark.createDataFrame([bar("A", 0, 2.0), bar("A", 0, 2.0), bar("a", 0, 2.5, 7, "g"), bar("A", 60, 2.2), bar("A", 60, math.nan), bar(" ", 0, 1.0), bar(" ", 0, 1.0)], MINUTE_BARS)
    found = A.bar_duplicate_report(bars).orderBy("source_file").collect()
    assert [tuple(r) for r in found] == [("f", "A", 4, 1, 1), ("g", "A", 1, 0, 1)]
    got = R.daily_bars(R.epoch_normalize(bars)).where("symbol = 'A'").collect()
    assert [tuple(r) for r in got] == [("A", DAY, 1.0, 3.0, 0.5, 2.2, 17, 2, 2)]


def test_rank_within_a_year(spark):
    series = spark.createDataFrame([(1, DAY - dt.timedelta(days=365), 9.0), (1, DAY - dt.timedelta(days=364), 0.1), (1, DAY - dt.timedelta(days=1), 0.5), (1, DAY, 0.2)], "stocks_id long, c_date date, iv_cm double")
    last = C.iv_rank_1y(series).orderBy("c_date").collect()[-1]
    assert [last["n_days"], last["iv_low"], last["iv_high"], last["iv_rank"], last["iv_percentile"]] == pytest.approx([3, 0.1, 0.5, 0.25, 1 / 3])
