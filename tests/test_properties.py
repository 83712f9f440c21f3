"""Properties checked on generated inputs: a linear smile returns its slope, and pairing
agrees with a plain-Python reading of the rule whatever the row order."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from voltide.operators import curves as C
from voltide.schemas import OPTION_QUOTES, PAIRS_COLUMNS
from voltide.sources.tables import clean_quotes

D, E = dt.date(2024, 1, 2), dt.date(2024, 3, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    level=st.floats(0.1, 0.6), slope=st.floats(-0.05, 0.05), tau=st.floats(0.02, 1.5),
    xs=st.lists(st.floats(-0.3, 0.3), min_size=2, max_size=12, unique=True),
    spreads=st.lists(st.one_of(st.none(), st.floats(0.001, 1.0)), min_size=12, max_size=12),
)
def test_linear_smile_returns_its_slope(spark, level, slope, tau, xs, spreads):
    if max(xs) - min(xs) < 1e-3:
        return
    rows = []
    for x, hsn in zip(xs, spreads):
        iv = level + slope * 10 * x / math.sqrt(tau)
        rows.append((D, 1, E, 100 * math.exp(x), 100.0, tau * 365, tau, 0.5, iv, iv, 0.1, 0.1, 0.1, iv, hsn, x))
    schema = ",".join(f"{c} {'date' if c in ('c_date', 'expiration_date') else 'bigint' if c == 'stocks_id' else 'double'}"
                      for c in PAIRS_COLUMNS)
    (got,) = C.smile_slope(spark.createDataFrame(rows, schema)).collect()
    assert math.isclose(got["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)


def python_pairs(rows):
    """The pairing rule read literally, one dictionary at a time."""
    best = {}
    for r in rows:
        d = dict(zip([f.name for f in OPTION_QUOTES.fields], r))
        side = (d["call_put"] or "").lower()
        if side not in ("c", "p") or d["iv"] is None or d["vega"] is None or d["dte"] is None:
            continue
        key = (d["stocks_id"], d["c_date"], d["expiration_date"], d["price_strike"], side)
        rank = (-d["load_id"], d["iv"]) + tuple(x for c in ("ask", "bid", "delta", "vega", "underlying_price", "dte")
                                                for x in ((d[c] is None), d[c] if d[c] is not None else 0))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, d)
    out = {}
    for (sid, day, exp, k, side), (_, d) in best.items():
        if side != "c" or (sid, day, exp, k, "p") not in best:
            continue
        p = best[(sid, day, exp, k, "p")][1]
        s = (d["underlying_price"] + p["underlying_price"]) / 2 if None not in (d["underlying_price"], p["underlying_price"]) else None
        m = (d["dte"] + p["dte"]) / 2
        dc = 0.0 if d["delta"] is None else min(max(d["delta"], 0.0), 1.0)
        iv = d["iv"] * (1 - dc) + p["iv"] * dc
        x = math.log(k / s) if s and s > 0 and k > 0 else None
        if (d["vega"] > 0 and p["vega"] > 0 and 0.01 <= iv <= 5 and x is not None and abs(x) < 1
                and 1 <= max(m, 1e-6) <= 730):
            out[(sid, day, exp, k)] = round(iv, 12)
    return out


leg = st.tuples(
    st.sampled_from([1, 2]), st.sampled_from([95.0, 100.0, 105.0]), st.sampled_from(["C", "P", "c", "p", "x", None]),
    st.one_of(st.none(), st.floats(0.05, 0.8)), st.one_of(st.none(), st.floats(-1, 1)), st.one_of(st.none(), st.floats(-0.1, 0.5)),
    st.one_of(st.none(), st.sampled_from([99.0, 100.0, 101.0])), st.sampled_from([0, 30, 31, 800]), st.integers(1, 3),
)


@SETTINGS
@given(legs=st.lists(leg, min_size=1, max_size=40))
def test_pairing_matches_plain_reading(spark, legs):
    rows = [(D, sid, E, cp, k, iv, delta, vega, 1.0, 0.9, spot, dte, None, None, load)
            for sid, k, cp, iv, delta, vega, spot, dte, load in legs]
    want = python_pairs(rows)
    df = clean_quotes(spark.createDataFrame(rows, OPTION_QUOTES)).repartition(3)
    got = {(r["stocks_id"], r["c_date"], r["expiration_date"], r["K"]): round(r["ivol_mid"], 12)
           for r in C.option_pairs(df).collect()}
    assert got == want
