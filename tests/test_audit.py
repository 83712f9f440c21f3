"""Hand-made cases for load status, quarantine, coverage gaps and the ledger reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voltide.operators import audit as A
from voltide.operators import ingest as I
from voltide.schemas import BAR_FILES, HOLIDAYS, LOAD_LEDGER, MINUTE_BARS, OPTION_QUOTES

D = dt.date
TS = dt.datetime(2024, 1, 1)
HDR = "ticker,volume,open,close,high,low,window_start,transactions"


def bar(ticker, file, ws=1704205800000):
    return (ticker, 1, 1.0, 1.0, 1.0, 1.0, ws, 1, file)


def test_bar_load_status_four_outcomes(spark):
    # 2024-01-08..11 are Monday to Thursday; the 10th has no file.
    files = [("d/2024/01/2024-01-08.csv.gz", HDR, 2, 10, TS), ("d/2024/01/2024-01-09.csv.gz", HDR, 1, 10, TS),
             ("d/2024/01/2024-01-11.csv.gz", "volume,open,close", 1, 10, TS), ("d/undated.csv.gz", HDR, 1, 1, TS)]
    bars = [bar("aaa", files[0][0]), bar("AAA", files[0][0]), bar("ZZZ", files[1][0]), bar(None, files[2][0])]
    universe = spark.createDataFrame([("AAA",)], "symbol string")
    hol = spark.createDataFrame([], HOLIDAYS)
    got = {r["trade_date"]: (r["status"], r["n_files"], r["n_rows"]) for r in A.bar_load_status(
        spark.createDataFrame(files, BAR_FILES), spark.createDataFrame(bars, MINUTE_BARS), hol, universe).collect()}
    assert got == {D(2024, 1, 8): ("OK", 1, 2), D(2024, 1, 9): ("EMPTY", 1, 0),
                   D(2024, 1, 10): ("MISSING", 0, 0), D(2024, 1, 11): ("ERROR", 1, 0)}
    dates = {r["file_name"]: (r["file_date"], r["ok"]) for r in A.bar_file_dates(spark.createDataFrame(
        files + [("x/2024-02-30.csv.gz", HDR, 1, 1, TS)], BAR_FILES)).collect()}
    assert dates["d/undated.csv.gz"] == (None, False)
    assert dates["x/2024-02-30.csv.gz"] == (None, False)
    assert dates[files[2][0]] == (D(2024, 1, 11), False)


def quote(cp="C", iv=0.2, vega=0.1, spot=100.0, ask=1.0, bid=0.9, load_id=1, strike=100.0):
    return (D(2024, 1, 2), 1, D(2024, 2, 1), cp, strike, iv, 0.5, vega, ask, bid, spot, 30, "S", None, load_id)


def test_quote_quarantine_reasons_and_split(spark):
    rows = [quote(cp="x"), quote(iv=float("nan"), strike=1.0), quote(vega=-1.0, strike=2.0), quote(spot=0.0, strike=3.0),
            quote(ask=0.5, strike=4.0), quote(strike=5.0), quote(strike=5.0), quote(strike=5.0),
            quote(strike=6.0, load_id=1), quote(strike=6.0, load_id=2, iv=0.3), quote(cp=None, strike=7.0)]
    labelled = A.label_quotes(spark.createDataFrame(rows, OPTION_QUOTES))
    reasons = sorted(r["reason"] or "" for r in labelled.collect())
    assert reasons == sorted(["bad_side", "null_value", "nonpositive_vega", "bad_spot", "crossed", "", "repeat", "repeat",
                              "superseded", "", "bad_side"])
    assert A.clean(labelled).count() + A.quarantined(labelled).count() == len(rows)


def test_bar_quarantine_reasons(spark):
    ws = 1704205800000
    rows = [bar(" ", "f"), bar("A", "f", ws=123), ("A", 1, 1.0, 0.0, 1.0, 1.0, ws, 1, "f"),
            bar("B", "f"), bar("B", "f"), ("C", 1, 1.0, 2.0, 1.0, 1.0, ws, 1, "f"), ("c", 1, 1.0, 3.0, 1.0, 1.0, ws, 1, "f")]
    got = sorted(r["reason"] or "" for r in A.label_bars(spark.createDataFrame(rows, MINUTE_BARS)).collect())
    assert got == sorted(["no_ticker", "bad_epoch", "bad_close", "", "repeat", "conflict", "conflict"])


def test_coverage_gaps(spark):
    # Quotes on Mon 1st, Wed 3rd, Mon 8th and Fri 12th of January 2024; the 5th is a holiday here.
    days = [D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 8), D(2024, 1, 12)]
    q = spark.createDataFrame([(d,) + quote()[1:] for d in days], OPTION_QUOTES)
    hol = spark.createDataFrame([(D(2024, 1, 5), "made up")], HOLIDAYS)
    (g,) = A.quote_coverage_gaps(q, hol).collect()
    # Trading days 1..12 Jan: 1,2,3,4,8,9,10,11,12 -> missing 2,4,9,10,11; longest run 9-11.
    assert (g["n_quoted"], g["n_missing"], g["longest_gap"]) == (4, 5, 3)
    td = I.trading_days(spark.createDataFrame([(D(2023, 12, 28), D(2024, 1, 3))], "start date, end date"), hol)
    assert [(r["trade_date"], r["day_index"]) for r in td.orderBy("trade_date").collect()] == [
        (D(2023, 12, 28), 1), (D(2023, 12, 29), 2), (D(2024, 1, 1), 3), (D(2024, 1, 2), 4), (D(2024, 1, 3), 5)]


def ledger_row(i, sym, cp, status, params=None, start=D(2024, 1, 1), end=D(2024, 1, 31)):
    p = params if params is not None else (f'{{"cp": "{cp}", "chunk_days": 31}}' if cp else "{}")
    return (i, sym, start, end, 0, 520, 0.2, 0.8, 10, 100, status, p, TS + dt.timedelta(minutes=i))


def test_retry_queue_and_pending_requests(spark):
    rows = [ledger_row(1, "aaa", "C", "error", '{"cp": "C", "error": "timeout"}'), ledger_row(2, "AAA", "C", "error"),
            ledger_row(3, "AAA", "P", "error"), ledger_row(4, "AAA", "P", "ok"), ledger_row(5, "BBB", None, "ok"),
            ledger_row(6, "CCC", None, "error", "not json")]
    ledger = spark.createDataFrame(rows, LOAD_LEDGER)
    queue = {(r["symbol"], r["side"]): (r["last_id"], r["error"]) for r in A.ledger_retry_queue(ledger).collect()}
    assert queue == {("AAA", "C"): (2, None), ("CCC", None): (6, None)}
    grid = I.request_grid(spark.createDataFrame([("aaa",), ("BBB",)], "symbol string"),
                          spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 31))], "chunk_start date, chunk_end date"))
    pending = sorted((r["symbol"], r["call_put"]) for r in A.pending_requests(grid, ledger).collect())
    assert pending == [("aaa", "C")]


def test_ledger_rows_and_reconcile(spark):
    counts = spark.createDataFrame([("A", D(2024, 1, 1), D(2024, 1, 31), "C", 0, 520, 3, 90), ("A", D(2024, 1, 1), D(2024, 1, 31), "P", 0, 520, 0, 0)],
                                   "symbol string, chunk_start date, chunk_end date, call_put string, dte_lo int, dte_hi int, nrows bigint, nbytes bigint")
    led = A.ledger_rows(counts, first_id=10).collect()
    assert sorted(r["status"] for r in led) == ["empty", "ok"]
    assert all(r["id"] >= 10 for r in led) and len({r["id"] for r in led}) == 2
    ledger = spark.createDataFrame([ledger_row(1, "A", "C", "ok"), ledger_row(2, "A", "P", "error")], LOAD_LEDGER)
    q = spark.createDataFrame([quote(load_id=1), quote(load_id=1), quote(load_id=1, strike=1.0), quote(load_id=9)], OPTION_QUOTES)
    got = {r["id"]: (r["reported"], r["landed"], r["distinct_landed"], r["diff"]) for r in A.ledger_load_reconcile(ledger, q).collect()}
    assert got == {1: (10, 3, 2, -7), 9: (None, 1, 1, None)}


def test_large_copy_groups_expand_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 25)], "k string, n bigint")
    got = A.expand_counts(df, "n", chunk=4)
    assert sorted((r["k"]) for r in got.collect()) == sorted(["a"] * 7 + ["b"] + ["c"] * 25)


def test_contract_check_by_hand(spark):
    # One sound pair; its call again as an exact copy and once more with another load.
    rows = [quote(cp="C"), quote(cp="C"), quote(cp="C", load_id=2), quote(cp="P")]
    found = {r["check"]: r["n"] for r in A.quote_contract_check(spark.createDataFrame(rows, OPTION_QUOTES)).collect()}
    assert (found["rows"], found["repeat_rows"], found["repeat_keys"], found["lone_legs"], found["bad_side"]) == (4, 1, 2, 0, 0)
    bad = spark.createDataFrame(rows, OPTION_QUOTES).withColumns({"iv": F.lit(None).cast("double"), "vega": F.lit(0.0), "ask": F.col("bid"), "dte": F.lit(731).cast("long"), "call_put": F.lit("X"), "underlying_price": F.lit(0.0)})
    found = {r["check"]: r["n"] for r in A.quote_contract_check(bad).collect()}
    assert all(found[c] == 4 for c in ("bad_side", "null_iv", "nonpositive_vega", "bad_spot", "locked", "dte_out_of_range"))
    assert (found["null_vega"], found["crossed"], found["lone_legs"]) == (0, 0, 0)


def test_coverage_is_ordered_by_rows(spark):
    days = {1: [D(2006, 12, 31), D(2007, 1, 1)], 2: [D(2020, 1, 2), D(2019, 1, 2), D(2019, 1, 2)], 3: [D(2021, 5, 5)]}
    df = spark.createDataFrame([(s, d) for s, ds in days.items() for d in ds], "stocks_id long, c_date date")
    assert [tuple(r) for r in A.coverage(df).collect()] == [
        (2, D(2019, 1, 2), D(2020, 1, 2), 3), (1, D(2007, 1, 1), D(2007, 1, 1), 1), (3, D(2021, 5, 5), D(2021, 5, 5), 1)]
    counts = A.table_row_counts({"a": df, "b": df.limit(0)}).collect()
    assert [tuple(r) for r in counts] == [("a", 6), ("b", 0)]
