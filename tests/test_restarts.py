"""Stopped jobs end, after a restart, in what one uninterrupted run stores."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_loads import FIELDS, landed_tables, stamp
from voltide.operators.audit import claimed_days
from voltide.plans import ingest, realized
from voltide.schemas import OPTION_QUOTES, RV_RUNS
from voltide.sources.tables import read_parquet

D = dt.date


def quote_tables(spark, root, quotes):
    columns = ["c_date", "stocks_id", "call_put", "price_strike", "delta", "dte", "load_id"]
    rows = [tuple(dict(zip(columns, q)).get(f.name) for f in OPTION_QUOTES.fields) for q in quotes]
    spark.createDataFrame(rows, OPTION_QUOTES).write.parquet(f"{root}/option_quotes.parquet")
    spark.createDataFrame([("aaa",), ("BBB ",), ("none",)], "ticker string").write.parquet(f"{root}/ticker_list.parquet")
    master = [(1, "AAA", None, None), (2, "BBB", None, None), (3, "CCC", None, None)]
    spark.createDataFrame(master, "stocks_id long, symbol string, name string, first_trade_date date").write.parquet(f"{root}/securities.parquet")


QUOTES = [
    (D(2020, 1, 5), 1, "C", 10.0, 0.5, 30, 1), (D(2020, 1, 5), 1, "C", 10.0, 0.5, 30, 1),  # written twice
    (D(2020, 6, 1), 2, "P", 10.0, -0.3, 30, 1), (D(2020, 6, 1), 2, "P", 11.0, -0.9, 30, 1),  # outside the band
    (D(2021, 3, 1), 3, "C", 10.0, 0.5, 30, 1),  # not requested
    (D(2022, 12, 31), 1, "P", 10.0, -0.5, 600, 1), (D(2022, 12, 31), 1, "P", 12.0, -0.5, 60, 1),
]


def stored(spark, out):
    return sorted((r["year"], r["c_date"], r["symbol"], r["price_strike"]) for r in ingest.read_backfill(spark, out).collect())


def test_backfill_by_hand(spark, workdir):
    quote_tables(spark, workdir, QUOTES)
    out = f"{workdir}/out"
    found = {r["year"]: r for r in ingest.quote_backfill(spark, workdir, out).collect()}
    # Three symbols, twelve chunks of 31 days and two sides a year.
    assert {y: (r["n_requests"], r["n_ok"], r["n_empty"], r["n_rows"]) for y, r in found.items()} == {2020: (72, 2, 70, 2), 2021: (72, 0, 72, 0), 2022: (72, 1, 71, 1)}
    assert [found[y]["bytes"] > 0 for y in (2020, 2021, 2022)] == [True, False, True]
    assert stored(spark, out) == [(2020, D(2020, 1, 5), "AAA", 10.0), (2020, D(2020, 6, 1), "BBB", 10.0), (2022, D(2022, 12, 31), "AAA", 12.0)]
    ledger = read_parquet(spark, f"{out}/ledger").collect()
    assert len({r["id"] for r in ledger}) == len(ledger) == 216 and all((r["bytes"] > 0) == (r["nrows"] > 0) for r in ledger)


@pytest.mark.parametrize("stop", [1, 2, 3, 4, 5])
def test_backfill_stopped_at_any_write(spark, workdir, monkeypatch, stop):
    quote_tables(spark, workdir, QUOTES)
    out, write, calls = f"{workdir}/out", ingest.write_table, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == stop:
            raise RuntimeError("stopped")
        write(*args, **kwargs)

    monkeypatch.setattr(ingest, "write_table", stopping)
    with pytest.raises(RuntimeError):
        ingest.quote_backfill_job(spark, workdir, out)
    monkeypatch.setattr(ingest, "write_table", write)
    ingest.quote_backfill_job(spark, workdir, out)
    assert [x[0] for x in stored(spark, out)] == [2020, 2020, 2022]
    assert read_parquet(spark, f"{out}/ledger").count() == 216


def test_files_compete_for_a_day(spark, workdir, capsys):
    full = f"ticker,{FIELDS}"
    files = [("b/2024-01-02.csv.gz", full), ("a/2024-01-02.csv.gz", full), ("0/2024-01-02.csv.gz", FIELDS), ("a/2024-01-03.csv.gz", full), ("c/2024-01-03.csv.gz", full), ("undated.csv.gz", full), ("a/2024-01-04.csv.gz", full)]
    bar = lambda day, minute, name: ("AAA", 1, 1.0, 10.0 + minute, 1.0, 1.0, stamp(day, minute), 1, name)
    landed_tables(spark, workdir, files, [bar(0, 0, files[0][0]), bar(0, 1, "elsewhere"), bar(1, 0, files[3][0])])
    log = [(1, "a/2024-01-03.csv.gz", "OK", 4, None, None), (2, "a/2024-01-02.csv.gz", "ERR", None, None, None)]
    spark.createDataFrame(log, RV_RUNS).write.parquet(f"{workdir}/rv_runs.parquet")
    out, runs = f"{workdir}/rv", f"{workdir}/log"
    day = lambda d: D(2024, 1, d)
    found = {r["file_name"]: tuple(r)[1:] for r in realized.rv_restart_run(spark, workdir, out, runs).collect()}
    assert found == {
        "a/2024-01-02.csv.gz": (day(2), "OK", 4), "b/2024-01-02.csv.gz": (day(2), "SKIP", None), "0/2024-01-02.csv.gz": (day(2), "ERR", None),
        "c/2024-01-03.csv.gz": (day(3), "SKIP", None), "undated.csv.gz": (None, "ERR", None), "a/2024-01-04.csv.gz": (day(4), "OK", 0)}
    assert "ERR 2, OK 2, SKIP 2" in capsys.readouterr().out
    assert {r["trade_date"] for r in read_parquet(spark, out).collect()} == {day(2)}  # the finished day is left alone
    left = claimed_days(read_parquet(spark, f"{workdir}/bar_files.parquet"), read_parquet(spark, runs)).collect()
    assert {(r["file_name"], r["status"]) for r in left} == {("0/2024-01-02.csv.gz", "ERR"), ("undated.csv.gz", "ERR")}


def test_recomputed_day_without_usable_bars_is_emptied(spark, workdir):
    columns = "ticker string, volume long, open double, close double, high double, low double, window_start long, transactions long, source_file string"
    bars = lambda close: spark.createDataFrame([("AAA", 1, 1.0, close, 1.0, 1.0, stamp(0, m), 1, "2024-01-02.csv.gz") for m in range(3)], columns)
    assert realized.rv_job(spark, bars(10.0), f"{workdir}/rv").first()["n_rows"] == 4
    log = realized.rv_job(spark, bars(None), f"{workdir}/rv", overwrite=True).first()
    assert (log["status"], log["n_rows"]) == ("OK", 0)
    assert read_parquet(spark, f"{workdir}/rv").isEmpty()
