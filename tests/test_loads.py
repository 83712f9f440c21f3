"""Loads from landed files: headers that differ, files without a date, restarts and large symbols."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from voltide.operators import curves as C
from voltide.plans import ingest
from voltide.sources.tables import read_parquet

FIELDS = "volume,open,close,high,low,window_start,transactions"
OPEN = dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc)  # a Tuesday, 09:30 in New York


def stamp(day: int, minute: int) -> int:
    return int((OPEN + dt.timedelta(days=day, minutes=minute)).timestamp()) * 10**9


def landed_tables(spark, root: str, files: list[tuple[str, str]], bars: list[tuple] = ()) -> None:
    spark.createDataFrame([(n, h, 1, 1, None) for n, h in files], "file_name string, header string, n_lines long, size_bytes long, landed_at timestamp_ntz").write.parquet(f"{root}/bar_files.parquet")
    spark.createDataFrame([(" aaa",), ("BBB",)], "Symbol string").write.parquet(f"{root}/ticker_list.parquet")
    spark.createDataFrame([], "holiday date, name string").write.parquet(f"{root}/holidays.parquet")
    columns = "ticker string, volume long, open double, close double, high double, low double, window_start long, transactions long, source_file string"
    spark.createDataFrame(list(bars), columns).write.parquet(f"{root}/minute_bars.parquet")


def test_bars_load_from_landed_files(spark, workdir, capsys):
    full, short = f"ticker,{FIELDS}", FIELDS
    files = [("2024-01-02.csv.gz", full), ("2024-01-03.csv.gz", short), ("extra.csv.gz", full), ("2024-01-05.csv.gz", full), ("2024-01-08.csv.gz", f"{FIELDS},ticker")]
    landed_tables(spark, workdir, files)
    os.makedirs(f"{workdir}/landed")
    for day, (name, header) in enumerate(files):
        if name == "2024-01-05.csv.gz":
            continue  # named in the manifest, but gone
        values = f"5,1.0,1.5,2.0,0.5,{stamp(day, 0)},3"
        lines = {full: [f"aaa,{values}", f"ZZZ,{values}"], short: [values]}.get(header, [f"{values},BBB"])
        with gzip.open(f"{workdir}/landed/{name}", "wt") as f:
            f.write("\n".join([header, *lines]) + "\n")
    status = ingest.bar_ingest_job(spark, workdir, f"{workdir}/out", f"{workdir}/landed")
    assert {r["trade_date"].day: r["status"] for r in status.collect()} == {2: "OK", 3: "ERROR", 4: "MISSING", 5: "EMPTY", 8: "OK"}
    assert "EMPTY 1, ERROR 1, MISSING 1, OK 2, UNDATED 1" in capsys.readouterr().out
    got = read_parquet(spark, f"{workdir}/out").collect()
    assert sorted((r["ticker"], r["close"], r["source_file"]) for r in got) == [("AAA", 1.5, "2024-01-02.csv.gz"), ("BBB", 1.5, "2024-01-08.csv.gz")]


def test_spread_stats_by_hand(spark):
    day = dt.date(2024, 1, 2)
    spreads = {1: [0.1, 0.1, 0.4, None], 2: [0.2, 0.6, 0.6, 0.2], 3: [None]}
    rows = [(s, day, v, float(i)) for s, vs in spreads.items() for i, v in enumerate(vs)]
    got = C.spread_stats(spark.createDataFrame(rows, "stocks_id long, c_date date, half_spread_norm double, width_lo double")).orderBy("stocks_id").collect()
    assert [(r["n_pairs"], r["median_hsn"], r["share_null"], r["mean_width"]) for r in got] == [(4, 0.1, 0.25, 1.5), (4, 0.4, 0.0, 1.5), (1, None, 1.0, 0.0)]
