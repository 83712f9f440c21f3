"""File round trips: gzip CSV bar files, CSV universe lists, ZSTD Parquet sinks."""

from __future__ import annotations

import gzip
import os

from voltide.operators import ingest as I
from voltide.sources import tables

HEADER = "ticker,volume,open,close,high,low,window_start,transactions"


def test_bar_files_round_trip(spark, workdir):
    day = os.path.join(workdir, "2024", "01")
    os.makedirs(day)
    path = os.path.join(day, "2024-01-02.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write(HEADER + "\n")
        f.write("aaa,10,1.0,1.5,2.0,0.5,1704205800000000000,3\n")
        f.write("BBB,11,1.0,2.5,2.0,0.5,1704205860000000000,4\n")
    df = tables.with_file_date(tables.read_bar_files(spark, path))
    got = sorted((r["ticker"], r["close"], r["window_start"]) for r in df.collect())
    assert got == [("BBB", 2.5, 1704205860000000000), ("aaa", 1.5, 1704205800000000000)]
    assert {r["file_date"].isoformat() for r in df.collect()} == {"2024-01-02"}
    assert all(r["source_file"].endswith("2024-01-02.csv.gz") for r in df.collect())


def test_universe_csv(spark, workdir):
    path = os.path.join(workdir, "universe.csv")
    with open(path, "w") as f:
        # A made-up list with a padded symbol and a blank line.
        f.write("Ticker\n aapl \n\nMSFT\n")
    u = I.symbol_universe(tables.read_universe_csv(spark, path))
    assert sorted(r["symbol"] for r in u.collect()) == ["AAPL", "MSFT"]


def test_read_bar_days_skips_missing_files(spark, workdir):
    import datetime as dt

    root = os.path.join(workdir, "flat")
    for day in ("2024-01-02", "2024-01-04"):
        d = dt.date.fromisoformat(day)
        path = tables.bar_file_path(root, d)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write(HEADER + "\n" + f"AAA,1,1.0,1.0,1.0,1.0,{1704205800000 + d.day},1\n")
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (2, 3, 4)], "trade_date date")
    got = tables.read_bar_days(spark, root, days)
    assert sorted(r["source_file"].rsplit("/", 1)[1] for r in got.collect()) == ["2024-01-02.csv.gz", "2024-01-04.csv.gz"]
