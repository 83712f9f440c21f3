"""Reruns leave stored tables equal to a fresh computation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from voltide.operators import curves as C
from voltide.plans import curves, realized
from voltide.sources.tables import read_parquet, read_table


def test_completed_range_rebuild_runs_again(spark, sf001, workdir):
    # A year's quotes are withdrawn between two runs over the same range.
    root, out = os.path.join(workdir, "landed"), os.path.join(workdir, "curves")
    quotes = read_table(spark, sf001, "option_quotes").where(F.year("c_date").isin(2018, 2019))
    quotes.write.parquet(f"{root}/option_quotes.parquet")
    span = dt.date(2018, 1, 1), dt.date(2019, 12, 31)
    assert curves.rebuild_range_job(spark, root, out, *span).where(F.year("c_date") == 2019).count() > 0
    less = os.path.join(workdir, "less")
    quotes.where(F.year("c_date") == 2018).write.parquet(f"{less}/option_quotes.parquet")
    again = curves.rebuild_range_job(spark, less, out, *span)
    assert again.where(F.year("c_date") == 2019).isEmpty() and not again.isEmpty()


def test_late_bars_do_not_stand_for_a_day(spark, workdir):
    # Made-up bars: one of Monday's arrives in Tuesday's file, which is processed first.
    ns = lambda day, minute: int(dt.datetime(2020, 3, day, 14, 30 + minute, tzinfo=dt.timezone.utc).timestamp()) * 10**9
    file = lambda day: f"bars/2020/03/2020-03-{day:02d}.csv.gz"
    row = lambda day, minute, landed: ("AAA", 1, 10.0, 10.0 + minute, 11.0, 9.0, ns(day, minute), 1, file(landed))
    columns = "ticker string, volume long, open double, close double, high double, low double, window_start long, transactions long, source_file string"
    monday = [row(2, m, 2) for m in range(1, 5)]
    tuesday = [row(3, m, 3) for m in range(1, 5)] + [row(2, 0, 3)]
    out = os.path.join(workdir, "rv")
    log = realized.rv_job(spark, spark.createDataFrame(tuesday, columns), out).collect()
    assert [(r.status, r.n_rows > 0) for r in log] == [("OK", True)]
    assert {str(r.trade_date) for r in read_parquet(spark, out).collect()} == {"2020-03-03"}
    log = realized.rv_job(spark, spark.createDataFrame(monday + tuesday, columns), out).collect()
    assert sorted((r.file_name, r.status) for r in log) == [(file(2), "OK"), (file(3), "SKIP")]
    monday_rv = read_parquet(spark, out).where("trade_date = '2020-03-02' and K = 1").collect()
    assert [r.n_buckets for r in monday_rv] == [5]


def test_skew_needs_quotes_on_both_sides_of_a_delta(spark):
    # Made-up slice whose lowest call delta is missing (carried as 0): nothing lies below 0.25.
    day = dt.date(2020, 1, 2)
    row = lambda strike, delta, iv: (1, day, day, float(strike), delta, iv)
    pairs = lambda low: spark.createDataFrame([row(120, low, 0.5), row(110, 0.3, 0.2), row(90, 0.7, 0.3), row(80, 0.8, 0.4)], "stocks_id long, c_date date, expiration_date date, K double, delta_c01 double, ivol_mid double")
    assert C.atm_skew_25d(pairs(0.0)).isEmpty()
    found = C.atm_skew_25d(pairs(0.2)).first()
    assert abs(found.iv_25c - 0.35) < 1e-9 and abs(found.iv_25p - 0.35) < 1e-9
