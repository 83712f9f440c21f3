"""Jobs that write tables: year and range rebuilds, daily RV, loads and key merges."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from voltide.operators import curves as C
from voltide.plans import curves, ingest, realized, stores
from voltide.sources.tables import read_parquet, read_quotes, read_table


def _plain(v):
    # NaN never equals itself; compare it as a marker instead.
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_curve_build_replaces_only_the_rebuilt_year(spark, sf001, workdir):
    out = os.path.join(workdir, "curves")
    curves.build_curves_job(spark, sf001, out)
    before = rows(read_parquet(spark, f"{out}/curve_header").where("year <> 2019"))
    y2019 = rows(curves.build_curves_job(spark, sf001, out, 2019))
    assert y2019 == rows(curves.curve_build(spark, sf001, 2019))
    assert rows(read_parquet(spark, f"{out}/curve_header").where("year <> 2019")) == before
    again = curves.build_curves_job(spark, sf001, out, 2019)
    assert rows(again) == y2019
    whole = read_parquet(spark, f"{out}/curve_header").drop("year")
    assert rows(whole) == rows(curves.curve_header(spark, sf001))
    for name in curves.CURVE_TABLES:
        assert read_parquet(spark, f"{out}/{name}").where("year = 2019").count() > 0


def test_range_rebuild_is_restartable(spark, sf001, workdir):
    out = os.path.join(workdir, "curves")
    curves.build_curves_job(spark, sf001, out)
    full = rows(read_parquet(spark, f"{out}/curve_header").drop("year"))
    start, end = dt.date(2018, 3, 1), dt.date(2020, 6, 30)
    # A run stopped after its first year, then resumed, equals one uninterrupted run.
    got = curves.rebuild_range_job(spark, sf001, out, start, dt.date(2018, 12, 31))
    assert got.count() > 0
    curves.rebuild_range_job(spark, sf001, out, start, end)
    # Only a stopped run resumes: after a completed one nothing counts as finished.
    assert curves.finished_years(spark, out, f"{start}..{end}") == set()
    assert rows(read_parquet(spark, f"{out}/curve_header").drop("year")) == full
    in_range = curves.read_stored(spark, out, "curve_header", start, end)
    assert rows(in_range) == rows(curves.curve_rebuild_range(spark, sf001, start, end))


def test_rv_job_skips_finished_days(spark, sf001, workdir):
    out = os.path.join(workdir, "rv")
    bars = read_table(spark, sf001, "minute_bars")
    log1 = {r["file_name"]: r["status"] for r in realized.rv_job(spark, bars, out).collect()}
    assert "OK" in log1.values()
    stored = rows(read_parquet(spark, out).select("symbol", "trade_date", "K", "rv"))
    assert stored == rows(realized.rv_daily(spark, sf001).select("symbol", "trade_date", "K", "rv"))
    log2 = {r["file_name"]: r["status"] for r in realized.rv_job(spark, bars, out).collect()}
    assert set(log2.values()) <= {"SKIP", "ERR"}
    assert rows(read_parquet(spark, out).select("symbol", "trade_date", "K", "rv")) == stored
    log3 = {r["file_name"]: r["status"] for r in realized.rv_job(spark, bars, out, overwrite=True).collect()}
    assert "OK" in log3.values()
    assert rows(read_parquet(spark, out).select("symbol", "trade_date", "K", "rv")) == stored


def test_quote_load_writes_each_leg_once_and_appends_ledger(spark, sf001, workdir):
    out, ledger = os.path.join(workdir, "raw"), os.path.join(workdir, "ledger")
    loaded = ingest.quote_ingest_job(spark, sf001, out, ledger)
    n = loaded.count()
    assert read_parquet(spark, f"{out}/combined").count() == n
    assert read_parquet(spark, f"{out}/by_symbol").count() == n
    first = read_parquet(spark, ledger)
    assert first.count() == ingest.request_grid(spark, sf001).count()
    ingest.quote_ingest_job(spark, sf001, out, ledger)
    both = read_parquet(spark, ledger)
    assert both.count() == 2 * first.count()
    assert both.select("id").distinct().count() == both.count()
    assert rows(both.join(first.select("id"), "id", "left_semi")) == rows(first)


def test_export_round_trip_csv(spark, sf001, workdir):
    counts = stores.quotes_export_by_symbol(spark, sf001, os.path.join(workdir, "csv"), fmt="csv")
    want = ingest.quote_ingest(spark, sf001).groupBy("symbol").count()
    assert rows(counts) == rows(want.withColumnRenamed("count", "n_rows"))


def test_pairs_partitioned_write_round_trip(spark, sf001, workdir):
    out = os.path.join(workdir, "pairs")
    counts = {r["year"]: r["n_rows"] for r in stores.pairs_partitioned_write(spark, sf001, out).collect()}
    back = read_parquet(spark, out)
    assert back.where(F.col("year") != F.year("c_date")).count() == 0
    assert sum(counts.values()) == curves.option_pairs(spark, sf001).count()
    assert rows(back.drop("year").select(*curves.option_pairs(spark, sf001).columns)) == rows(curves.option_pairs(spark, sf001))


def test_upserts_are_idempotent(spark, sf001, workdir):
    path = os.path.join(workdir, "headers")
    q = read_quotes(spark, sf001)
    history = C.build_curve_tables(q.where("c_date < '2020-01-01'"))["curve_header"]
    batch = C.build_curve_tables(q.where("c_date >= '2019-12-01'"))["curve_header"]
    stores.upsert_stored(spark, path, history, C.SLICE)
    stores.upsert_stored(spark, path, batch, C.SLICE)
    once = rows(read_parquet(spark, path).drop("year"))
    stores.upsert_stored(spark, path, batch, C.SLICE)
    assert rows(read_parquet(spark, path).drop("year")) == once
    assert once == rows(curves.curve_header(spark, sf001))
    raw = read_table(spark, sf001, "option_quotes")
    current = stores.latest_quotes(raw.where("load_id <= 100"))
    for lo in (101, 301):
        current = stores.apply_load(current, raw.where(F.col("load_id").between(lo, lo + 199)))
    current = stores.apply_load(current, raw.where("load_id > 500"))
    again = stores.apply_load(current, raw.where("load_id > 500"))
    assert rows(again) == rows(current) == rows(stores.quotes_latest_upsert(spark, sf001))


def test_quarantine_split_and_ordered_monitor_output(spark, sf001, workdir):
    from voltide.plans import audit

    out = os.path.join(workdir, "q")
    bad = audit.quarantine_job(spark, sf001, out)
    clean = read_parquet(spark, f"{out}/clean")
    assert clean.count() + bad.count() == read_table(spark, sf001, "option_quotes").count()
    assert rows(bad) == rows(audit.quote_quarantine(spark, sf001))
    ordered = realized.write_rv_summed(spark, sf001, os.path.join(workdir, "summed"), {1: 10, 5: 5, 15: 3, 30: 2})
    keys = [(r["trade_date"], r["symbol"], r["K"]) for r in ordered.collect()]
    assert keys == sorted(keys) and len(keys) > 0


def test_loads_merged_into_stored_table(spark, sf001, workdir):
    path = os.path.join(workdir, "current")
    raw = read_table(spark, sf001, "option_quotes")
    for lo, hi in ((0, 300), (301, 10**9), (301, 10**9)):
        stores.apply_load_stored(spark, path, raw.where(F.col("load_id").between(lo, hi)))
    got = read_parquet(spark, path).drop("year")
    assert rows(got.select(*raw.columns)) == rows(stores.quotes_latest_upsert(spark, sf001))


def test_signal_tables(spark, sf001, workdir):
    out = os.path.join(workdir, "fronts")
    back = curves.write_front_maturities(spark, sf001, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("maturity_rank=")) == [f"maturity_rank={i}" for i in range(1, 6)]
    assert rows(back.select("c_date", "stocks_id", "iv_atm", "expiration_date", "maturity_rank")) == rows(
        curves.front_maturities(spark, sf001))
    import pyarrow.parquet as pq

    folder = os.path.join(out, "maturity_rank=1")
    keys = []
    for f in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
        t = pq.read_table(os.path.join(folder, f), columns=["c_date", "stocks_id"]).to_pylist()
        keys += [(r["c_date"], r["stocks_id"]) for r in t]
    assert keys == sorted(keys) and len(keys) > 0
    panel = curves.write_atm_panel(spark, sf001, os.path.join(workdir, "panel"))
    assert rows(panel.select(*curves.atm_panel(spark, sf001).columns)) == rows(curves.atm_panel(spark, sf001))
