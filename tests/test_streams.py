"""Streams fed file by file, stopped and resumed, end equal to the batch results."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from voltide.operators import audit as A
from voltide.operators import realized as R
from voltide.plans import ingest
from voltide.sources.tables import read_table
from voltide.streaming import bar_status, rv


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def land(df, folder, name):
    """Write one landed file (a single Parquet part) into ``folder`` under ``name``."""
    tmp = os.path.join(folder, "_staging", name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_rv_stream_resumes_and_matches_batch(spark, sf001, workdir):
    bars = read_table(spark, sf001, "minute_bars")
    files = sorted(r["source_file"] for r in bars.select("source_file").distinct().collect())
    src, out, ck = (os.path.join(workdir, d) for d in ("landed", "rv", "ckpt"))
    os.makedirs(src)
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        land(bars.where(F.col("source_file") == f), src, f"bars-{i:05d}")
    rv.start_rv_stream(spark, src, out, ck).awaitTermination()
    for i, f in enumerate(files[half:], start=half):
        land(bars.where(F.col("source_file") == f), src, f"bars-{i:05d}")
    rv.start_rv_stream(spark, src, out, ck).awaitTermination()
    assert rows(rv.read_rv(spark, out)) == rows(R.realized_vol(bars))


def test_bar_status_stream_matches_batch(spark, sf001, workdir):
    bars = read_table(spark, sf001, "minute_bars")
    manifest = read_table(spark, sf001, "bar_files")
    fsrc, bsrc, state = (os.path.join(workdir, d) for d in ("files", "bars", "state"))
    os.makedirs(fsrc)
    os.makedirs(bsrc)
    names = sorted(r["file_name"] for r in manifest.collect())
    universe = ingest.symbol_universe(spark, sf001)
    for i, name in enumerate(names):
        land(manifest.where(F.col("file_name") == name), fsrc, f"files-{i:05d}")
        land(bars.where(F.col("source_file") == name), bsrc, f"bars-{i:05d}")
        if i == 0:
            for q in bar_status.start_bar_status_streams(spark, fsrc, bsrc, universe, state):
                q.awaitTermination()
    for q in bar_status.start_bar_status_streams(spark, fsrc, bsrc, universe, state):
        q.awaitTermination()
    got = bar_status.current_status(spark, state, read_table(spark, sf001, "holidays"))
    want = A.bar_load_status(manifest, bars, read_table(spark, sf001, "holidays"), universe)
    assert rows(got) == rows(want)
