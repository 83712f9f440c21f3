"""Plans and files that keep the work of one task small as tables grow."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltide.operators import audit, pricing
from voltide.plans.stores import latest_quotes
from voltide.schemas import LANDED, MINUTE_BARS, OPTION_QUOTES
from voltide.streaming import rv


def spread_first(df, capsys) -> bool:
    capsys.readouterr()
    df.explain()
    return "REPARTITION_BY_COL" in capsys.readouterr().out


def test_latest_quotes_are_dealt_out_before_they_are_compared(spark, capsys):
    assert spread_first(latest_quotes(spark.createDataFrame([], OPTION_QUOTES)), capsys)


def test_contract_check_deals_rows_out_before_counting(spark, capsys):
    assert spread_first(audit.quote_contract_check(spark.createDataFrame([], OPTION_QUOTES)), capsys)


def test_load_reconcile_deals_rows_out_before_counting(spark, capsys):
    ledger = spark.createDataFrame([], LANDED["load_ledger"])
    assert spread_first(audit.ledger_load_reconcile(ledger, spark.createDataFrame([], OPTION_QUOTES)), capsys)


def test_volatilities_are_solved_by_batch():
    strike, vol, root_t = np.array([80.0, 100.0, 130.0, 100.0]), np.array([0.4, 0.2, 0.9, 9.0]), np.ones(4)
    found = pricing._solve(pricing._time_value(np.full(4, 100.0), strike, root_t, vol), np.full(4, 100.0), strike, root_t)
    assert found[:3] == pytest.approx(vol[:3], abs=1e-9) and np.isnan(found[3])


def backlog(rows, source):
    """``rows`` as several landed files."""
    rows.repartition(4).write.parquet(source)


def test_volatility_stream_takes_a_backlog_at_once(spark, workdir):
    stamps = [1_577_975_400_000 + 60_000 * i for i in range(60)]  # 2020-01-02, from 09:30 in New York
    bars = spark.createDataFrame([(t, f"S{k}") for t in stamps for k in range(9)], "window_start long, ticker string")
    bars = bars.select(*(F.col(f.name) if f.name in bars.columns else F.lit(100 if f.name == "close" else None).cast(f.dataType).alias(f.name) for f in MINUTE_BARS.fields))
    backlog(bars, f"{workdir}/bars")
    rv.start_rv_stream(spark, f"{workdir}/bars", f"{workdir}/rv", f"{workdir}/state").awaitTermination()
    assert len(glob.glob(f"{workdir}/state/_progress/commits/[0-9]*")) == 1
    assert len(glob.glob(f"{workdir}/rv/trade_date=2020-01-02/*.parquet")) == 1
    assert rv.read_rv(spark, f"{workdir}/rv").where("K = 1").count() == 9
