"""Plan checks: one shuffle per pipeline, pruned scans, pushed filters, no Python in hot paths."""

from __future__ import annotations

import re

import pytest

from voltide.plans import curves, ingest, realized


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(text: str) -> set[str]:
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    return {c.split("#")[0] for c in cols.split(",")}


def shuffles(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def combined_before_first_shuffle(text: str) -> bool:
    # The plan string lists the tree top-down; the last exchange is the one nearest the
    # scan, and a partial aggregate must sit right under it.
    lines = text.splitlines()
    idx = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any("partial_" in line for line in lines[idx + 1:idx + 3])


def test_curve_header_reads_the_legs_once_and_combines_before_shuffling(spark, sf001):
    text = plan(curves.curve_header(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert shuffles(text) == 2
    assert combined_before_first_shuffle(text)
    assert "PythonUDF" not in text and "EvalPython" not in text


@pytest.mark.parametrize("name", ["atm_panel", "slope_rank_daily"])
def test_pairs_are_built_once(spark, sf001, name):
    text = plan(getattr(curves, name)(spark, sf001))
    assert text.count("FileScan parquet") == 1 and "Join" not in text


def test_quotes_are_not_shuffled_by_security_alone(spark, sf001):
    text = plan(ingest.select_quotes(spark, sf001))
    for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text):
        assert not re.fullmatch(r"stocks_id#\d+L?", keys), keys


def test_quote_scan_is_pruned(spark, sf001):
    text = plan(curves.option_pairs(spark, sf001))
    cols = scanned_columns(text)
    assert "option_symbol" not in cols and "symbol" not in cols and "c_date" in cols


def test_year_build_pushes_the_date_filter(spark, sf001):
    text = plan(curves.curve_build(spark, sf001, 2019))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(c_date,2019-01-01\)", text)


def test_daily_rv_combines_bars_before_shuffling(spark, sf001):
    text = plan(realized.rv_daily(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert shuffles(text) == 2
    assert combined_before_first_shuffle(text)
    assert "EvalPython" not in text
    assert scanned_columns(text) == {"ticker", "close", "window_start"}


def test_contract_check_reads_the_quotes_once(spark, sf001):
    from voltide.plans import audit

    df = audit.quote_contract_check(spark, sf001)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    # Both branches read one shuffle of the distinct rows; adaptive execution reuses it.
    assert final.count("FileScan parquet") == 1
