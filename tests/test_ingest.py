"""Hand-computed cases for the universe, request grid, selection, de-duplication and band."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltide.operators import ingest as I
from voltide.schemas import OPTION_QUOTES

D = dt.date


def test_date_chunks_tile_the_range(spark):
    ranges = spark.createDataFrame([(D(2025, 1, 1), D(2025, 3, 27)), (D(2025, 5, 2), D(2025, 5, 1))], "start date, end date")
    got = [(r["chunk_start"], r["chunk_end"]) for r in I.date_chunks(ranges).orderBy("chunk_start").collect()]
    assert got == [(D(2025, 1, 1), D(2025, 1, 31)), (D(2025, 2, 1), D(2025, 3, 3)), (D(2025, 3, 4), D(2025, 3, 27))]


def test_yearly_chunks_and_chunk_of_a_date(spark):
    years = spark.createDataFrame([(2024,)], "year int").select(
        "year", F.make_date("year", F.lit(1), F.lit(1)).alias("start"), F.make_date("year", F.lit(12), F.lit(31)).alias("end"))
    chunks = I.date_chunks(years).orderBy("chunk_start").collect()
    assert len(chunks) == 12 and chunks[-1]["chunk_end"] == D(2024, 12, 31)
    # Every day of the year falls in the chunk that chunk_start_of names.
    days = spark.range(366).select(F.date_add(F.lit(D(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    c = I.date_chunks(years).select("chunk_start", "chunk_end")
    joined = days.join(c, (F.col("d") >= F.col("chunk_start")) & (F.col("d") <= F.col("chunk_end")))
    assert joined.where(I.chunk_start_of(F.col("d")) != F.col("chunk_start")).count() == 0
    assert joined.count() == 366


def test_universe_cleaning(spark):
    # Made-up ticker list with padding, tabs, blanks, a NULL and a literal NA.
    df = spark.createDataFrame([(" aaa",), ("AAA",), ("",), (None,), ("\tbb c\n",), ("NA",)], "Symbol string")
    assert sorted(r["symbol"] for r in I.symbol_universe(df).collect()) == ["AAA", "BB C", "NA"]
    assert sorted(r["symbol"] for r in I.symbol_universe(df, upper=False).collect()) == ["AAA", "NA", "aaa", "bb c"]
    alt = spark.createDataFrame([("x",)], "TICKER string")
    assert I.symbol_universe(alt).first()["symbol"] == "X"
    with pytest.raises(ValueError):
        I.symbol_universe(spark.createDataFrame([("x",)], "name string"))


def q(cp, delta, **kw):
    base = dict(c_date=D(2024, 1, 5), stocks_id=1, expiration_date=D(2024, 2, 1), call_put=cp, price_strike=100.0,
                iv=0.2, delta=delta, vega=0.1, ask=1.0, bid=0.9, underlying_price=100.0, dte=27,
                option_symbol=f"A{cp}", symbol=None, load_id=1)
    base.update(kw)
    return tuple(base[f.name] for f in OPTION_QUOTES.fields)


def test_delta_band(spark):
    rows = [q("C", 0.2), q("C", 0.5), q("P", -0.5), q("C", 0.51), q("P", 0.3), q("c", 0.3), q("C", None),
            q("C", float("nan")), q(None, 0.3), q("C ", 0.3)]
    got = I.delta_band(spark.createDataFrame(rows, OPTION_QUOTES)).collect()
    assert sorted((r["call_put"], r["delta"]) for r in got) == [("C", 0.2), ("C", 0.5), ("P", -0.5)]


def test_dedup_keeps_first_delivered(spark):
    rows = [q("C", 0.3, load_id=2, iv=0.1), q("C", 0.3, load_id=1, iv=0.5), q("C", 0.3, load_id=1, iv=None),
            q("C", 0.3, load_id=1, iv=0.4), q("P", -0.3, option_symbol=None), q("P", -0.3, option_symbol=None)]
    got = I.dedup_quotes(spark.createDataFrame(rows, OPTION_QUOTES)).collect()
    assert len(got) == 2
    c = [r for r in got if r["call_put"] == "C"][0]
    assert (c["load_id"], c["iv"]) == (1, 0.4)


def test_select_quotes_and_request_counts(spark):
    sec = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "stocks_id bigint, symbol string")
    symbols = spark.createDataFrame([("aaa",), ("AAA",)], "symbol string")
    ranges = spark.createDataFrame([(2024,)], "year int").select(
        "year", F.make_date("year", F.lit(1), F.lit(1)).alias("start"), F.make_date("year", F.lit(12), F.lit(31)).alias("end"))
    grid = I.request_grid(symbols, I.date_chunks(ranges))
    assert grid.count() == 2 * 12 * 2
    rows = [q("C", 0.3), q("C", 0.3), q("C", 0.9), q("c", 0.3), q("P", -0.3, dte=600), q("P", -0.3, stocks_id=2),
            q("P", -0.3, c_date=D(2024, 2, 1)), q("C", None)]
    sel = I.select_quotes(spark.createDataFrame(rows, OPTION_QUOTES), grid, sec).collect()
    # Two copies of the plain call and the lower-case call; each once although two spellings request it.
    assert len(sel) == 4
    assert sorted(r["c_date"] for r in sel).count(D(2024, 2, 1)) == 1
    counts = I.request_row_counts(spark.createDataFrame(rows, OPTION_QUOTES), grid, sec)
    jan_c = counts.where((F.col("chunk_start") == D(2024, 1, 1)) & (F.col("call_put") == "C")).collect()
    assert sorted(r["nrows"] for r in jan_c) == [3, 3]
    assert counts.where("nrows = 0").count() == 48 - 4


def test_combine_quotes_unions_by_name_and_dedups(spark):
    a = spark.createDataFrame([q("C", 0.3), q("C", 0.3)], OPTION_QUOTES)
    b = spark.createDataFrame([q("C", 0.3)], OPTION_QUOTES).drop("symbol").withColumn("extra", F.lit(1))
    out = I.combine_quotes([a, b])
    assert out.count() == 1  # one contract key: copies collapse whether or not they carry a symbol
    assert "extra" in out.columns
