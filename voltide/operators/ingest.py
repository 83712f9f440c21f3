"""Loading steps: universe, request grid, quote selection and clean-up, bar ingestion.

The loaders' per-request loops become table operators over files that have already
landed: the work list is a DataFrame, the vendor's request filter is a semi-join, and
"keep first" de-duplication is an aggregate with an explicit order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import header_has_field, nan_to_null, strip_all, weekday_flag
from voltide.schemas import QUOTE_COLUMNS

# Request defaults of the quote backfill: days to expiry and absolute delta band.
BACKFILL_DTE = (0, 520)
BACKFILL_DELTA = (0.20, 0.80)
CHUNK_DAYS = 31
# Candidate names of the universe column, in order of preference.
UNIVERSE_COLUMNS = ("symbol", "ticker")

# Key of one delivered contract row, as the quote loader de-duplicates it.
CONTRACT_KEY = ["c_date", "expiration_date", "option_symbol", "stocks_id", "price_strike", "call_put"]


def find_symbol_column(df: DataFrame) -> str:
    """The universe column: ``symbol`` preferred to ``ticker``, matched case-insensitively."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    for name in UNIVERSE_COLUMNS:
        if name in by_lower:
            return by_lower[name]
    raise ValueError(f"no symbol or ticker column among {df.columns}")


def symbol_universe(tickers: DataFrame, upper: bool = True) -> DataFrame:
    """Distinct cleaned symbols: surrounding white space removed, blanks and NULLs dropped.

    With ``upper`` the symbols are upper-cased (the bar loader); without, case is kept
    (the quote loader).  A literal ``NA`` is an ordinary symbol.
    """
    col = find_symbol_column(tickers)
    s = strip_all(F.col(col).cast("string"))
    if upper:
        s = F.upper(s)
    return tickers.select(s.alias("symbol")).where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def year_ranges(dates: DataFrame, col: str = "c_date") -> DataFrame:
    """One inclusive range per calendar year present in ``col``: Y-01-01 to Y-12-31."""
    y = dates.select(F.year(col).alias("year")).where(F.col("year").isNotNull()).distinct()
    return y.select(
        F.col("year").cast("int"),
        F.make_date("year", F.lit(1), F.lit(1)).alias("start"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("end"),
    )


def date_chunks(ranges: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Cut inclusive ranges (``start``, ``end``) into inclusive chunks of ``chunk_days`` days.

    The last chunk of a range is clipped at its end; a range with start > end gives none.
    Extra columns of ``ranges`` (such as ``year``) are carried along.
    """
    keep = [c for c in ranges.columns if c not in ("start", "end")]
    step = F.expr(f"INTERVAL {int(chunk_days)} DAYS")
    r = ranges.where(F.col("start") <= F.col("end"))
    c = r.select(*keep, "end", F.explode(F.sequence("start", "end", step)).alias("chunk_start"))
    return c.select(
        *keep, "chunk_start", F.least(F.date_add("chunk_start", chunk_days - 1), F.col("end")).alias("chunk_end")
    )


def chunk_start_of(d: Column, chunk_days: int = CHUNK_DAYS) -> Column:
    """Start of the yearly chunk holding date ``d``: chunks tile each year from 1 January."""
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return F.date_add(jan1, (F.floor((F.dayofyear(d) - 1) / chunk_days) * chunk_days).cast("int"))


def request_grid(
    symbols: DataFrame,
    chunks: DataFrame,
    dte: tuple[int, int] = BACKFILL_DTE,
    delta: tuple[float, float] = BACKFILL_DELTA,
) -> DataFrame:
    """One request per symbol, chunk and side, with its signed delta band and DTE band.

    The chunk list is a calendar dimension (at most 12 chunks per year), so it is
    broadcast against the universe; the grid is the product by definition.
    """
    lo, hi = delta
    sides = F.explode(F.array(F.lit("C"), F.lit("P"))).alias("call_put")
    g = symbols.select("symbol").crossJoin(F.broadcast(chunks.select("chunk_start", "chunk_end"))).select(
        "symbol", "chunk_start", "chunk_end", sides
    )
    call = F.col("call_put") == "C"
    return g.select(
        "symbol", "chunk_start", "chunk_end", "call_put",
        F.when(call, F.lit(float(lo))).otherwise(F.lit(-float(hi))).alias("delta_lo"),
        F.when(call, F.lit(float(hi))).otherwise(F.lit(-float(lo))).alias("delta_hi"),
        F.lit(int(dte[0])).alias("dte_lo"),
        F.lit(int(dte[1])).alias("dte_hi"),
    )


def _legs(quotes: DataFrame, chunk_days: int) -> DataFrame:
    # Legs with what a request is matched on besides the security: yearly chunk, side and delta.
    return quotes.select(
        *QUOTE_COLUMNS,
        chunk_start_of(F.col("c_date"), chunk_days).alias("_chunk"),
        F.upper("call_put").alias("_side"),
        nan_to_null(F.col("delta")).alias("_delta"),
    )


def _requests(grid: DataFrame, securities: DataFrame) -> DataFrame:
    """Requests by the security that they name, with the bands asked for.

    Requests of one security, chunk and side (a symbol typed in several ways) share a row, so
    that a leg meets one row at most.
    """
    sec = securities.select(F.col("stocks_id").alias("_id"), F.col("symbol").alias("_sym")).distinct()
    named = grid.join(sec, F.upper(grid["symbol"]) == sec["_sym"])
    return named.groupBy("_id", "_sym", "chunk_start", "chunk_end", F.col("call_put").alias("_cp")).agg(
        F.collect_set(F.struct("delta_lo", "delta_hi", "dte_lo", "dte_hi")).alias("_bands"))


def _in_band(dte: Column, delta: Column, band: Column) -> Column:
    return dte.between(band["dte_lo"], band["dte_hi"]) & delta.between(band["delta_lo"], band["delta_hi"])


def _request_match(legs: DataFrame, req: DataFrame) -> Column:
    # The quotes are shuffled on (security, chunk, side): a security with a large share of all
    # rows spreads over its months and sides, and no range join is needed.
    return (
        (legs["stocks_id"] == req["_id"])
        & (legs["_chunk"] == req["chunk_start"])
        & (legs["_side"] == req["_cp"])
        & (legs["c_date"] <= req["chunk_end"])
        & F.exists(req["_bands"], lambda band: _in_band(legs["dte"], legs["_delta"], band))
    )


def select_quotes(quotes: DataFrame, grid: DataFrame, securities: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Landed legs that some request of the grid would have returned; columns unchanged.

    A leg's chunk follows from its date (chunks tile each year from 1 January), so the
    request filter is an equi-join on (security, chunk, side) with band residuals.  It is
    a semi-join: each input row is kept at most once, repeated input rows included.
    """
    legs, req = _legs(quotes, chunk_days), _requests(grid, securities)
    return legs.join(req, _request_match(legs, req), "left_semi").select(*QUOTE_COLUMNS)


def request_row_counts(quotes: DataFrame, grid: DataFrame, securities: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Every request of the grid with ``nrows`` and ``nbytes``: the landed legs it matches
    and their size as lines of CSV (both 0 when none)."""
    legs, req = _legs(quotes, chunk_days), _requests(grid, securities)
    line = F.octet_length(F.concat_ws(",", *[F.coalesce(legs[c].cast("string"), F.lit("")) for c in QUOTE_COLUMNS])) + 1
    # Counted by band for each security, chunk and side first, then given to the requests.
    hits = legs.join(req, _request_match(legs, req)).select(
        "_sym", "chunk_start", F.col("_cp").alias("call_put"), line.alias("_line"),
        F.explode(F.filter("_bands", lambda band: _in_band(F.col("dte"), F.col("_delta"), band))).alias("_band"))
    bands = ["delta_lo", "delta_hi", "dte_lo", "dte_hi"]
    keys = ["_sym", "chunk_start", "call_put", *bands]
    counts = hits.select("_sym", "chunk_start", "call_put", "_band.*", "_line").groupBy(*keys).agg(
        F.count("*").alias("nrows"), F.sum("_line").alias("nbytes"))
    return grid.withColumn("_sym", F.upper("symbol")).join(counts, keys, "left").select(*grid.columns, "nrows", "nbytes").na.fill(0, ["nrows", "nbytes"])


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]


def spread(df: DataFrame, *key: str | Column) -> DataFrame:
    """``df`` dealt over the session's shuffle partitions by ``key``, for an aggregate that comes next.

    A task that reads 128 MB of compressed Parquet may meet ten million rows, and an aggregate
    there would hold them all.  Copies of a key meet only if one task read them, so a key with
    very many copies is still combined by many tasks.
    """
    return df.repartition(*key, F.spark_partition_id())


def keep_first(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (each ascending, NULLs last).

    ``min`` over a struct of (order fields, row) is an ordinary aggregate with map-side
    combining, so repeated rows collapse before the shuffle and a key with very many
    copies never becomes one huge sorted group.  Rows still tied are told apart by their
    other columns, smallest first with NULLs last (a complete row wins over a copy with
    a missing value), so the choice is deterministic.
    """
    rest = [c for c in columns if c not in order and c not in key]
    fields = [f for c in order + rest for f in _nulls_last(c)]
    groups = [F.col(k).alias(f"k_{i}") for i, k in enumerate(key)]
    best = spread(df, *key).groupBy(*groups).agg(F.min(F.struct(*fields)).alias("best"))
    out = []
    for c in columns:
        out.append(F.col(f"k_{key.index(c)}").alias(c) if c in key else F.col("best")[f"v_{c}"].alias(c))
    return best.select(*out)


def dedup_quotes(quotes: DataFrame, key: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Keep the first delivered row per available contract key.

    The key is whichever of the contract columns exist (compared exactly, NULLs equal);
    with none, nothing is removed.  First means smallest ``load_id``, then smallest
    iv, delta, vega, ask, bid, underlying_price, dte, symbol, NULLs last.
    """
    cols = quotes.columns
    key = key or [c for c in CONTRACT_KEY if c in cols]
    if not key:
        return quotes
    order = order or [c for c in ["load_id", "iv", "delta", "vega", "ask", "bid", "underlying_price", "dte", "symbol"] if c in cols]
    return keep_first(quotes, key, order, cols)


def delta_band(quotes: DataFrame, lo: float = 0.20, hi: float = 0.50) -> DataFrame:
    """Legs inside the requested delta band: calls in [lo, hi], puts in [-hi, -lo].

    Sides match only upper-case 'C' and 'P' as delivered; NULL or NaN deltas drop out.
    Without a ``delta`` or ``call_put`` column the check is skipped.
    """
    if "delta" not in quotes.columns or "call_put" not in quotes.columns:
        return quotes
    d = nan_to_null(F.col("delta"))
    cp = F.col("call_put")
    keep = ((cp == "C") & d.between(lo, hi)) | ((cp == "P") & d.between(-hi, -lo))
    return quotes.where(keep)


def quote_ingest(quotes: DataFrame, grid: DataFrame, securities: DataFrame,
                 band: tuple[float, float] = BACKFILL_DELTA) -> DataFrame:
    """Select, de-duplicate, re-check the band and tag: the rows the quote loader stores.

    The security master is joined once: the symbol it gives a leg for matching requests
    is the symbol the stored row carries.
    """
    legs, req = _legs(quotes, CHUNK_DAYS), _requests(grid, securities)
    picked = legs.join(req, _request_match(legs, req)).select(*QUOTE_COLUMNS, "_sym")
    kept = dedup_quotes(picked, key=CONTRACT_KEY,
                        order=["load_id", "iv", "delta", "vega", "ask", "bid", "underlying_price", "dte", "symbol"])
    return delta_band(kept, *band).withColumn("symbol", F.col("_sym")).select(*QUOTE_COLUMNS)


def combine_quotes(frames: list[DataFrame]) -> DataFrame:
    """Union loads by column name (missing columns as NULL), then de-duplicate."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return dedup_quotes(out)


def files_with_ticker(bar_files: DataFrame) -> DataFrame:
    """Names of landed bar files whose header has a ``ticker`` field."""
    return bar_files.where(header_has_field("header", "ticker")).select(F.col("file_name").alias("source_file"))


def bar_ingest(bars: DataFrame, bar_files: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of readable files whose upper-cased ticker is in the universe; ticker upper-cased.

    The file manifest and the universe are semi-join filters; Spark broadcasts them
    when their measured size allows, and shuffles otherwise.
    """
    cols = bars.columns
    readable = bars.join(files_with_ticker(bar_files), "source_file", "left_semi")
    up = readable.withColumn("ticker", F.upper("ticker"))
    return up.join(universe.select(F.col("symbol").alias("ticker")), "ticker", "left_semi").select(*cols)


def calendar(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end`` inclusive, as an array to explode."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def running_count_by_year(days: DataFrame, date_col: str, flag: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows up to and including this date have ``flag`` true.

    A running count within each year (a window partitioned by year) plus the total of all
    earlier years (one row per year, so the only unpartitioned window sees a few dozen
    rows).  ``days`` has one row per date.
    """
    y = F.year(date_col)
    w = Window.partitionBy("_y").orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    per_year = days.withColumn("_y", y).withColumn("_f", flag.cast("int")).withColumn("_run", F.sum("_f").over(w))
    totals = per_year.groupBy("_y").agg(F.sum("_f").alias("_n"))
    earlier = Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_y", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        per_year.join(F.broadcast(offsets), "_y")
        .withColumn(out, (F.col("_off") + F.col("_run")).cast("int"))
        .drop("_y", "_f", "_run", "_off")
    )


def trading_days(span: DataFrame, holidays: DataFrame) -> DataFrame:
    """Session dates: weekdays that are not holidays, over ``span``'s (start, end) rows.

    ``day_index`` numbers the dates in order, 1 for the first.
    """
    days = span.where(F.col("start") <= F.col("end")).select(F.explode(calendar(F.col("start"), F.col("end"))).alias("trade_date"))
    days = days.where(weekday_flag("trade_date")).distinct()
    days = days.join(holidays.select(F.col("holiday").alias("trade_date")), "trade_date", "left_anti")
    numbered = running_count_by_year(days, "trade_date", F.lit(True), "day_index")
    return numbered.select("trade_date", F.year("trade_date").cast("int").alias("year"), "day_index")


def span_of(df: DataFrame, col: str) -> DataFrame:
    """One row (start, end): the smallest and largest value of a date column."""
    return df.agg(F.min(col).alias("start"), F.max(col).alias("end"))
