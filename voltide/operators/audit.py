"""Data-quality, coverage and load-audit reports over the landed tables.

Every report is an aggregate or a key join; counters that share a grouping are taken in
one pass, and the small dimension tables (calendar, holidays, file manifest) are the
only sides that are ever broadcast, and only when Spark measures them as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.columns import (
    epoch_to_ms,
    file_date,
    header_has_field,
    utc_now,
    nan_to_null,
    ny_wall_clock,
    strip_all,
    weekday_flag,
)
from voltide.operators.ingest import calendar, running_count_by_year, span_of, spread
from voltide.schemas import BAR_COLUMNS, QUOTE_COLUMNS

QUOTE_KEY = ["stocks_id", "c_date", "expiration_date", "price_strike"]


def _checks(counts: DataFrame, names: list[str]) -> DataFrame:
    # One row per named counter of a one-row aggregate: (check, n).
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (check, n)")


def quote_contract_check(quotes: DataFrame) -> DataFrame:
    """How many landed quote rows break each rule the curve build relies on.

    ``quotes`` must have NaN as NULL.  A row may count in several checks.  The table is
    read once: an aggregate by whole row (combining repeats map-side) gives each distinct
    row with its copy count, and every counter is a weighted sum over those rows; key
    repeats and lone legs need one more, much smaller, aggregate by strike.
    """
    side = F.lower("call_put")
    valid = side.isin("c", "p")
    per_row = spread(quotes, *QUOTE_KEY).groupBy(*quotes.columns).agg(F.count("*").alias("_copies"))
    copies = F.col("_copies")

    def n_if(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, copies).otherwise(0)).alias(name)

    simple = per_row.agg(
        F.sum(copies).alias("rows"),
        n_if(side.isNull() | ~valid, "bad_side"),
        n_if(F.col("iv").isNull(), "null_iv"),
        n_if(F.col("vega").isNull(), "null_vega"),
        n_if(F.col("dte").isNull(), "null_dte"),
        n_if(F.col("vega") <= 0, "nonpositive_vega"),
        n_if(F.col("underlying_price").isNull() | (F.col("underlying_price") <= 0), "bad_spot"),
        n_if(F.col("ask") < F.col("bid"), "crossed"),
        n_if(F.col("ask") == F.col("bid"), "locked"),
        n_if((F.col("dte") < 1) | (F.col("dte") > 730), "dte_out_of_range"),
        F.sum(copies - 1).alias("repeat_rows"),
    )
    # No filter on the side here: strikes with no valid side count nowhere anyway, and an
    # unfiltered branch lets both branches share one shuffle of the distinct rows.
    per_strike = (
        per_row
        .groupBy(*QUOTE_KEY)
        .agg(n_if(side == "c", "n_c"), n_if(side == "p", "n_p"))
        .agg(
            F.sum(F.col("n_c") + F.col("n_p") - F.when(F.col("n_c") > 0, 1).otherwise(0) - F.when(F.col("n_p") > 0, 1).otherwise(0)).alias("repeat_keys"),
            F.sum(F.when((F.col("n_c") > 0) != (F.col("n_p") > 0), 1).otherwise(0)).alias("lone_legs"),
        )
    )
    return (
        _checks(simple, ["rows", "bad_side", "null_iv", "null_vega", "null_dte", "nonpositive_vega", "bad_spot",
                         "crossed", "locked", "dte_out_of_range", "repeat_rows"])
        .unionByName(_checks(per_strike, ["repeat_keys", "lone_legs"]))
        .select("check", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def coverage(quotes: DataFrame, since: str = "2007-01-01") -> DataFrame:
    """First date, last date and row count per security since ``since``, largest first."""
    return (
        quotes.where(F.col("c_date") >= F.lit(since).cast("date"))
        .groupBy("stocks_id")
        .agg(F.min("c_date").alias("min_d"), F.max("c_date").alias("max_d"), F.count("*").alias("n"))
        .orderBy(F.desc("n"), "stocks_id")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats included."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    reason = None
    for cond, name in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


# Copies of one row expanded by a single task, at most; larger groups are spread first.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn rows carrying a copy count back into that many rows.

    Counts up to ``chunk`` expand where they are; a larger count is first cut into
    chunks that are spread over tasks, so a group of copies holding a large share of
    all rows is regenerated in parallel rather than by one task.
    """
    n = F.col(count_col)
    small = df.where(n <= chunk).withColumn("_i", F.explode(F.sequence(F.lit(1), n.cast("int")))).drop("_i", count_col)
    big = df.where(n > chunk).withColumn("_c", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
    big = big.withColumn("_m", F.least(F.lit(chunk), n - F.col("_c") * chunk)).repartition("_c", *df.columns)
    big = big.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int")))).drop("_i", "_c", "_m", count_col)
    return small.unionByName(big)


def _with_copies(rows: DataFrame, first: Column, later: Column, columns: list[str]) -> DataFrame:
    # Each distinct row has ``_copies`` copies: one copy gets ``first`` as its reason and
    # the others ``later``.
    one = rows.select(*columns, first.alias("reason"), F.lit(1).cast("bigint").alias("_n"))
    rest = rows.where(F.col("_copies") > 1).select(*columns, later.alias("reason"), (F.col("_copies") - 1).alias("_n"))
    return expand_counts(one.unionByName(rest), "_n")


def label_quotes(quotes: DataFrame) -> DataFrame:
    """Every landed quote row with ``reason``: the first rule it breaks, or NULL when clean.

    Order: bad_side, null_value, nonpositive_vega, bad_spot, crossed, repeat (all but
    one copy of identical rows), superseded (a later load delivered the same leg).
    Identical rows are first collapsed with their copy count by an aggregate that
    combines map-side, so a group of copies however large never meets one task; the
    latest load per leg is a window over distinct rows only.
    """
    per_row = spread(quotes, *QUOTE_KEY).groupBy(*QUOTE_COLUMNS).agg(F.count("*").alias("_copies"))
    side = F.lower("call_put")
    iv, vega = nan_to_null(F.col("iv")), nan_to_null(F.col("vega"))
    spot = nan_to_null(F.col("underlying_price"))
    x = per_row.withColumn("_latest", F.max("load_id").over(Window.partitionBy(*QUOTE_KEY, side)))
    early = _first_reason([
        (side.isNull() | ~side.isin("c", "p"), "bad_side"),
        (iv.isNull() | vega.isNull() | F.col("dte").isNull(), "null_value"),
        (vega <= 0, "nonpositive_vega"),
        (spot.isNull() | (spot <= 0), "bad_spot"),
        (nan_to_null(F.col("ask")) < nan_to_null(F.col("bid")), "crossed"),
    ])
    first = F.coalesce(early, F.when(F.col("load_id") < F.col("_latest"), F.lit("superseded")))
    later = F.coalesce(early, F.lit("repeat"))
    return _with_copies(x, first, later, QUOTE_COLUMNS)


def _judged_bars(bars: DataFrame) -> tuple[DataFrame, Column, Column]:
    # Distinct bars with their number of copies, the reason of one copy and that of the others.
    per_row = spread(bars, "ticker", "window_start").groupBy(*BAR_COLUMNS).agg(F.count("*").alias("_copies"))
    ws = epoch_to_ms("window_start")
    minute = Window.partitionBy(F.upper("ticker"), ws)
    close = nan_to_null(F.col("close"))
    x = per_row.select("*", ws.alias("_ws"), F.min(close).over(minute).alias("_lo"), F.max(close).over(minute).alias("_hi"))
    t = strip_all(F.col("ticker"))
    early = _first_reason([
        (t.isNull() | (t == ""), "no_ticker"),
        (F.col("_ws").isNull(), "bad_epoch"),
        (close.isNull() | (close <= 0), "bad_close"),
    ])
    first = F.coalesce(early, F.when(F.col("_lo") != F.col("_hi"), F.lit("conflict")))
    return x, first, F.coalesce(early, F.lit("repeat"))


def label_bars(bars: DataFrame) -> DataFrame:
    """Every landed bar with ``reason``: the first rule it breaks, or NULL when clean.

    Order: no_ticker, bad_epoch, bad_close, repeat (all but one copy of identical rows),
    conflict (another bar of the same ticker and minute has a different close, neither
    NULL nor NaN).  Copies are collapsed map-side first; conflicts are found over distinct
    bars only.
    """
    return _with_copies(*_judged_bars(bars), BAR_COLUMNS)


def bar_duplicate_report(bars: DataFrame) -> DataFrame:
    """Per file and symbol with any: rows, exact repeats and bars in conflict with another."""
    x, first, later = _judged_bars(bars)
    symbol, copies = F.upper("ticker"), F.col("_copies")
    groups = x.where(strip_all(F.col("ticker")) != "").groupBy("source_file", symbol.alias("symbol")).agg(
        F.sum(copies).alias("n_rows"),
        F.sum(F.when(later == "repeat", copies - 1).otherwise(0)).alias("n_repeat"),
        F.sum(F.when(first == "conflict", 1).otherwise(0)).alias("n_conflict"),
    )
    return groups.where(F.col("n_repeat") + F.col("n_conflict") > 0)


def quarantined(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("reason").isNotNull())


def clean(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("reason").isNull()).drop("reason")


def bar_file_dates(bar_files: DataFrame) -> DataFrame:
    """Each landed bar file with its date (first YYYY-MM-DD of its name) and readability."""
    d = file_date("file_name")
    t = header_has_field("header", "ticker")
    return bar_files.select("file_name", d.alias("file_date"), t.alias("has_ticker")).withColumn(
        "ok", F.col("file_date").isNotNull() & F.col("has_ticker")
    )


def bar_load_status(bar_files: DataFrame, bars: DataFrame, holidays: DataFrame, universe: DataFrame) -> DataFrame:
    """OK / EMPTY / MISSING / ERROR per expected trading day of the bar load.

    Expected days are the weekdays that are not holidays between the first and last file
    date.  Rows count when their upper-cased ticker is in ``universe``.  Bars are reduced
    to one count per file (partially aggregated before the shuffle) before meeting the
    small file manifest.
    """
    kept = bars.join(universe.select(F.col("symbol").alias("_u")), F.upper("ticker") == F.col("_u"), "left_semi")
    rows_per_file = kept.groupBy("source_file").agg(F.count("*").alias("n"))
    return status_from_counts(bar_files, rows_per_file, holidays)


def status_from_counts(bar_files: DataFrame, rows_per_file: DataFrame, holidays: DataFrame) -> DataFrame:
    """Day status from the file manifest and a (source_file, n) table of kept rows."""
    files = bar_file_dates(bar_files).where(F.col("file_date").isNotNull())
    per_file = files.join(rows_per_file, files["file_name"] == rows_per_file["source_file"], "left")
    per_day = per_file.groupBy(F.col("file_date").alias("trade_date")).agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.max(F.when(~F.col("has_ticker"), 1).otherwise(0)).alias("bad"),
    )
    span = files.agg(F.min("file_date").alias("start"), F.max("file_date").alias("end"))
    days = expected_days(span, holidays)
    j = days.join(per_day, "trade_date", "left")
    n_files = F.coalesce(F.col("n_files"), F.lit(0))
    status = (
        F.when(n_files == 0, "MISSING")
        .when(F.col("bad") == 1, "ERROR")
        .when(F.col("n_rows") > 0, "OK")
        .otherwise("EMPTY")
    )
    return j.select(
        "trade_date", status.alias("status"), n_files.cast("bigint").alias("n_files"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def expected_days(span: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekdays that are not holidays over a one-row (start, end) span."""
    d = span.where(F.col("start") <= F.col("end")).select(F.explode(calendar(F.col("start"), F.col("end"))).alias("trade_date"))
    return d.where(weekday_flag("trade_date")).join(
        holidays.select(F.col("holiday").alias("trade_date")), "trade_date", "left_anti"
    )


def status_tally(status: DataFrame) -> DataFrame:
    """Count of days or files per status."""
    return status.groupBy("status").count()


def tally_line(status: DataFrame) -> str:
    """The tally as one line of text, such as ``ERR 1, OK 20, SKIP 3``."""
    return ", ".join(f"{r['status']} {r['count']}" for r in status_tally(status).orderBy("status").collect())


def bar_file_audit(bar_files: DataFrame, bars: DataFrame) -> DataFrame:
    """Per landed file: lines announced versus rows landed, late bars and unreadable stamps."""
    ws = epoch_to_ms("window_start")
    b = bars.select("source_file", ws.alias("ws"))
    b = b.withColumn("ny_date", F.to_date(ny_wall_clock("ws")))
    fd = file_date(F.col("source_file"))
    g = b.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.col("ws").isNull(), 1).otherwise(0)).alias("n_bad_epoch"),
        F.sum(F.when(F.col("ws").isNotNull() & (F.col("ny_date") != fd), 1).otherwise(0)).alias("n_late"),
    )
    j = bar_files.join(g, bar_files["file_name"] == g["source_file"], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "file_name", "n_lines", n_rows.alias("n_rows"),
        F.coalesce(F.col("n_bad_epoch"), F.lit(0)).cast("bigint").alias("n_bad_epoch"),
        F.when(file_date("file_name").isNotNull(), F.coalesce(F.col("n_late"), F.lit(0))).cast("bigint").alias("n_late"),
        (n_rows == F.col("n_lines")).alias("complete"),
    )


def off_calendar_rows(quotes: DataFrame, bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Quote and bar rows dated on a weekend or exchange holiday, counted per source and day."""
    q = quotes.groupBy(F.col("c_date").alias("day")).agg(F.count("*").alias("n")).select(
        F.lit("option_quotes").alias("source"), "day", "n")
    ws = epoch_to_ms("window_start")
    b = (
        bars.select(ws.alias("ws")).where(F.col("ws").isNotNull())
        .groupBy(F.to_date(ny_wall_clock("ws")).alias("day")).agg(F.count("*").alias("n"))
        .select(F.lit("minute_bars").alias("source"), "day", "n")
    )
    h = holidays.select(F.col("holiday").alias("day"), F.lit(True).alias("_hol")).distinct()
    u = q.unionByName(b).join(h, "day", "left")
    return u.where(~weekday_flag("day") | F.col("_hol").isNotNull()).select("source", "day", F.col("n").cast("bigint"))


def quote_coverage_gaps(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per security: trading days without a quote between its first and last quoted day.

    A calendar over the quotes' span carries ``cum``, the number of trading days up to
    each date, so counting trading days in any interval is a difference of two equi-joined
    values; the per-security work is one window over its distinct quoted days.
    """
    days = quotes.select("stocks_id", "c_date").distinct()
    span = span_of(quotes, "c_date")
    cal = span.select(F.explode(calendar(F.col("start"), F.col("end"))).alias("c_date"))
    hol = holidays.select(F.col("holiday").alias("c_date"), F.lit(True).alias("_hol")).distinct()
    cal = cal.join(hol, "c_date", "left").withColumn(
        "is_trading", weekday_flag("c_date") & F.col("_hol").isNull()
    )
    cal = running_count_by_year(cal, "c_date", F.col("is_trading"), "cum").select("c_date", "is_trading", "cum")
    d = days.join(cal, "c_date")
    w = Window.partitionBy("stocks_id").orderBy("c_date")
    t = d.where("is_trading").withColumn("gap", F.col("cum") - F.lag("cum").over(w) - 1)
    trading = t.groupBy("stocks_id").agg(
        F.count("*").alias("n_quoted"), F.max("gap").alias("inner"),
        F.min("cum").alias("first_q"), F.max("cum").alias("last_q"),
    )
    ends = d.groupBy("stocks_id").agg(
        F.min(F.struct("c_date", "cum", "is_trading")).alias("f"),
        F.max(F.struct("c_date", "cum")).alias("l"),
    )
    j = ends.join(trading, "stocks_id", "left")
    before_first = F.col("f.cum") - F.col("f.is_trading").cast("int")
    total = F.col("l.cum") - before_first
    n_quoted = F.coalesce(F.col("n_quoted"), F.lit(0))
    lead = F.col("first_q") - 1 - before_first
    tail = F.col("l.cum") - F.col("last_q")
    longest = F.when(n_quoted == 0, total).otherwise(
        F.greatest(F.coalesce(F.col("inner"), F.lit(0)), lead, tail, F.lit(0))
    )
    return j.select(
        "stocks_id", F.col("f.c_date").alias("first_d"), F.col("l.c_date").alias("last_d"),
        n_quoted.cast("bigint").alias("n_quoted"), (total - n_quoted).cast("bigint").alias("n_missing"),
        longest.cast("bigint").alias("longest_gap"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Attempts, outcomes, rows and bytes per symbol and year of the quote loads."""
    st = F.col("status")

    def n_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    ok = st == "ok"
    return ledger.groupBy(F.upper("symbol").alias("symbol"), F.year("start_date").alias("year")).agg(
        F.count("*").alias("attempts"),
        n_if(ok).alias("n_ok"), n_if(st == "empty").alias("n_empty"), n_if(st == "error").alias("n_error"),
        F.coalesce(F.sum(F.when(ok, F.col("nrows"))), F.lit(0)).cast("bigint").alias("rows_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes_ok"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )


def _param(key: str) -> Column:
    return F.get_json_object(F.col("params"), f"$.{key}")


def ledger_retry_queue(ledger: DataFrame) -> DataFrame:
    """Requests whose latest attempt (largest id) failed, to be fetched again."""
    req = [F.upper("symbol").alias("symbol"), "start_date", "end_date", _param("cp").alias("side")]
    latest = ledger.groupBy(*req).agg(
        F.max_by(F.struct("id", "created_at", "status", _param("error").alias("error")), F.col("id")).alias("last")
    )
    return latest.where(F.col("last.status") == "error").select(
        "symbol", "start_date", "end_date", "side",
        F.col("last.id").alias("last_id"), F.col("last.created_at").alias("last_at"), F.col("last.error").alias("error"),
    )


def ledger_load_reconcile(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows each successful request reported versus rows landed under its id.

    Landed and distinct-landed counts come from one two-level aggregate (by whole row,
    then by load id), so a load with very many rows is pre-aggregated map-side.
    """
    per_row = spread(quotes, *QUOTE_KEY).groupBy(*quotes.columns).count()
    landed = per_row.groupBy(F.col("load_id").alias("id")).agg(
        F.sum("count").alias("landed"), F.count("*").alias("distinct_landed")
    )
    ok = ledger.where(F.col("status") == "ok").select("id", F.col("nrows").alias("reported"))
    matched = ok.join(landed, "id", "left").select(
        "id", "reported",
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
        F.coalesce("distinct_landed", F.lit(0)).cast("bigint").alias("distinct_landed"),
    ).withColumn("diff", F.col("landed") - F.col("reported"))
    orphans = landed.join(ledger.select("id"), "id", "left_anti").select(
        "id", F.lit(None).cast("bigint").alias("reported"), F.col("landed").cast("bigint"),
        F.col("distinct_landed").cast("bigint"), F.lit(None).cast("bigint").alias("diff"),
    )
    return matched.unionByName(orphans)


def universe_reconcile(universe: DataFrame, securities: DataFrame, quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Every symbol known anywhere, with where it appears: list, master, quotes, bars."""
    uni = universe.select("symbol").distinct().withColumn("in_universe", F.lit(True))
    master = securities.select("symbol", "stocks_id")
    quoted = quotes.select("stocks_id").distinct().withColumn("_q", F.lit(True))
    master = master.join(quoted, "stocks_id", "left").groupBy("symbol").agg(
        F.lit(True).alias("in_master"), F.coalesce(F.max("_q"), F.lit(False)).alias("has_quotes")
    )
    traded = bars.where(F.col("ticker").isNotNull()).select(F.upper("ticker").alias("symbol")).distinct().withColumn(
        "has_bars", F.lit(True))
    j = uni.join(master, "symbol", "full").join(traded, "symbol", "full")
    return j.select(
        "symbol",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_universe", "in_master", "has_quotes", "has_bars")],
    )


def rv_resume(bar_files: DataFrame, rv_runs: DataFrame) -> DataFrame:
    """Landed bar files the realized-volatility job has not finished (no OK or SKIP run)."""
    done = rv_runs.where(F.col("status").isin("OK", "SKIP")).select("file_name")
    last = rv_runs.groupBy("file_name").agg(F.max_by("status", "run_id").alias("last_status"))
    pending = bar_files.select("file_name").join(done, "file_name", "left_anti")
    return pending.join(last, "file_name", "left").select(
        "file_name", file_date("file_name").alias("file_date"), "last_status"
    )


def claimed_days(bar_files: DataFrame, rv_runs: DataFrame) -> DataFrame:
    """What a restart of the volatility job does with each unfinished file: ``file_name,
    trade_date, status``.

    Files compete for a day.  ERR: the name has no date or the header no ticker.  SKIP: a
    finished file has the day, or an unfinished one that comes first by name.  OK: the file gets
    its day computed.
    """
    files = bar_file_dates(bar_files).join(rv_resume(bar_files, rv_runs).select("file_name").distinct(), "file_name", "left_semi")
    taken = rv_runs.where(F.col("status").isin("OK", "SKIP")).select(file_date("file_name").alias("file_date"), F.lit(True).alias("taken")).distinct()
    first = files.where("ok").groupBy("file_date").agg(F.min("file_name").alias("first"))
    status = F.when(~F.col("ok"), "ERR").when(F.col("taken") | (F.col("file_name") != F.col("first")), "SKIP").otherwise("OK")
    return files.join(taken, "file_date", "left").join(first, "file_date", "left").select(
        "file_name", F.col("file_date").alias("trade_date"), status.alias("status"))


def pending_requests(grid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests of the grid without a successful ledger entry; a restart fetches only these.

    A ledger row without a ``cp`` parameter covers both sides of its window.
    """
    ok = ledger.where(F.col("status") == "ok").select(
        F.upper("symbol").alias("_sym"), F.col("start_date").alias("_s"), F.col("end_date").alias("_e"),
        _param("cp").alias("_cp"),
    )
    cond = (
        (F.upper(grid["symbol"]) == ok["_sym"])
        & (grid["chunk_start"] == ok["_s"])
        & (grid["chunk_end"] == ok["_e"])
        & (ok["_cp"].isNull() | (ok["_cp"] == grid["call_put"]))
    )
    return grid.join(ok, cond, "left_anti")


def ledger_rows(counts: DataFrame, first_id: int | Column = 1, chunk_days: int = 31,
                abs_band: tuple[float, float] = (0.20, 0.80)) -> DataFrame:
    """Audit rows for requests with their matched row counts, in the ledger's layout.

    Ids are distinct and start at ``first_id``; they increase within a partition, so a
    batch appended after the current maximum never collides with earlier rows.
    """
    params = F.to_json(F.struct(F.col("call_put").alias("cp"), F.lit(chunk_days).alias("chunk_days")))
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return counts.select(
        (first + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "symbol", F.col("chunk_start").alias("start_date"), F.col("chunk_end").alias("end_date"),
        F.col("dte_lo").cast("int"), F.col("dte_hi").cast("int"),
        F.lit(float(abs_band[0])).alias("abs_lo"), F.lit(float(abs_band[1])).alias("abs_hi"),
        F.col("nrows").cast("bigint"),
        F.col("nbytes").cast("bigint").alias("bytes"),
        F.when(F.col("nrows") > 0, "ok").otherwise("empty").alias("status"),
        params.alias("params"),
        utc_now().alias("created_at"),
    )


def quote_spot(quotes: DataFrame) -> DataFrame:
    """Per security and day, the median positive spot carried by the quotes."""
    spot = nan_to_null(F.col("underlying_price"))
    return quotes.groupBy("stocks_id", "c_date").agg(
        F.median(F.when(spot > 0, spot)).alias("quote_spot")
    ).where(F.col("quote_spot").isNotNull())


def spot_reconcile(quotes: DataFrame, closes: DataFrame, securities: DataFrame) -> DataFrame:
    """Quote spot against the same day's last session close of the bars."""
    q = quote_spot(quotes).join(securities.select("stocks_id", "symbol"), "stocks_id")
    b = closes.select("symbol", F.col("trade_date").alias("c_date"), "bar_close")
    j = q.join(b, ["symbol", "c_date"])
    return j.select(
        "stocks_id", "symbol", "c_date", "quote_spot", "bar_close",
        (F.col("quote_spot") / F.col("bar_close") - 1).alias("rel_diff"),
    )


def approx_distinct_contracts(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct option symbols per day (HyperLogLog++, relative error ``rsd``)."""
    return (
        quotes.where(F.col("option_symbol").isNotNull())
        .groupBy("c_date")
        .agg(F.approx_count_distinct("option_symbol", rsd).cast("bigint").alias("n_contracts"))
    )


def quote_load_latency(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each successful load with landed rows: the trade dates it delivered and how
    many days after the last of them the request was made.

    Landed dates come from one aggregate of the quotes by load id (combined map-side, so
    a very large load stays one small row); the ledger side is a key join.
    """
    landed = quotes.groupBy(F.col("load_id").alias("id")).agg(
        F.min("c_date").alias("first_c_date"), F.max("c_date").alias("last_c_date"), F.count("*").alias("n_rows"))
    ok = ledger.where(F.col("status") == "ok").select("id", F.upper("symbol").alias("symbol"), "created_at")
    j = ok.join(landed, "id")
    return j.select(
        "id", "symbol", "created_at", "first_c_date", "last_c_date", "n_rows",
        F.datediff(F.to_date("created_at"), F.col("last_c_date")).alias("lag_days"),
    )
