"""Declared schemas of the landed tables and of the curated outputs.

Raw files are read with these schemas rather than inferred ones, so that a file with
an unexpected column type fails at the boundary instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES = {
    "DATE": DateType(), "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
    "STRING": StringType(), "TIMESTAMP": TimestampType(), "TIMESTAMP_NTZ": TimestampNTZType(),
    "BOOLEAN": BooleanType(),
}


def struct(ddl: str) -> StructType:
    """A flat StructType from ``"name TYPE, ..."`` (no session needed, unlike ``fromDDL``)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ.upper()], True))
    return StructType(fields)

OPTION_QUOTES = struct(
    "c_date DATE, stocks_id BIGINT, expiration_date DATE, call_put STRING, price_strike DOUBLE, "
    "iv DOUBLE, delta DOUBLE, vega DOUBLE, ask DOUBLE, bid DOUBLE, underlying_price DOUBLE, "
    "dte BIGINT, option_symbol STRING, symbol STRING, load_id BIGINT"
)

MINUTE_BARS = struct(
    "ticker STRING, volume BIGINT, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, "
    "window_start BIGINT, transactions BIGINT, source_file STRING"
)

SECURITIES = struct("stocks_id BIGINT, symbol STRING, name STRING, first_trade_date DATE")

HOLIDAYS = struct("holiday DATE, name STRING")

BAR_FILES = struct(
    "file_name STRING, header STRING, n_lines BIGINT, size_bytes BIGINT, landed_at TIMESTAMP_NTZ"
)

LOAD_LEDGER = struct(
    "id BIGINT, symbol STRING, start_date DATE, end_date DATE, dte_lo INT, dte_hi INT, "
    "abs_lo DOUBLE, abs_hi DOUBLE, nrows BIGINT, bytes BIGINT, status STRING, params STRING, "
    "created_at TIMESTAMP_NTZ"
)

RV_RUNS = struct(
    "run_id BIGINT, file_name STRING, status STRING, n_rows BIGINT, message STRING, finished_at TIMESTAMP_NTZ"
)

# Landed times are UTC wall-clock values stored without a zone, so they are read as
# zone-less timestamps and never shift with the session time zone.

# The universe list has one column whose name varies (Symbol, symbol, ticker, ...);
# it is read as found and resolved by name in ``symbol_universe``.
LANDED = {
    "option_quotes": OPTION_QUOTES,
    "minute_bars": MINUTE_BARS,
    "securities": SECURITIES,
    "holidays": HOLIDAYS,
    "bar_files": BAR_FILES,
    "load_ledger": LOAD_LEDGER,
    "rv_runs": RV_RUNS,
    "ticker_list": None,
}

# Columns of the curated tables, in stored order.
PAIRS_COLUMNS = [
    "c_date", "stocks_id", "expiration_date", "K", "S", "dte", "tau", "delta_c01", "iv_c", "iv_p",
    "vega_c", "vega_p", "width_lo", "ivol_mid", "half_spread_norm", "x",
]
ATM_COLUMNS = [
    "stocks_id", "c_date", "expiration_date", "S", "tau", "K_below", "iv_below", "K_above",
    "iv_above", "iv_atm",
]
HEADER_COLUMNS = ["stocks_id", "c_date", "expiration_date", "S", "tau", "iv_atm", "slope"]
RV_COLUMNS = [
    "symbol", "trade_date", "n_buckets", "n_ret", "rv", "sigma_daily", "sigma_annualized", "K",
]
QUOTE_COLUMNS = [f.name for f in OPTION_QUOTES.fields]
BAR_COLUMNS = [f.name for f in MINUTE_BARS.fields]
