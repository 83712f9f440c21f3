"""Reusable Column expressions.

Each function returns a Column built only from built-in Spark functions, so plans keep
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of a plausible bar stamp in epoch milliseconds: 2000-01-01 and 2100-01-01 UTC.
EPOCH_MS_MIN = 946684800000
EPOCH_MS_MAX = 4102444800000

# The exchange's home zone; bar stamps are UTC instants.
EXCHANGE_TZ = "America/New_York"

# A YYYY-MM-DD token anywhere in a file name.
DATE_TOKEN = r"(\d{4}-\d{2}-\d{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that it can never pass a ``> 0`` gate (NaN sorts above all numbers)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip_all(c: str | Column) -> Column:
    """Remove leading and trailing white space of every kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _div(v: Column, d: int) -> Column:
    # Integral division of longs (SQL ``div``): exact for nanosecond stamps, unlike a double.
    return F.call_function("div", v, F.lit(d))


# Stamp sizes by unit: (smallest, largest) raw value and milliseconds per unit step.
_UNITS = (
    (1_000_000_000, 9_999_999_999, "s"),
    (1_000_000_000_000, 9_999_999_999_999, "ms"),
    (1_000_000_000_000_000, 9_999_999_999_999_999, "us"),
    (1_000_000_000_000_000_000, 9_223_372_036_854_775_807, "ns"),
)


def epoch_to_ms(c: str | Column) -> Column:
    """Read an epoch stamp whose unit is told by its size: s, ms, us or ns, to milliseconds.

    10 digits are seconds, 13 milliseconds, 16 microseconds and 19 nanoseconds.  Stamps of
    any other size (9 or 11 digits, say) and results outside 2000..2100 give NULL.  Each
    branch tests the raw value against the bounds carried over to its unit, so the CASE
    stays small and never multiplies a value that could overflow.
    """
    v = _col(c)
    out = None
    for lo, hi, unit in _UNITS:
        if unit == "s":
            lo2, hi2, ms = max(lo, -(-EPOCH_MS_MIN // 1000)), min(hi, EPOCH_MS_MAX // 1000), v * 1000
        elif unit == "ms":
            lo2, hi2, ms = max(lo, EPOCH_MS_MIN), min(hi, EPOCH_MS_MAX), v
        elif unit == "us":
            lo2, hi2, ms = max(lo, EPOCH_MS_MIN * 1000), min(hi, EPOCH_MS_MAX * 1000 + 999), _div(v, 1000)
        else:
            lo2, hi2, ms = max(lo, EPOCH_MS_MIN * 1_000_000), min(hi, EPOCH_MS_MAX * 1_000_000 + 999_999), _div(v, 1_000_000)
        cond = v.between(lo2, hi2)
        out = F.when(cond, ms) if out is None else out.when(cond, ms)
    return out


def ny_wall_clock(ms: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """The UTC instant ``ms`` (epoch milliseconds) as wall-clock time in ``tz``, without zone.

    The epoch is added to a zone-less 1970-01-01 and converted from UTC, so the result
    does not depend on the session time zone.
    """
    utc = F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def time_of_day(ts: str | Column) -> Column:
    """Time since local midnight of a zone-less timestamp, as a day-time interval."""
    ts = _col(ts)
    return ts - F.to_date(ts).cast("timestamp_ntz")


def hms(text: str) -> Column:
    """A time-of-day literal such as ``'09:29:00'`` as a day-time interval."""
    return F.expr(f"INTERVAL '{text}' HOUR TO SECOND")


def minute_of_day(ts: str | Column) -> Column:
    """Whole minutes since local midnight (seconds dropped)."""
    ts = _col(ts)
    return F.hour(ts) * 60 + F.minute(ts)


def bucket_start_minute(m: str | Column, k: str | Column, anchor: int = 0) -> Column:
    """Start minute of the K-minute bucket holding minute ``m`` on a grid through ``anchor``."""
    m = _col(m)
    return m - F.pmod(m - F.lit(anchor), _col(k))


def at_minute(day: str | Column, minute: str | Column) -> Column:
    """The zone-less timestamp ``minute`` minutes after midnight of ``day``."""
    return F.timestamp_add("MINUTE", _col(minute), _col(day).cast("timestamp_ntz"))


def file_date(name: str | Column) -> Column:
    """The first YYYY-MM-DD token of a file name as a date; NULL when absent or invalid."""
    token = F.regexp_extract(_col(name), DATE_TOKEN, 1)
    return F.when(token != "", F.try_to_date(token, "yyyy-MM-dd"))


def header_has_field(header: str | Column, field: str) -> Column:
    """True when a comma-separated header line has a field equal to ``field`` after trimming."""
    fields = F.transform(F.split(_col(header), ","), lambda f: F.trim(f))
    return F.coalesce(F.array_contains(fields, F.lit(field)), F.lit(False))


def weekday_flag(d: str | Column) -> Column:
    """True for Monday to Friday."""
    return F.dayofweek(_col(d)).between(2, 6)


def project_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols`` so that later filters read their values instead of recomputing them.

    The optimizer pushes a filter below the projection that defines its columns and
    substitutes the defining expressions, so a filter on a derived time of day would copy
    the whole epoch-to-local-time conversion into itself several times and bloat the
    generated code.  Emitting the projection through a one-element ``inline`` makes the
    values generator outputs, which the optimizer leaves in place: each expression is
    evaluated once per row, still inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def utc_now() -> Column:
    """The current UTC wall clock without a zone, as landed tables store times."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
