"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

LANDED = ("option_quotes", "minute_bars", "securities", "ticker_list", "holidays", "bar_files", "load_ledger", "rv_runs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        else:
            key.append((1, str(v)))
    return key


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def same(a, b, rel: float = 1e-7, abs_: float = 1e-10) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, columns: list[str]) -> None:
    assert list(spark_df.columns) == columns, (list(spark_df.columns), columns)
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"reference lacks {missing}"
    left, right = rows_of(spark_df, columns), rows_of(duck_df, columns)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} in the reference"
    for i, (x, y) in enumerate(zip(left, right)):
        for c, a, b in zip(columns, x, y):
            assert same(a, b), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
