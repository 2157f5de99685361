"""Row-set comparison of a Spark result with a reference result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

# Landed tables exposed to reference SQL as views.
TABLES = ("listed_companies", "price_ticks", "cap_feed", "statement_feed",
          "reference_quotes", "portfolio_lots", "access_lines")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int, bool, str)):
        return v
    if isinstance(v, float):
        return v
    return str(v)


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False)]


def _sort_key(row: tuple):
    return tuple((v is None, "" if v is None else (v if isinstance(v, str) else repr(v)))
                 if not isinstance(v, (int, float)) or isinstance(v, bool)
                 else (False, f"{v:030.9f}" if v >= 0 else f"-{-v:030.9f}") for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5) -> None:
    """Same multiset of rows, floats within tolerance; rows are matched after sorting."""
    columns = columns or list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(_rows(actual, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e)
           if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g.\n" + "\n".join(
        f"  got {x}\n  exp {y}" for x, y in bad[:limit])
