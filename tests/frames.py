"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_clusters", "raw_jobs", "raw_runs", "raw_cluster_events", "sku_prices", "mask_rules"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool) or isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (float, np.floating)) and math.isnan(v):
        return None
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        v = float(v)
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep="T", timespec="microseconds")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep="T", timespec="microseconds")
    return v


def _sort_key(row):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple((x is None, f"{x:.6g}" if isinstance(x, float) else "") for x in row)
    return exact + approx


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in frame[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    columns = columns or df.columns
    return columns, rows(pd.DataFrame(df.select(*columns).collect(), columns=columns), columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    frame = con.execute(sql).df()
    return rows(frame, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    first_bad = next(((x, y) for x, y in zip(a, b) if not _close(x, y)), None)
    return f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}; first unequal pair: {first_bad}"
