"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_with_tables(data_dir: str, names=("pitches", "games", "players")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "__float__") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 2)) if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    return a == b


def diff(left, right, tol=1e-9, limit=5):
    """Differences between two row multisets, rows matched after sorting."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    out = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(close(x, y, tol) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
