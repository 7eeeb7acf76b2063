"""Row-set comparison of a Spark result with a DuckDB result.

Rows are compared as multisets. Floats match within a small tolerance, since
means summed in a different order differ in their last bits; lists compare
element by element; dates and timestamps compare by value.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str, tables=("bids", "holidays", "scores")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(got_cols, got, want_cols, want, limit: int = 5) -> list[str]:
    """Differences between two row sets; empty when they match."""
    problems = []
    if list(got_cols) != list(want_cols):
        problems.append(f"columns differ: {list(got_cols)} != {list(want_cols)}")
        return problems
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not _close(a, b):
            problems.append(f"{a!r} != {b!r}")
            if len(problems) >= limit:
                break
    return problems
