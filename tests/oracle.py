"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trade_bars", "source_objects", "demography", "report_objects", "report_rows"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when both row lists hold the same multiset of rows, else a description."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i} widths differ: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i}: {ra} vs {re_}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {ra} vs {re_}"
            elif x != y:
                return f"row {i}: {ra} vs {re_}"
    return None


def check_against_sql(df, root: str, sql: str, rel: float = 1e-9) -> None:
    con = duck(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns {df.columns} vs {names}"
    actual = [tuple(r) for r in df.collect()]
    problem = same_rows(actual, expected, rel=rel)
    assert problem is None, problem
