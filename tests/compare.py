"""Compare a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import math

import pandas as pd

from .conftest import duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19] if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(folder, sql):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _sort_key(row, idx):
    return tuple((0, "") if row[i] is None else (1, str(row[i])) for i in idx)


def assert_matches_sql(df, folder, sql, key, rel=1e-9, abs_=1e-9):
    """Same columns, same row count and, per key, values equal within tolerance."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    idx = [s_cols.index(k) for k in key]
    s_rows.sort(key=lambda r: _sort_key(r, idx))
    d_rows.sort(key=lambda r: _sort_key(r, idx))
    for a, b in zip(s_rows, d_rows):
        for c, x, y in zip(s_cols, a, b):
            assert _close(x, y, rel, abs_), (c, a[:3], x, y)
