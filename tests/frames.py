"""Helpers to compare a Spark result with a DuckDB result regardless of row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = [
    "payment_events",
    "customer_profiles",
    "account_master",
    "merchant_categories",
    "risk_score_history",
    "model_frame",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, str(x) if k == "n" and isinstance(x, float) else x) for k, x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if x == "nan" or y == "nan":
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    out = []
    for kind, value in row:
        if kind == "n" and value != "nan":
            out.append((kind, round(value, 4)))
        else:
            out.append((kind, str(value)))
    return out


def assert_same_rows(left, right, rel=1e-9, abs_=1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_), f"row {i} column {j}: {a} != {b}"
