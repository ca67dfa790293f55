"""Result comparison helpers: Spark rows against DuckDB expected-result SQL or
against rows built in Python, as multisets with a float tolerance."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from collections import Counter

import duckdb

TABLES = ("uv_readings", "uv_feed_lines", "cancer_stats", "uv_messages", "uv_responses")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(actual_rows, expected_rows, digits: int = 9, ordered: bool = False):
    a = [tuple(r) for r in actual_rows]
    e = [tuple(r) for r in expected_rows]
    if ordered:
        na = [tuple(_norm(v, digits) for v in r) for r in a]
        ne = [tuple(_norm(v, digits) for v in r) for r in e]
        assert na == ne, f"ordered rows differ: first actual {na[:5]} expected {ne[:5]}"
        return
    ca, ce = normalize(a, digits), normalize(e, digits)
    missing = ce - ca
    extra = ca - ce
    assert not missing and not extra, (
        f"{len(a)} vs {len(e)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )


def assert_matches_sql(df, base_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    expected = duck(base_dir).execute(sql).fetchall()
    actual = df.collect()
    assert_same(actual, expected, digits=digits, ordered=ordered)
    return actual


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
