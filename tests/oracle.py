"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("employees", "titles", "teams_hierarchy", "team_roles", "change_log", "staged_hires",
          "hire_uploads", "role_changes", "erasure_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows and columns, else a description."""
    names, want = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    a, b = collections.Counter(got), collections.Counter(want)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"rows spark={len(got)} sql={len(want)}; only spark: {extra}; only sql: {missing}"
