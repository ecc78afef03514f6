"""Comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "query_history",
    "billing_usage",
    "list_prices",
    "cloud_infra_cost",
    "account_users",
    "directory_export",
    "budget_plan",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, order_by: list[str] | None = None) -> int:
    """Spark and DuckDB give the same multiset (or sequence) of rows and the same columns."""
    cols, expected = duckdb_rows(data_dir, sql)
    actual = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = normalise(actual), normalise(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_a} duckdb-only {only_e}")
    if order_by:
        idx = [cols.index(c) for c in order_by]
        keys = [tuple(_norm(r[i]) for i in idx) for r in actual]
        assert keys == [tuple(_norm(r[i]) for i in idx) for r in expected]
    return len(actual)
