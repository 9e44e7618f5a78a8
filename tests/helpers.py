"""Comparison of Spark results with DuckDB statements and hand-made tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["purchases", "stock", "purchase_files", "stock_files"]


def normalize(value):
    if isinstance(value, (Row, tuple, list)) and not isinstance(value, str):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, datetime.datetime):
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def sort_key(row):
    return repr(row)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [normalize(r) for r in con.sql(sql).fetchall()]


def spark_rows(df):
    return [normalize(r) for r in df.collect()]


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}: {a[:5]} vs {e[:5]}"
    for x, y in zip(a, e):
        assert close(x, y), f"row {x} differs from expected {y}"
