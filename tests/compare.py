"""Order-free comparison of Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("quote_pulls", "login_replies", "file_load_log", "db_load_log", "bank_holidays", "markets")


def canon(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(canon(v) for v in row) for row in rows), key=rows_key)


def spark_rows(df):
    return normalise(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [c for c in rel.columns], normalise(rel.fetchall())


def assert_same(actual, expected, limit: int = 5):
    if actual == expected:
        return
    a, e = set(actual), set(expected)
    missing = [r for r in expected if r not in a][:limit]
    extra = [r for r in actual if r not in e][:limit]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
    )
