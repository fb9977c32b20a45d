"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["raw_customers", "raw_orders", "raw_order_items", "raw_products", "loaded_edges"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    for a, b in zip(spark_rows, sql_rows):
        assert a == b, (a, b)
