"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("loyalty_ranks", "bonus_users", "bonus_outbox", "restaurant_docs", "user_docs",
                 "order_docs", "courier_api", "delivery_api", "table_versions", "table_reads")


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value.quantize(Decimal("0.00001"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
