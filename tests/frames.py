"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "activity_log",
    "activity_update",
    "shop_visits",
    "contact_directory",
    "member_roster",
    "membership_records",
    "payment_failures",
    "activations",
    "file_listing",
    "flow_matrix",
)


def canon(value):
    """A hashable, order-stable form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return str(value)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    columns = columns or [c for c in df.columns if not c.startswith("_")]
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"spark-only {sum((left - right).values())}: {only_left}\nreference-only {sum((right - left).values())}: {only_right}"
