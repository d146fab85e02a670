"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

EXTRACTS = [
    "product_category_lookup", "product_subcategory_lookup", "territory_lookup", "product_lookup",
    "customer_lookup", "sales_extract", "returns_extract", "job_history", "table_storage",
    "catalog_columns", "metrics_history", "lineage_edges", "return_lines_extract",
]


def duckdb_columns(folder: str, sql: str) -> list[str]:
    con = _connect(folder)
    return con.sql(sql).columns


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    rel = _connect(folder).sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_rows, duck_rows, limit=5):
    a, b = bag(spark_rows), bag(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
