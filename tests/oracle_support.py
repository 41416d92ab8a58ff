"""Run reference SQL in DuckDB over a table folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

SHOP_TABLES = ("shop_sales", "commands", "expenses", "members", "products", "foods", "beverage",
               "inventory", "whitelist", "access_log", "stock_moves", "sheet_rows")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return decimal.Decimal(repr(value)).normalize()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return decimal.Decimal(value).normalize() if value != 0 else decimal.Decimal(0)
    return value


def as_bag(rows) -> list:
    normalised = [tuple(normal(v) for v in r) for r in rows]
    return sorted(normalised, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
