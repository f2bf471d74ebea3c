"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("item_categories", "item_master", "stores", "promotions", "pos_scans", "scan_messages",
          "scan_batches", "item_changes", "inventory_trx", "inventory_counts", "restock_requests")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    con = duck(root)
    expected = duck_rows(con, sql)
    got = spark_rows(df)
    names = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == names, (df.columns, names)
    if not ordered:
        expected = sorted(expected, key=_key)
        got = sorted(got, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)


def fill(sql: str, **params) -> str:
    """Put literal parameter values into a statement's ``{name}`` fields."""
    for name, value in params.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql
