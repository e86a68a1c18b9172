"""Comparing result sets from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = ("accounts", "merchants", "txn_feed")


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row: tuple):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets, empty when they agree."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return []
    out = [f"row counts {len(a)} vs {len(b)}"]
    sa, sb = set(a), set(b)
    out += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    out += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
    return out
