"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("listing_pages", "listing_pages_next", "genre_list", "viewers", "watch_sessions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (t for t in TABLES if os.path.exists(f"{folder}/{t}.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck_rows, places: int = 9, show: int = 5) -> str | None:
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
