"""Compare a Spark result with reference SQL run in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["player_seasons", "scout_requests", "clubs", "nationalities"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Compare to significant digits: engines sum in different orders.
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(canon(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 9) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n sql   {d_cols}"
    left = Counter(tuple(canon(v, digits) for v in r) for r in s_rows)
    right = Counter(tuple(canon(v, digits) for v in r) for r in d_rows)
    if left != right:
        only_s = list((left - right).elements())[:5]
        only_d = list((right - left).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n only spark: {only_s}\n only sql: {only_d}")
    return len(s_rows)
