"""Comparison of a Spark result with the rows a DuckDB statement returns."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["listing_rows", "fetched_pages", "stored_features", "valuation_requests", "passengers", "prediction_log",
          "transcripts", "speech_clips", "spoken_lines", "speech_model", "districts", "macro_series", "gazetteer"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def compare(df, sql: str, folder: str, digits: int = 9) -> tuple[bool, str]:
    """Same column names and the same multiset of rows (floats to ``digits`` significant digits)."""
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalized(got, digits), normalized(expected, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; spark only {only_spark}; sql only {only_sql}"
