"""Helpers to compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = (
    "farm_stations", "stations", "export_files", "spray_log", "csv_logs", "rainfastness", "variety_classes",
    "interval_rules", "rain_readings", "station_exports", "weather_pages",
)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(base_dir, t + ".parquet")
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, base_dir: str, sql: str, limit: int = 5):
    """Return (ok, message) comparing rows as multisets over the Spark column order."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    missing = [c for c in s_cols if c not in d_cols]
    if missing or len(d_cols) != len(s_cols):
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a = normalised(s_cols, s_rows, s_cols)
    b = normalised(d_cols, d_rows, s_cols)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return False, (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark: {only_s}; only in duckdb: {only_d}"
    )
