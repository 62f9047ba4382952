"""Multiset comparison of a Spark DataFrame with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "stop_events", "feed_files", "gps_pings", "track_pings", "journey_requests", "bus_stops", "route_stops",
    "route_feed", "holiday_calendar", "network_overrides",
]


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple(("~" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, base_dir: str, max_report: int = 5):
    """Returns (ok, message). Columns are compared by name, rows as multisets."""
    cols, drows = duckdb_rows(sql, base_dir)
    scols = spark_df.columns
    missing = [c for c in scols if c not in cols]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    idx = [cols.index(c) for c in scols]
    d = sorted((tuple(_norm(r[i]) for i in idx) for r in drows), key=_key)
    s = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    if len(d) != len(s):
        return False, f"row counts differ: spark {len(s)} vs sql {len(d)}"
    bad = []
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    if bad:
        return False, f"{len(bad)} rows differ; first: " + " | ".join(f"spark={a} sql={b}" for a, b in bad[:max_report])
    return True, f"{len(s)} rows equal"
