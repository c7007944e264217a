"""Helpers shared by the tests: comparing result rows, and landing small inputs as files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["readings", "raw_lines", "kv_rows", "tally_events", "item_hits", "probes", "orders", "lineitem", "customer",
          "nation", "meter_reports", "part", "supplier", "region"]
_BASE_MTIME = 1_767_225_600


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(got, expected):
    a, b = sorted_rows(got), sorted_rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"row {x} != expected {y}"


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def land_in_order(spark, df, folder: str, files: int, order_col: str) -> str:
    """Write ``df`` as ``files`` Parquet files cut by range of ``order_col``, oldest first."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.mode("overwrite").parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (_BASE_MTIME + i, _BASE_MTIME + i))
    return folder
