"""Helpers to compare a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["members", "claim_lines", "sdoh", "claim_csv_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns, rel=1e-9):
    """Return a list of mismatch descriptions (empty when the multisets agree)."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} vs {len(d)}")
        return problems
    for a, b in zip(s, d):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y, rel):
                problems.append(f"{c}: {x!r} vs {y!r} in {a}")
                break
        if len(problems) > 5:
            break
    return problems
