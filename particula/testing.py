"""Helpers for checking jobs against their reference SQL (used by the test suite)."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

TABLES = ["air_readings", "landing_files", "stations", "zones", "weather_hourly"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v + 0.0
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(x, y, rel: float, abs_: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if x == y:
            return True
        if x != x and y != y:
            return True
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    return x == y


def _sort_key(row: tuple) -> tuple:
    # Floats sort by a coarse rounding so near-equal values line up.
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, repr(v)) for v in row
    )


def compare_rows(actual: Iterable[tuple], expected: Iterable[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Multiset comparison with a float tolerance; returns a few readable mismatches."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    out = []
    if len(a) != len(e):
        out.append(f"row counts differ: {len(a)} actual, {len(e)} expected")
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    if bad:
        out.append(f"{len(bad)} rows differ")
        for x, y in bad[:5]:
            out += [f"  actual  : {x}", f"  expected: {y}"]
    return out
