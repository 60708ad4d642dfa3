"""Shared helpers for the tests: the session, the data folders and the DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "invoice_lines",
    "country_lookup",
    "csv_deliveries",
    "json_deliveries",
    "landing_objects",
]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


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


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, places: int = 6, rel: float = 1e-9) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows.

    Floating-point values are compared after rounding to ``places`` decimals,
    scaled for large magnitudes so summation order cannot flip the last digit.
    """
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got, want = normalise(got_rows, places), normalise(want_rows, places)
    if got == want:
        return
    # fall back to a tolerant, order-free match on floats
    left, right = sorted(got.elements(), key=repr), sorted(want.elements(), key=repr)
    unmatched = list(right)
    for row in left:
        for i, cand in enumerate(unmatched):
            if _close(row, cand, rel):
                unmatched.pop(i)
                break
        else:
            raise AssertionError(f"row not expected: {row}; e.g. expected {unmatched[:3]}")


def _close(a, b, rel) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
