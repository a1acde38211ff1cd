"""Helpers shared by the tests: the tables folder, DuckDB results, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections.abc import Sequence
from pathlib import Path

import duckdb


def tables_dir(scale: str) -> str:
    """``$TEST_DATA_DIR/<scale>``: a folder of Parquet tables (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, str([key(x) for x in v]))
        return (3, repr(v))

    return [key(v) for v in row]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(actual: Sequence, expected: Sequence, tol: float = 1e-9) -> None:
    """The two row collections are equal as multisets (floats within ``tol``, NaN equal NaN)."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"row {a} differs from expected {b}"
