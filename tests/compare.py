"""Result comparison for tests: rows as multisets, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((normalize(k), normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):  # a struct, which DuckDB gives as a dictionary
        return normalize(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 4):.4f}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, repr(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list) -> tuple[bool, str]:
    g = sorted((tuple(normalize(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(normalize(x) for x in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b):
            return False, f"first difference:\n got  {a}\n want {b}"
    return True, ""


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con
