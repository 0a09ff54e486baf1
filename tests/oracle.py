"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["feed_payloads", "feed_chunks", "snapshot_files", "bronze_positions", "silver_positions", "gold_positions",
          "file_registry", "process_log", "track_positions"]


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "asDict"):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("s", str(v)) if v is not None else ("n", None)


def _coarse(v):
    """A sort key that rounds floats, so rows differing only in the last digits sort together."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
        return ("f", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple) and len(v) == 2 and isinstance(v[1], tuple):
        return (v[0], tuple(_coarse(x) for x in v[1]))
    return v


def _key(row):
    return tuple(repr(_coarse(x)) for x in row)


def _close(a, b) -> bool:
    """Equal, with floats compared to a relative 1e-9 (sums depend on the order of addition)."""
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, spark_cols, duck_rows, duck_cols) -> tuple[bool, str]:
    """True when both results hold the same rows (floats to 9 significant digits)."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return False, f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference:\n spark  {x}\n duckdb {y}"
    return True, ""
