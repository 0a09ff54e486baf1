"""Small builders for made-up test inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from fleetlake.schemas import BRONZE_DDL, LANDED_FILE_DDL, SILVER_DDL

LANDED = datetime(2024, 1, 1, 10, 0, tzinfo=timezone.utc)


def files_df(spark, bodies: dict[str, bytes | str]):
    """A landed-file listing (path, modificationTime, length, content) from path -> body."""
    rows = []
    for path, body in bodies.items():
        data = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((path, LANDED, len(data), bytearray(data)))
    return spark.createDataFrame(rows, LANDED_FILE_DDL)


def bronze_df(spark, rows: list[dict]):
    cols = [c.split()[0] for c in BRONZE_DDL.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], BRONZE_DDL)


def silver_df(spark, rows: list[dict]):
    cols = [c.split()[0] for c in SILVER_DDL.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SILVER_DDL)
