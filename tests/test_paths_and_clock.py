"""File-name rules, stable file ids and time conversions."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions import paths as P


def test_file_id_is_md5_prefix(spark):
    rel = "api/2024-01-01/pos_20240101_0705.json"
    got = spark.range(1).select(P.file_id(F.lit(rel))).first()[0]
    assert got == int(hashlib.md5(rel.encode()).hexdigest()[:15], 16)


@pytest.mark.parametrize("loaded, hr, plain, rolled", [
    (datetime(2024, 1, 1, 7, 6), "07:05", datetime(2024, 1, 1, 7, 5), datetime(2024, 1, 1, 7, 5)),
    (datetime(2024, 1, 1, 7, 4), "07:05", datetime(2024, 1, 1, 7, 5), datetime(2024, 1, 1, 7, 5)),
    (datetime(2024, 1, 2, 0, 1), "23:59", datetime(2024, 1, 2, 23, 59), datetime(2024, 1, 1, 23, 59)),
    (datetime(2024, 1, 2, 0, 1), None, None, None),
    (datetime(2024, 1, 2, 0, 1), "", None, None),
    (datetime(2024, 1, 2, 0, 1), "7:05", None, None),
    (datetime(2024, 1, 2, 0, 1), "24:00", None, None),
    (datetime(2024, 1, 2, 0, 1), "07:05:09", None, None),
])
def test_snapshot_time(spark, loaded, hr, plain, rolled):
    df = spark.createDataFrame([(loaded, hr)], "t timestamp_ntz, hr string")
    row = df.select(clock.snapshot_time("t", "hr", rollover=False).alias("a"),
                    clock.snapshot_time("t", "hr").alias("b")).first()
    assert (row.a, row.b) == (plain, rolled)


def test_wall_clock_round_trip_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(datetime(2025, 3, 5, 12, 0),)], "local timestamp_ntz")
            row = df.select(F.unix_seconds(clock.instant_of("local")).alias("s"),
                            clock.wall_clock(clock.instant_of("local")).alias("back")).first()
            assert row.s == int(datetime(2025, 3, 5, 15, 0).timestamp() - datetime(1970, 1, 1).timestamp())
            assert row.back == datetime(2025, 3, 5, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fix_parsing(spark):
    df = spark.createDataFrame([("2025-03-05T10:00:00Z",), ("2025-03-05T07:00:00-03:00",), ("2025-03-05T07:00:00-0300",),
                                ("2025-03-05 10:00:00",), ("",), (None,), ("2025-13-05T10:00:00Z",)], "ta string")
    got = [r[0] for r in df.select(F.unix_seconds(clock.fix_instant("ta"))).collect()]
    assert got[0] == got[1] == got[2] and got[3:] == [None] * 4
