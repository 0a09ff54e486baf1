"""Loads that meet unusual inputs or failures; all files and rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions.payloads import parse_snapshot
from fleetlake.operators import mobility, reports

NOW = datetime(2025, 3, 3, 12, 0)
GOOD = b'{"hr":"07:10","l":[{"c":"10","cl":1,"sl":1,"lt0":"A","lt1":"B","qv":1,"vs":[{"p":5,"a":true,"ta":"2025-03-03T10:10:00Z","py":-23.5,"px":-46.6}]}]}'
SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed(spark, **bodies: bytes):
    rows = [(f"raw/api/2025-03-03/pos_20250303_0710_{name}.json", NOW, len(b), bytearray(b)) for name, b in bodies.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    ("body", "valid"),
    [
        ('{"hr":"07:10","meta":{"c":5},"l":[]}', True),
        ('{"hr":"07:10","l":[]}{"hr":5,"l":[]}', True),
        ('{"hr":5,"l":[]}', False),
        ('{"hr":"07:10","l":[{"c":"x","vs":[{"p":1,"py":"NaN","px":1.5}]}]}', False),
        ('{"hr":"07:10","l":[{"c":"x","vs":[{"p":1,"py":-23,"px":null}]}]}', True),
    ],
)
def test_types_count_only_at_the_fields_of_the_first_document(spark, body, valid):
    assert spark.createDataFrame([(body,)], "b string").select(parse_snapshot("b").isNotNull()).first()[0] is valid


def test_hours_are_strict_and_do_not_follow_the_session_zone(spark):
    rows = spark.createDataFrame([("07:05\n", datetime(2025, 3, 9, 2, 30))], "hr string, t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(clock.valid_hhmm("hr"), clock.hour_of("t")).first() == (False, datetime(2025, 3, 9, 2))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_gaps_of_files_without_an_area_reach_over_midnight(spark):
    names = ["api/2025-03-03/pos_20250303_2350.json", "api/2025-03-04/pos_20250304_0050.json"]
    gap = reports.snapshot_gaps(spark.createDataFrame([(n,) for n in names], "nm_arquivo string")).collect()
    assert gap == [Row(area=None, gap_start=datetime(2025, 3, 3, 23, 50), gap_end=datetime(2025, 3, 4, 0, 50), missed=5)]


@pytest.mark.parametrize("lat", [-23.5, 59.9996, 75.0])
def test_close_buses_are_found_at_any_latitude(spark, lat):
    t = datetime(2025, 3, 3, 7)
    rows = [(1, t, 9, 1, lat, 10.0), (2, t, 9, 1, lat + 0.001, 10.0)]
    silver = spark.createDataFrame(rows, "p int, dt_delta timestamp_ntz, cl int, sl int, py double, px double")
    assert mobility.bus_bunching(silver.withColumn("ta", F.lit(None).cast("string"))).count() == 1
