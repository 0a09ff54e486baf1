"""Round trips through the trusted zone, the landing zone and the relational store."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlake.jobs import sinks as JK
from fleetlake.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_sink_lands_each_payload_as_its_own_file(spark, odd):
    got = JK.landing_sink(spark, odd)
    payloads = read_table(spark, odd, "feed_payloads").filter("http_status = 200")
    from fleetlake.functions import clock

    want = payloads.select(F.to_date(clock.wall_clock("fetched_at")).alias("day"), "body")
    assert _same(got, want)
