"""Physical plans: no Python in the core paths, map-side limits, pushed filters, jobs independent of file count."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlake.jobs import feed, refine, reports
from fleetlake.plans import stages as ST
from fleetlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.busiest_lines, reports.latest_positions, reports.reporting_delay,
                                 refine.dedup_positions, refine.snapshot_time, feed.classify_snapshots,
                                 feed.explode_vehicles, feed.decode_snapshots])
def test_core_paths_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = refine.dedup_positions(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_high_water_filter_reaches_the_scan(spark, sf001):
    plan = _plan(refine.after_high_water(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt_processamento), GreaterThan(dt_processamento" in plan


def test_files_that_lie_together_are_parsed_in_many_tasks(spark, sf001):
    files = read_table(spark, sf001, "snapshot_files").coalesce(1)
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(least, "1k")  # the test's files are few and small
    try:
        tasks = ST.classify_spread(files).groupBy(F.spark_partition_id()).agg(F.max("n_vehicles")).collect()
    finally:
        spark.conf.unset(least)
    assert len(tasks) > 2
