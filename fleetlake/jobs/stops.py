"""Stops, headways, delays and arrival times from closely polled positions (`track_positions`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import stops as S
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_table


def _legs(spark: SparkSession, root: str) -> DataFrame:
    """The legs, written once because the reports below read them several times."""
    path = run_dir(spark, "legs")
    S.legs(read_table(spark, root, "track_positions")).write.parquet(path)
    return spark.read.parquet(path)


def stop_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return S.stop_dwell_times(read_table(spark, root, "track_positions"))


def line_headways(spark: SparkSession, root: str) -> DataFrame:
    return S.line_headways(read_table(spark, root, "track_positions"))


def line_delays(spark: SparkSession, root: str) -> DataFrame:
    return S.line_delays(_legs(spark, root))


def arrival_time_model(spark: SparkSession, root: str) -> DataFrame:
    return S.arrival_times(_legs(spark, root))
