"""Vehicle movement analyses over silver positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.text import catalog_text
from fleetlake.operators import mobility as M
from fleetlake.sources.tables import read_table


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_positions")


def vehicle_trajectories(spark: SparkSession, root: str) -> DataFrame:
    return M.vehicle_trajectories(_silver(spark, root))


def segment_speeds(spark: SparkSession, root: str) -> DataFrame:
    return M.segment_speeds(_silver(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return M.speed_outliers(_silver(spark, root))


def bus_bunching(spark: SparkSession, root: str) -> DataFrame:
    return M.bus_bunching(_silver(spark, root))


def service_sessions(spark: SparkSession, root: str) -> DataFrame:
    return M.service_sessions(_silver(spark, root))


def vehicle_line_switches(spark: SparkSession, root: str) -> DataFrame:
    return M.vehicle_line_switches(_silver(spark, root))


def trip_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return M.trip_segmentation(_silver(spark, root))


def stale_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return M.stale_vehicles(_silver(spark, root))


def dwell_detection(spark: SparkSession, root: str) -> DataFrame:
    return M.dwell_detection(_silver(spark, root))


def line_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    return M.line_catalog_history(_silver(spark, root), catalog_text)
