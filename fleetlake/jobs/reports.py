"""Serving, monitoring and quality reports over the layer and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import reports as R
from fleetlake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def busiest_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.busiest_lines(_t(spark, root, "gold_positions"))


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_positions(_t(spark, root, "gold_positions"))


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    return R.reporting_delay(_t(spark, root, "gold_positions"))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_lag_quantiles(_t(spark, root, "gold_positions"))


def vehicles_in_service_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.vehicles_in_service_hourly(_t(spark, root, "gold_positions"))


def accessible_fleet_share(spark: SparkSession, root: str) -> DataFrame:
    return R.accessible_fleet_share(_t(spark, root, "gold_positions"))


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    return R.grid_density(_t(spark, root, "gold_positions"))


def hotspot_cells_topk(spark: SparkSession, root: str) -> DataFrame:
    return R.hotspot_cells_topk(_t(spark, root, "gold_positions"))


def line_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    return R.line_bounding_boxes(_t(spark, root, "silver_positions"))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return R.snapshot_completeness(_t(spark, root, "bronze_positions"))


def gps_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return R.gps_quality_report(_t(spark, root, "bronze_positions"))


def approx_distinct_vehicles_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_vehicles_daily(_t(spark, root, "bronze_positions"))


def ingestion_health(spark: SparkSession, root: str) -> DataFrame:
    return R.ingestion_health(_t(spark, root, "process_log"))


def log_message(spark: SparkSession, root: str) -> DataFrame:
    return R.log_message(_t(spark, root, "process_log"))


def day_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.day_keys(_t(spark, root, "process_log"))


def local_load_time(spark: SparkSession, root: str) -> DataFrame:
    return R.local_load_time(_t(spark, root, "file_registry"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.row_counts(_t(spark, root, "bronze_positions"))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return R.layer_reconciliation(_t(spark, root, "bronze_positions"), _t(spark, root, "silver_positions"),
                                  _t(spark, root, "gold_positions"))


def freshness_by_layer(spark: SparkSession, root: str) -> DataFrame:
    return R.freshness_by_layer(_t(spark, root, "bronze_positions"), _t(spark, root, "silver_positions"),
                                _t(spark, root, "gold_positions"))


def registry_retries(spark: SparkSession, root: str) -> DataFrame:
    return R.registry_retries(_t(spark, root, "file_registry"), _t(spark, root, "bronze_positions"))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.snapshot_gaps(_t(spark, root, "file_registry"))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    return R.landing_latency(_t(spark, root, "snapshot_files"))


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_file_content(_t(spark, root, "snapshot_files"))


def unknown_fields_report(spark: SparkSession, root: str) -> DataFrame:
    return R.unknown_fields_report(_t(spark, root, "snapshot_files"))


def fleet_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.fleet_daily_summary(_t(spark, root, "gold_positions"))


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.file_audit(_t(spark, root, "file_registry"), _t(spark, root, "process_log"))
