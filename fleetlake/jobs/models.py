"""Learned location and lag models over silver (and new bronze fixes to score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import models as MD
from fleetlake.sources.tables import read_table


def stop_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return MD.stop_location_clusters(read_table(spark, root, "silver_positions"))


def route_shape_estimation(spark: SparkSession, root: str) -> DataFrame:
    return MD.route_shape_estimation(read_table(spark, root, "silver_positions"))


def position_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Trains per-line models on silver and scores every bronze fix."""
    model = MD.train_position_model(read_table(spark, root, "silver_positions"))
    return MD.score_positions(model, read_table(spark, root, "bronze_positions"))
