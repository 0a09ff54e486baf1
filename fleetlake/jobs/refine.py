"""Bronze -> silver -> gold transformations as standalone jobs over the layer tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions import clock
from fleetlake.jobs import RUN_AT
from fleetlake.operators import refine as RF
from fleetlake.schemas import BRONZE_COLUMNS
from fleetlake.sources.tables import read_table

HIGH_WATER = datetime(2025, 3, 10, 11, 59, 0)


def snapshot_time(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "bronze_positions")
    return b.select("hr", "dt_processamento", "id_arquivo", "p",
                    clock.snapshot_time("dt_processamento", "hr").alias("dt_delta"),
                    clock.rolled_over("dt_processamento", "hr").alias("rolled"))


def cast_silver(spark: SparkSession, root: str) -> DataFrame:
    return RF.cast_silver(read_table(spark, root, "bronze_positions"))


def after_high_water(spark: SparkSession, root: str) -> DataFrame:
    bronze = read_table(spark, root, "bronze_positions").filter(RF.loaded_after(HIGH_WATER))
    return RF.after_high_water(RF.with_snapshot_time(bronze), HIGH_WATER).select("p", "hr", "dt_processamento", "dt_delta", "id_arquivo")


def rename_gold(spark: SparkSession, root: str) -> DataFrame:
    return RF.rename_gold(read_table(spark, root, "silver_positions"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return RF.high_water_mark(read_table(spark, root, "silver_positions"))


def dedup_positions(spark: SparkSession, root: str) -> DataFrame:
    rows = RF.with_snapshot_time(read_table(spark, root, "bronze_positions"))
    return RF.dedup_positions(rows).select("p", "dt_delta", *[c for c in BRONZE_COLUMNS if c != "p"])


def restamp(spark: SparkSession, root: str) -> DataFrame:
    silver = read_table(spark, root, "silver_positions")
    return RF.restamp(silver, RUN_AT).select("p", "dt_delta", "ta", "dt_processamento")
