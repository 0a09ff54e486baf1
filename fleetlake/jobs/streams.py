"""Streaming jobs over the given tables, run to completion and read back.

Each job streams a table's files as new input, runs the query with an
`availableNow` trigger, restarts it once from its checkpoint (which must add
nothing), and returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.jobs import RUN_AT
from fleetlake.operators import refine
from fleetlake.plans.lake import Lake
from fleetlake.session import run_dir
from fleetlake.sinks.serving import merge_into, read_serving
from fleetlake.sources.tables import read_stream_table, read_table
from fleetlake.streaming import jobs as SJ


def _twice(start) -> None:
    """Runs a stream to completion, then restarts it from its checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def stream_file_ingest(spark: SparkSession, root: str, landing_root: str | None = None,
                       archive_root: str | None = None) -> DataFrame:
    """Loads landed files as they come; those below `landing_root` move to `archive_root` once loaded."""
    lake = Lake(run_dir(spark, "lake"))
    ckpt = run_dir(spark, "ingest-checkpoint")
    _twice(lambda: SJ.stream_file_ingest(spark, read_stream_table(spark, root, "snapshot_files"), lake, RUN_AT, ckpt,
                                         landing_root=landing_root, archive_root=archive_root))
    return lake.read(spark, "bronze")


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = run_dir(spark, "silver"), run_dir(spark, "silver-checkpoint")
    _twice(lambda: SJ.stream_silver(read_stream_table(spark, root, "bronze_positions"), out, ckpt))
    return spark.read.parquet(out).select("p", "dt_delta")


def stream_busiest_lines_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows as the stream wrote them, and those that are still open at the end of the table."""
    out, ckpt = run_dir(spark, "line-windows"), run_dir(spark, "line-windows-checkpoint")
    _twice(lambda: SJ.stream_busiest_lines_windowed(read_stream_table(spark, root, "silver_positions"), out, ckpt))
    still_open = SJ.open_windows(read_table(spark, root, "silver_positions"))
    return spark.read.schema(still_open.schema).parquet(out).unionByName(still_open)


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = run_dir(spark, "latest"), run_dir(spark, "latest-checkpoint")
    _twice(lambda: SJ.stream_latest_positions(spark, read_stream_table(spark, root, "silver_positions"), out, ckpt))
    return read_serving(spark, out).select("p", "dt_delta", "cl", "sl", "ta", "py", "px")


def stream_ingestion_monitor(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = run_dir(spark, "monitor"), run_dir(spark, "monitor-checkpoint")
    _twice(lambda: SJ.stream_ingestion_monitor(spark, read_stream_table(spark, root, "process_log"), out, ckpt))
    return read_serving(spark, out).select("nm_processo", "hour", "runs", "failures", "rows_loaded", "alert")


def land_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Lands the snapshots of the chunk topic as files; returns what has landed."""
    base = run_dir(spark, "land")
    _twice(lambda: SJ.land_snapshot_files(
        read_stream_table(spark, root, "feed_chunks"), f"{base}/manifest", f"{base}/raw/api", f"{base}/checkpoint"))
    return SJ.landed_snapshots(spark, f"{base}/manifest").select("snapshot_key", "day", "n_chunks", "document")


def _merge_order() -> list:
    """Order of candidates for a bus's latest position (silver names)."""
    return [F.col("dt_delta").desc(), F.col("ta").desc_nulls_last(), F.col("dt_processamento").desc(),
            F.col("cl").asc_nulls_last(), F.col("py").asc_nulls_last(), F.col("px").asc_nulls_last()]


def merge_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Builds the latest-position table from gold, then merges promoted silver rows into it."""
    out = run_dir(spark, "latest-merge")
    gold = read_table(spark, root, "gold_positions").select(
        F.col("cd_prefixo_veiculo").alias("p"), "dt_delta", F.col("cd_linha").alias("cl"),
        F.col("hr_localizacao").alias("ta"), F.col("latitude").alias("py"), F.col("longitude").alias("px"),
        "dt_processamento")
    silver = read_table(spark, root, "silver_positions").select("p", "dt_delta", "cl", "ta", "py", "px",
                                                                 "dt_processamento")
    for rows, source in ((gold, "gold"), (silver, "silver")):
        rows = rows.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull()).withColumn("source", F.lit(source))
        merge_into(spark, out, refine.first_per_key(rows, ["p"], _merge_order()), ["p"], _merge_order())
    return read_serving(spark, out).select("p", "dt_delta", "cl", "ta", "py", "px", "source")
