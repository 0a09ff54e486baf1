"""Structured Streaming jobs.

Streams are started with a checkpoint folder and a trigger; callers choose
`availableNow` for catch-up runs or a processing-time cadence for a service.
Sinks are either Spark's exactly-once file sink or `foreachBatch` writers that
are idempotent by key, so a micro-batch replayed after a failure changes
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.storagelevel import StorageLevel

from fleetlake.functions import clock
from fleetlake.operators import messages as MSG
from fleetlake.operators import refine
from fleetlake.plans import stages as ST
from fleetlake.plans.lake import Lake
from fleetlake.session import path_exists
from fleetlake.operators.snapshots import classify_snapshots
from fleetlake.sinks.objects import move_objects, write_objects
from fleetlake.sources.files import landed_files_stream
from fleetlake.sinks.serving import merge_into, upsert


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def event_time(wall: str | Column) -> Column:
    """A wall-clock column as the instant type watermarks need (read as UTC, so spacing is kept)."""
    return clock.instant_of(wall, "UTC")


def stream_file_ingest(spark: SparkSession, files: DataFrame, lake: Lake, now: datetime, checkpoint: str,
                       trigger: dict | None = None, landing_root: str | None = None,
                       archive_root: str | None = None) -> StreamingQuery:
    """Loads each micro-batch of newly landed files exactly as the batch loader does.

    `files` is a stream with the binary-file source's columns.  The source's
    checkpoint keeps files from being offered twice; the loader's anti-join on
    file ids makes a replayed micro-batch add nothing.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        ST.raw_to_bronze(spark, batch, lake, now, landing_root=landing_root, archive_root=archive_root).count()

    return _start(files.writeStream.foreachBatch(load), checkpoint, trigger)


def silver_keys_stream(bronze: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Bronze stream -> one row per (p, dt_delta) not late for the watermark; first arrival kept.

    A row exactly `lateness` old is still on time.  Spark drops rows at the watermark
    itself, so the watermark trails by one more millisecond.
    """
    typed = bronze.select(refine.int_or_null("p").alias("p"),
                          clock.snapshot_time("dt_processamento", "hr").alias("dt_delta"),
                          *[c for c in bronze.columns if c not in ("p",)])
    typed = typed.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull()).withColumn(
        "event_ts", event_time("dt_delta"))
    return typed.withWatermark("event_ts", f"{lateness} 1 millisecond").dropDuplicates(["p", "event_ts"])


def stream_silver(bronze: DataFrame, path: str, checkpoint: str, lateness: str = "30 minutes",
                  trigger: dict | None = None) -> StreamingQuery:
    """Appends surviving rows to a Parquet silver table with Spark's exactly-once file sink."""
    rows = silver_keys_stream(bronze, lateness).drop("event_ts")
    return _start(rows.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def windowed_line_counts(silver: DataFrame, width: str = "10 minutes", lateness: str = "30 minutes") -> DataFrame:
    """Distinct buses and (bus, minute) observations per line in tumbling event-time windows."""
    rows = silver.filter(F.col("p").isNotNull() & F.col("cl").isNotNull() & F.col("dt_delta").isNotNull())
    rows = rows.withColumn("event_ts", event_time("dt_delta")).withWatermark("event_ts", lateness)
    agg = rows.groupBy(F.window("event_ts", width), "cl").agg(
        F.collect_set("p").alias("_buses"), F.collect_set(F.struct("p", "dt_delta")).alias("_obs"))
    start = clock.wall_clock(F.col("window.start"), "UTC")
    return agg.select(start.alias("window_start"), "cl", F.size("_buses").cast("bigint").alias("vehicles"),
                      F.size("_obs").cast("bigint").alias("observations"))


def stream_busiest_lines_windowed(silver: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct buses per line and window: each window is written to `path` once, when the watermark passes its end.

    The Parquet sink and the checkpoint keep a restart from writing a window again.  See `open_windows` for the others.
    """
    counts = windowed_line_counts(silver)
    return _start(counts.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def open_windows(silver: DataFrame, width: str = "10 minutes", lateness: str = "30 minutes") -> DataFrame:
    """The windows that the stream has not closed yet, counted from the rows of the last minutes alone.

    `silver` is the table that the stream reads, up to where the stream has read it.
    """
    rows = silver.filter("p IS NOT NULL AND cl IS NOT NULL")
    last = rows.agg(F.max("dt_delta")).first()[0]
    if last is None:
        return windowed_line_counts(silver.limit(0), width)
    watermark = F.lit(last) - F.expr(f"INTERVAL {lateness}")
    recent = rows.filter(F.col("dt_delta") > watermark - F.expr(f"INTERVAL {width}"))
    return windowed_line_counts(recent, width).filter(F.col("window_start") + F.expr(f"INTERVAL {width}") > watermark)


def latest_order() -> list[Column]:
    """Which of two rows of a bus is its latest position: later minute, later fix text, lowest line, then coordinates."""
    return [F.col("dt_delta").desc(), F.col("ta").desc_nulls_last(), F.col("cl").asc_nulls_last(),
            F.col("py").asc_nulls_last(), F.col("px").asc_nulls_last()]


def stream_latest_positions(spark: SparkSession, silver: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keeps each bus's latest position; a row is replaced only by a candidate that wins the order."""
    cols = ["p", "dt_delta", "cl", "sl", "ta", "py", "px"]

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull()).select(*cols)
        best = refine.first_per_key(rows, ["p"], latest_order())
        merge_into(spark, path, best, ["p"], latest_order())

    return _start(silver.writeStream.foreachBatch(write), checkpoint, trigger)


def hourly_log_counts(log: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Runs, failures and rows loaded per process and hour of the process log."""
    rows = log.withColumn("event_ts", event_time("dt_processamento")).withWatermark("event_ts", lateness)
    agg = rows.groupBy("nm_processo", F.window("event_ts", "1 hour")).agg(
        F.count("*").alias("runs"), F.count_if(F.col("ds_status") == 0).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("ds_status") == 1, F.col("qtde_registro"))), F.lit(0)).cast("bigint")
        .alias("rows_loaded"))
    hour = clock.wall_clock(F.col("window.start"), "UTC")
    return agg.select("nm_processo", hour.alias("hour"), "runs", "failures", "rows_loaded",
                      (F.col("failures") * 2 >= F.col("runs")).alias("alert"))


def stream_ingestion_monitor(spark: SparkSession, log: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keeps an alerting table of hourly counts per process, upserted as hours update."""
    def write(batch: DataFrame, epoch: int) -> None:
        upsert(spark, path, batch, ["nm_processo", "hour"])

    return _start(hourly_log_counts(log).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def whole_snapshots(records: DataFrame) -> DataFrame:
    """Topic stream -> one row per snapshot (snapshot_key, n_chunks, payload, first_at) once all its chunks are there.

    The chunks of open sets wait in the stream's state, each only once and for as long as it takes.  Of a snapshot that is complete
    its key alone is kept, so that chunks delivered again don't make it whole a second time.
    """

    def gather(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        done, first, counts, ids, values = state.get if state.exists else (False, None, [], [], [])
        if done:
            return
        parts, counts = dict(zip(ids, values)), set(counts)
        for batch in batches:
            counts.update(int(n) for n in batch["chunk_count"])
            for number, value in zip(batch["chunk_id"], batch["value"]):
                parts.setdefault(int(number), bytes(value) if value is not None else b"")
            least = int(batch["at"].min())
            first = least if first is None else min(first, least)
        if len(counts) == 1 and parts.keys() == set(range(*counts)):
            state.update((True, None, [], [], []))
            yield pd.DataFrame({"snapshot_key": [key[0]], "n_chunks": [len(parts)], "payload": [b"".join(parts[i] for i in sorted(parts))], "at": [first]})
        else:
            state.update((False, first, sorted(counts), list(parts), list(parts.values())))

    chunks = MSG.keyed_chunks(records).select("snapshot_key", "chunk_id", "chunk_count", "value", F.unix_micros("timestamp").alias("at"))
    whole = chunks.groupBy("snapshot_key").applyInPandasWithState(
        gather, "snapshot_key string, n_chunks int, payload binary, at long",
        "done boolean, first long, counts array<int>, ids array<int>, parts array<binary>", "append", "NoTimeout")
    return whole.select("snapshot_key", "n_chunks", "payload", F.timestamp_micros("at").alias("first_at"))


def land_snapshot_files(records: DataFrame, manifest: str, landing_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Consumes the chunk topic and lands each complete snapshot as one JSON file in its day folder.

    `manifest` lists what has landed, in one folder for each micro-batch.  A batch that is run again after a failure
    completes the same snapshots, and writes the same files and the same folder.
    """
    def land(done: DataFrame, epoch: int) -> None:
        day = F.to_date(clock.wall_clock("first_at"))
        named = done.select(
            "snapshot_key", day.alias("day"), "n_chunks", "payload",
            F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("/pos_"),
                     F.date_format(clock.wall_clock("first_at"), "yyyyMMdd_HHmm"), F.lit("_"),
                     F.substring(F.sha2(F.col("snapshot_key"), 256), 1, 16), F.lit(".json")).alias("name"))
        named = named.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if write_objects(named, landing_root, "name", "payload").count():
                listed = named.select("snapshot_key", "day", "n_chunks", F.col("payload").cast("string").alias("document"), "name")
                listed.write.mode("overwrite").parquet(f"{manifest}/batch={epoch}")
        finally:
            named.unpersist()

    return _start(whole_snapshots(records).writeStream.foreachBatch(land), checkpoint, trigger)


def landed_snapshots(spark: SparkSession, manifest: str) -> DataFrame:
    """What `land_snapshot_files` has landed."""
    schema = "snapshot_key string, day date, n_chunks int, document string, name string"
    return spark.read.schema(schema).parquet(manifest) if path_exists(spark, manifest) else spark.createDataFrame([], schema)


def stream_archive(spark: SparkSession, source_root: str, archive_root: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Moves newly landed ok and empty files from `source_root` to `archive_root` (same relative path).

    Files that a load would not take, by their name, and error files stay where they are.  The source's checkpoint
    records every file offered, so a file is never offered again even when its
    move failed; a failed move is reported by `move_objects` and leaves the file
    in place.  `archive_root` must lie outside `source_root`.
    """
    files = landed_files_stream(spark, source_root, source_root, pattern="*")

    def archive(batch: DataFrame, epoch: int) -> None:
        done = classify_snapshots(ST.select_files(batch)).filter(F.col("status").isin("ok", "empty")).select("path")
        move_objects(done, source_root, archive_root, "path").count()

    return _start(files.writeStream.foreachBatch(archive), checkpoint, trigger)
