"""The refinement stages: landed files -> bronze -> silver -> gold, with registry and log.

Each stage is a short sequence of Spark jobs over whole tables, not a loop over
files: all eligible files are parsed in one scan, each file's rows are written
by dynamic partition overwrite keyed by its stable file id, and reruns are made
safe by anti-joins on stable keys.  A stage logs its outcome and, when it
fails, logs the error (cut to 1,000 characters) and raises.

Every stage returns the rows it appended, read back from the table by the
run's stamp, so the result does not change when the lake moves on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fleetlake import schemas as S
from fleetlake.functions import clock
from fleetlake.functions import paths as P
from fleetlake.operators import audit, landing, refine, reports, snapshots
from fleetlake.plans.changes import batch_note, load_changes
from fleetlake.plans.lake import Lake
from fleetlake.sinks.objects import move_objects, present_objects
from fleetlake.sinks.store import append_if_nonempty
from fleetlake.sinks.trusted import trusted_parquet_sink

QUARANTINE_COLUMNS = ["path", "length", "reason", "body"]


def _days(files: DataFrame) -> list[date | None]:
    """The day folders of some files, from their paths alone."""
    return [r[0] for r in files.select(P.day_of_folder("path").alias("day")).distinct().collect()]


def register(spark: SparkSession, lake: Lake, files: DataFrame, now: datetime, days: list[date | None] | None = None) -> None:
    """Adds the files that the registry lacks; it is read for their days only."""
    known = lake.read_days(spark, "registry", _days(files) if days is None else days).select("id")
    rows = audit.register_files(files, now).join(known, on="id", how="left_anti")
    lake.append(spark, "registry", rows.withColumn("day", P.day_of_folder("nm_arquivo")).repartition("day"))


def _stage(spark: SparkSession, lake: Lake, process: str, now: datetime, body: Callable[[], int]) -> int:
    """Runs `body()` (returning rows appended), then logs success, or logs the error and re-raises."""
    def log(outcome: DataFrame) -> None:
        none = F.lit(None).cast("string")
        lake.append(spark, "process_log", outcome.select("*", none.alias("file"), none.alias("status"), F.col("dt_delta").alias("day")))

    try:
        n = body()
    except Exception as e:
        log(audit.stage_outcome(spark, process, now, 0, f"{process}: {e}"))
        raise
    log(audit.stage_outcome(spark, process, now, n))
    return n


def _now_local(now: datetime):
    return clock.wall_clock(F.lit(now).cast("timestamp"))


def select_files(files: DataFrame, days: Iterable[date] | None = None) -> DataFrame:
    """Loadable files (optionally of some day folders only), with their stable file id."""
    eligible = landing.loadable_files(files)
    if days is not None:
        eligible = eligible.filter(P.day_of_folder("path").isin(*list(days)))
    return eligible.withColumn("id_arquivo", P.file_id(P.relative_name("path")))


def bronze_rows(classified: DataFrame, now: datetime) -> DataFrame:
    """Flattened vehicle rows of the ok files, stamped with load time, file id and day folder."""
    ok = classified.filter(F.col("status") == "ok")
    rows = snapshots.stamp_lineage(snapshots.explode_vehicles(ok, keep=["path"]))
    return rows.select(*S.FEED_COLUMNS, _now_local(now).alias("dt_processamento"), "id_arquivo",
                       P.day_of_folder("path").alias("day"))


def write_bronze(spark: SparkSession, lake: Lake, rows: DataFrame, files: DataFrame, replace: bool = False) -> None:
    """Brings the rows of `files` (id_arquivo, day) into bronze, a Parquet table partitioned by day folder.

    Only the day partitions of the files are read.  Without `replace`, files that
    bronze holds already are left out, so a load can be repeated after a failure.
    With `replace`, their earlier rows go, also when a file has no rows any more: the day
    partitions are rewritten from a checkpointed copy, since the write replaces
    files the merge reads.
    """
    path, rows = lake.path("bronze"), rows.select(*S.BRONZE_COLUMNS, "day")
    days = [r[0] for r in files.select("day").distinct().collect()]
    held = lake.read_own(spark, "bronze", "day").filter(F.col("day").isin(days))
    if not replace:
        new = rows.join(held.select("id_arquivo").distinct(), on="id_arquivo", how="left_anti")
        lake.append_by_day(spark, "bronze", new)
        return
    kept = held.join(files.select("id_arquivo"), on="id_arquivo", how="left_anti").select(*rows.columns)
    before = {r[0] for r in held.select("day").distinct().collect()}
    merged = kept.unionByName(rows).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    # A dynamic overwrite leaves partitions without new rows as they were.
    left = {r[0] for r in merged.select("day").distinct().collect()}
    for day in before - left:
        merged.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Error files with the first reason that applies and the body as text."""
    return classified.filter(F.col("status") == "error").select(
        "path", "length", "reason", F.col("text").alias("body"))


def raw_to_bronze(spark: SparkSession, files: DataFrame, lake: Lake, now: datetime,
                  days: Iterable[date] | None = None, reload: bool = False,
                  landing_root: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Loads eligible landed files into bronze, with registry, trusted copy, log and quarantine.

    `files` has the binary-file source's columns.  Without `reload`, files
    whose outcome is logged (loaded, empty or quarantined) are skipped, so a rerun adds and logs nothing, and a
    load that broke off is finished by the next one; with `reload` their earlier
    trusted and bronze output is replaced.  With `landing_root`
    and `archive_root`, loaded and empty files are moved to the archive.
    Returns the bronze rows written by this run.
    """
    eligible = offered = select_files(files, days)
    if not reload:
        # What earlier loads handled goes first, so that later steps only touch the days of new files.
        eligible = offered.join(handled_files(spark, lake, _days(offered)), on="path", how="left_anti")
    new_days = _days(eligible)
    if new_days:
        _load_files(spark, lake, eligible, now, new_days, reload)
    if landing_root and archive_root:
        # Also those that an earlier run logged but could not move any more.
        done = handled_files(spark, lake, _days(offered), "ok", "empty")
        left = present_objects(offered.select("path").join(done, on="path", how="left_semi"), landing_root, "path")
        # Paths are short but moves take time, so they are dealt to all cores whatever their size.
        move_objects(left.repartition(spark.sparkContext.defaultParallelism), landing_root, archive_root, "path").count()
    return lake.own_days(spark, "bronze", new_days).filter(F.col("dt_processamento") == _now_local(now))


def classify_spread(files: DataFrame) -> DataFrame:
    """`classify_snapshots` with the files dealt evenly to the tasks: those that landed together often lie in one part of the listing."""
    return snapshots.classify_snapshots(files.repartition("path"))


def _load_files(spark: SparkSession, lake: Lake, files: DataFrame, now: datetime, days: list[date | None], replace: bool) -> None:
    """Writes all that a load keeps of some files, their logged outcomes last."""
    # Register each attempt before its body is read; only path and length are scanned here.
    register(spark, lake, files, now, days)

    classified = classify_spread(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = bronze_rows(classified, now)
        trusted_parquet_sink(rows, lake.trusted)
        loaded = classified.filter(F.col("status").isin("ok", "empty")).select(
            P.file_id(P.relative_name("path")).alias("id_arquivo"), P.day_of_folder("path").alias("day"))
        write_bronze(spark, lake, rows, loaded, replace=replace)
        seen = lake.read_days(spark, "quarantine_files", days).select("path")
        bad = quarantine_rows(classified).join(seen, on="path", how="left_anti")
        lake.append_by_day(spark, "quarantine_files", bad.withColumn("day", P.day_of_folder("path")))
        # A file's outcome in the log is also what marks it as handled, so all its rows are written by now.
        outcomes = audit.file_outcomes(classified, now, keep=("status",))
        lake.append_by_day(spark, "process_log", outcomes.withColumn("day", P.day_of_folder("file")))
    finally:
        classified.unpersist()


def handled_files(spark: SparkSession, lake: Lake, days: Iterable[date | None], *statuses: str) -> DataFrame:
    """Paths of the files of some day folders whose outcome is logged, with any or one of the given statuses."""
    log = lake.read_days(spark, "process_log", days).where("file is not null")
    return (log.where(F.col("status").isin(*statuses)) if statuses else log).select(F.col("file").alias("path")).distinct()


def clean_positions(spark: SparkSession, lake: Lake, bronze: DataFrame) -> DataFrame:
    """Bronze rows fit for silver; the others go to the quarantine table with their reason, once for each file."""
    labelled = reports.position_quarantine(bronze)
    bad = labelled.filter("reason IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen = lake.read_days(spark, "quarantine_positions", [r[0] for r in bad.select("day").distinct().collect()])
        new = bad.join(seen.select("id_arquivo").distinct(), "id_arquivo", "left_anti")
        # A file's rows go to one task and so to one Parquet file, which is there or not after a failure.
        append_if_nonempty(new.repartition("day", "id_arquivo"), lambda rows: lake.append(spark, "quarantine_positions", rows))
    finally:
        bad.unpersist()
    return labelled.filter("reason IS NULL").drop("reason")


#: Positions to a Parquet file of silver and gold, about.
ROWS_PER_FILE = 2_000_000


def add_missing(spark: SparkSession, lake: Lake, table: str, rows: DataFrame, bus: str, days: set[date | None]) -> int:
    """Appends the rows whose (bus, minute) `table` lacks, reading only the days they belong to, which are added to `days`.

    Rows of one key go to one Parquet file, so after a failure a key is there with all its rows or not at all.
    """
    rows = rows.withColumn("day", F.to_date("dt_delta")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
        if not counts:
            return 0
        days.update(counts)
        fresh = refine.new_keys_only(rows, lake.read_days(spark, table, counts), [(bus, bus), ("dt_delta", "dt_delta")])
        laid_out = fresh.repartition(1 + sum(counts.values()) // ROWS_PER_FILE, "day", bus)
        return append_if_nonempty(laid_out, lambda new: lake.append(spark, table, new)).rows_written
    finally:
        rows.unpersist()


def _silver_mark(spark: SparkSession, lake: Lake) -> datetime | None:
    """The latest snapshot time in silver, from its last day alone (and the seed)."""
    last = lake.read_own(spark, "silver", "day").where(F.col("day") == F.lit(lake.last_day(spark, "silver"))).select("dt_delta")
    return refine.high_water_mark(last.unionByName(lake.read_seed(spark, "silver").select("dt_delta"))).first()["mark"]


def bronze_to_silver(spark: SparkSession, lake: Lake, now: datetime, late: str = "drop",
                     quarantine: bool = False, dated_by_folder: bool = False) -> DataFrame:
    """Promotes bronze rows loaded since the last run to silver; returns the rows appended by this run.

    late="drop" keeps rows strictly after silver's high-water mark (null
    snapshot times pass only while silver is empty); late="merge" appends every
    (vehicle, minute) key silver lacks instead, so late rows are kept; only the days of the new rows are read.  With
    `quarantine`, rows with a bad vehicle, hour or position are set aside.  Snapshot times take their date from the
    load time or, with `dated_by_folder`, from the file's day folder, which also suits files that are loaded late.
    """
    lake, days, stage = lake.current(spark), set(), f"silver-{late}"

    def body() -> int:
        mark = None
        if late == "drop":
            # A batch that broke off is judged by the mark it began with, not by what it had written.
            begun = batch_note(spark, lake, "bronze", stage)
            mark = begun.read(spark) if begun.exists(spark) else _silver_mark(spark, lake)

        def load(bronze: DataFrame, batch: str) -> int:
            if late == "drop" and batch != "seed" and not begun.exists(spark):
                begun.write(spark, mark)
            if quarantine:
                bronze = clean_positions(spark, lake, bronze)
            by_load = clock.snapshot_time("dt_processamento", "hr")
            by_folder = F.when(F.col("day").isNull(), by_load).otherwise(clock.naive_snapshot_time("day", "hr"))
            dated = bronze.select(*S.BRONZE_COLUMNS, (by_folder if dated_by_folder else by_load).alias("dt_delta"))
            return add_missing(spark, lake, "silver", refine.silver_of(refine.after_high_water(dated, mark), now), "p", days)

        # Rows loaded long before the mark cannot pass it, which prunes the bronze scan (see refine.loaded_after).
        prune = mark is not None and not quarantine and not dated_by_folder
        return load_changes(spark, lake, "bronze", stage, load, (lambda rows: rows.filter(refine.loaded_after(mark))) if prune else lambda rows: rows)

    _stage(spark, lake, S.BRONZE_TO_SILVER, now, body)
    return appended(spark, lake, "silver", now, days)


def silver_to_gold(spark: SparkSession, lake: Lake, now: datetime, incremental: bool = True) -> DataFrame:
    """Appends to gold the rows that silver gained since the last run, if gold lacks their (vehicle, minute); returns them.

    Only the days of the new rows are read.  With `incremental=False` every silver row is appended again on each run.
    """
    lake, days = lake.current(spark), set()

    def load(silver: DataFrame, batch: str) -> int:
        return add_missing(spark, lake, "gold", refine.restamp(refine.rename_gold(silver), now), "cd_prefixo_veiculo", days)

    def body() -> int:
        if incremental:
            return load_changes(spark, lake, "silver", "gold", load)
        rows = refine.restamp(refine.rename_gold(lake.read(spark, "silver")), now).withColumn("day", F.to_date("dt_delta"))
        days.update(r[0] for r in rows.select("day").distinct().collect())
        return append_if_nonempty(rows.repartition("day", "cd_prefixo_veiculo"), lambda new: lake.append(spark, "gold", new)).rows_written

    _stage(spark, lake, S.SILVER_TO_GOLD, now, body)
    return appended(spark, lake, "gold", now, days)


def rebuild_history(spark: SparkSession, lake: Lake, now: datetime) -> Lake:
    """Builds silver and gold anew from all of bronze, puts them in force and logs the run; returns the lake with them.

    The new layers get folders of their own.  Readers and later runs switch to both at once, when they are whole; a run
    that breaks off changes nothing.  The old folders stay where they are.
    """
    lake = lake.current(spark)
    new = lake.with_new(uuid.uuid4().hex[:12], "silver", "gold")

    def body() -> int:
        bronze = lake.read(spark, "bronze").select(*S.BRONZE_COLUMNS)
        rows = refine.silver_of(refine.current_loads(bronze, lake.read(spark, "registry")), now)
        new.append(spark, "silver", rows.withColumn("day", F.to_date("dt_delta")).repartition("day", "p"))
        new.append(spark, "gold", refine.rename_gold(new.read(spark, "silver")).withColumn("day", F.to_date("dt_delta")))
        n = new.read(spark, "gold").count()
        new.publish(spark)
        return n

    _stage(spark, lake, S.HISTORY_REBUILD, now, body)
    return new


def appended(spark: SparkSession, lake: Lake, table: str, now: datetime, days: Iterable[date | None]) -> DataFrame:
    """Rows a run appended to `table`, found in the days it wrote by its run stamp."""
    return lake.own_days(spark, table, days).filter(F.col("dt_processamento") == F.lit(now).cast("timestamp"))


def refresh_cycle(spark: SparkSession, files: DataFrame, lake: Lake, now: datetime, late: str = "drop", dated_by_folder: bool = False,
                  landing_root: str | None = None, archive_root: str | None = None) -> DataFrame:
    """One scheduled cycle: new files to bronze, then silver, then gold; every stage logged.

    Bad files and bad positions are set aside.  With `landing_root` and `archive_root`, loaded and empty files
    move to the archive.  Returns the cycle's process-log rows.
    """
    raw_to_bronze(spark, files, lake, now, landing_root=landing_root, archive_root=archive_root)
    bronze_to_silver(spark, lake, now, late=late, quarantine=True, dated_by_folder=dated_by_folder)
    silver_to_gold(spark, lake, now)
    return lake.read_own(spark, "process_log").filter(F.col("dt_processamento") == _now_local(now))


def scheduled_cycle(spark: SparkSession, files: DataFrame, lake: Lake, now: datetime, landing_root: str, archive_root: str) -> DataFrame:
    """A cycle over the files landed so far, late ones included, and one row on what it did.

    The row counts the files handled by status, vehicle rows loaded, set aside and promoted to gold, and the landed
    files that are left outside the archive.  It is taken from the log, so it can be read at any later time.
    """
    refresh_cycle(spark, files, lake, now, late="merge", dated_by_folder=True, landing_root=landing_root, archive_root=archive_root)
    landed = files.where(~P.in_processed("path")).select("path")
    days = _days(landed)
    left = landed.join(handled_files(spark, lake, days, "ok", "empty"), on="path", how="left_anti").count()
    ran = F.col("dt_processamento") == _now_local(now)
    count = lambda status: F.count_if(F.col("status") == status)
    rows = lambda process: F.coalesce(F.sum(F.when(F.col("nm_processo") == process, F.col("qtde_registro"))), F.lit(0))
    aside = lake.own_days(spark, "quarantine_positions", days).where(ran).count()
    return lake.read_own(spark, "process_log").where(ran).agg(
        count("ok").alias("ok"), count("empty").alias("empty"), count("error").alias("failed"), rows(S.FILE_TO_BRONZE).alias("bronze_rows"),
        F.lit(aside).cast("bigint").alias("quarantined"), rows(S.SILVER_TO_GOLD).alias("promoted"), F.lit(left).cast("bigint").alias("left_over"))
