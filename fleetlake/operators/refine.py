"""Refinement operators: bronze -> silver -> gold.

The heavy step is the dedup on (p, dt_delta).  It is written as
`row_number() == 1` over a window so that Spark plans a partial
`WindowGroupLimit` before the shuffle: each map task keeps only its best row
per key, so even a hot key (all rows with a null vehicle id, say) reaches the
reducer as at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import clock
from fleetlake.functions import paths as P
from fleetlake.schemas import BRONZE_COLUMNS, GOLD_RENAMES, NARROWED_TO_INT, SILVER_COLUMNS


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under `order` (nulls in keys form their own group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def int_or_null(c: str) -> Column:
    """A bigint narrowed to int; null when outside the 32-bit range, never wrapped."""
    return F.col(c).try_cast("int")


def cast_silver(bronze: DataFrame) -> DataFrame:
    """Bronze columns cast to silver types; `id_arquivo` is not carried."""
    cols = [int_or_null(c).alias(c) if c in NARROWED_TO_INT else F.col(c) for c in BRONZE_COLUMNS[:-1]]
    return bronze.select(*cols)


def with_snapshot_time(rows: DataFrame, loaded_at: str = "dt_processamento", hr: str = "hr",
                       out: str = "dt_delta", rollover: bool = True) -> DataFrame:
    """Adds the full snapshot time derived from the load time and the HH:mm hour."""
    return rows.withColumn(out, clock.snapshot_time(loaded_at, hr, rollover))


def high_water_mark(silver: DataFrame, col: str = "dt_delta") -> DataFrame:
    """One row: the greatest snapshot time already promoted (null when there is none)."""
    return silver.agg(F.max(col).alias("mark"))


def after_high_water(rows: DataFrame, mark: Column | datetime | None, col: str = "dt_delta") -> DataFrame:
    """Keeps rows strictly after `mark`; with no mark (null) every row is kept.

    `mark` may be a literal or a scalar-subquery column such as
    `high_water_mark(silver).scalar()`, so the mark never passes through the driver.
    """
    if mark is None:
        return rows
    m = mark if isinstance(mark, Column) else clock.wall_literal(mark)
    return rows.filter(m.isNull() | (F.col(col) > m))


def position_order(columns: Sequence[str], ta: str = "ta", first: Sequence[str] = ("cl", "py", "px")) -> list[Column]:
    """Survivor order for one vehicle and minute: latest fix text, then lowest line and coordinates,
    then every other column ascending; nulls last throughout."""
    rest = [c for c in columns if c not in (ta, *first)]
    return [F.col(ta).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in (*first, *rest)]]


def dedup_positions(rows: DataFrame, keys: Sequence[str] = ("p", "dt_delta")) -> DataFrame:
    """One row per vehicle and snapshot minute, choosing the latest fix deterministically."""
    return first_per_key(rows, list(keys), position_order([c for c in rows.columns if c not in keys]))


def new_keys_only(rows: DataFrame, existing: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows whose key matches no row of `existing`; nulls match nulls (null-safe anti-join)."""
    right = existing.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(keys)]).distinct()
    cond = [F.col(l).eqNullSafe(F.col(f"_k{i}")) for i, (l, _) in enumerate(keys)]
    return rows.join(right, on=cond, how="left_anti")


def rename_gold(silver: DataFrame) -> DataFrame:
    """Silver rows under gold business names, destination before origin."""
    return silver.select(*[F.col(s).alias(g) for s, g in GOLD_RENAMES])


def restamp(rows: DataFrame, now: datetime | Column, col: str = "dt_processamento") -> DataFrame:
    """Replaces the processing stamp with one run time, the same on every row and task."""
    value = now if isinstance(now, Column) else F.lit(now)
    return rows.withColumn(col, value.cast("timestamp"))


def loaded_after(mark: datetime | None) -> Column | None:
    """A filter on the stored load time implied by `dt_delta > mark`.

    A snapshot time never lies more than 12 h after its load time (later
    values are moved back a day), so rows loaded at or before mark - 12 h
    cannot pass the mark.  On a stored column, this filter reaches the Parquet
    scan and skips old bronze files whole.
    """
    if mark is None:
        return None
    return F.col("dt_processamento") > clock.wall_literal(mark) - F.expr("INTERVAL 12 HOURS")


def promote_to_silver(bronze: DataFrame, now: datetime, mark: Column | datetime | None = None) -> DataFrame:
    """Typed, time-stamped, deduplicated silver rows from bronze rows (after `mark` if given)."""
    if isinstance(mark, datetime):
        bronze = bronze.filter(loaded_after(mark))
    dated = with_snapshot_time(bronze)
    return silver_of(after_high_water(dated, mark) if mark is not None else dated, now)


def current_loads(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze rows with `dt_delta`, dated by their file's day folder, without files loaded again later.

    Of several loads of one file name, only the one with the greatest id in bronze stays.
    Rows whose file is unknown or has no day folder all stay, dated by their load time.
    """
    names = registry.groupBy(F.col("id").alias("id_arquivo")).agg(F.min("nm_arquivo").alias("name"))
    held = bronze.select("id_arquivo").distinct().join(names, "id_arquivo").withColumn("_day", P.day_of_folder("name")).filter("_day is not null")
    last = held.groupBy("name").agg(F.max("id_arquivo").alias("last_id"))
    loads = held.join(last, "name").select("id_arquivo", "_day", (F.col("id_arquivo") == F.col("last_id")).alias("_current"))
    dated = F.when(F.col("_day").isNotNull(), clock.naive_snapshot_time("_day", "hr")).otherwise(clock.snapshot_time("dt_processamento", "hr"))
    rows = bronze.join(loads, "id_arquivo", "left").filter(F.coalesce("_current", F.lit(True)))
    return rows.select(*bronze.columns, dated.alias("dt_delta"))


def silver_of(dated: DataFrame, now: datetime) -> DataFrame:
    """Silver rows of bronze rows that have their `dt_delta`: typed, one per vehicle and snapshot minute."""
    typed = dated.select(*[int_or_null(c).alias(c) if c in NARROWED_TO_INT else F.col(c) for c in dated.columns])
    return restamp(dedup_positions(typed), now).select(*SILVER_COLUMNS)
