"""Ordered-sequence helpers that stay bounded under skew.

Per-vehicle sequences (previous fix, session starts) need an ordered scan per
vehicle.  A plain `Window.partitionBy("p")` would sort a vehicle's whole
history in one task, and one vehicle may hold a large share of all rows.  These
helpers partition by (key, day) instead, which bounds every window partition by
one day of polls, and carry the previous day's state across midnight through a
small table with one row per (key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day(df: DataFrame, order: str, day: str) -> DataFrame:
    """Adds the day of `order` unless the frame already carries it (and its partitioning)."""
    return df if day in df.columns else df.withColumn(day, F.to_date(F.col(order)))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  prefix: str = "prev_", day: str = "_day") -> DataFrame:
    """Adds `prefix + c` for `order` and each of `cols`: the values of the previous row of the same key.

    `order` must be unique within a key, and keys must not be null.  The first row of a
    key has nulls.
    """
    keys = list(keys)
    carried = [order, *[c for c in cols if c != order]]
    made = day not in df.columns
    df = _day(df, order, day)
    w = Window.partitionBy(*keys, day).orderBy(order)
    inner = df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carried])
    # Last row of each (key, day), then the last row of the previous day holding data.
    last = df.groupBy(*keys, day).agg(F.max_by(F.struct(*carried), F.col(order)).alias("_last"))
    wd = Window.partitionBy(*keys).orderBy(day)
    carry = last.select(*keys, day, F.lag("_last").over(wd).alias("_carry"))
    joined = inner.join(carry, on=[*keys, day], how="left")
    first_of_day = F.col(prefix + order).isNull()
    out = joined.select(
        *[c for c in inner.columns if not c.startswith(prefix) or c[len(prefix):] not in carried],
        *[F.when(first_of_day, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in carried],
    )
    return out.drop(day) if made else out


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  day: str = "_day") -> DataFrame:
    """Adds `out`: the last non-null `value` at or before each row of the same key, in `order`."""
    keys = list(keys)
    made = day not in df.columns
    df = _day(df, order, day)
    w = Window.partitionBy(*keys, day).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumn("_cf", F.last(value, ignorenulls=True).over(w))
    last = df.groupBy(*keys, day).agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_v"))
    wd = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, day, F.last("_v", ignorenulls=True).over(wd).alias("_carry"))
    out_df = inner.join(carry, on=[*keys, day], how="left").withColumn(out, F.coalesce("_cf", "_carry"))
    out_df = out_df.drop("_cf", "_carry")
    return out_df.drop(day) if made else out_df


def run_starts(df: DataFrame, keys: Sequence[str], order: str, starts: str, out: str) -> DataFrame:
    """Adds `out`, the `order` value of the run a row belongs to; a run starts where `starts` is true."""
    marked = df.withColumn("_start_at", F.when(F.col(starts), F.col(order)))
    return carry_forward(marked, keys, order, "_start_at", out).drop("_start_at")
