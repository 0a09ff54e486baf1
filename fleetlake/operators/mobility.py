"""Vehicle movement operators over silver positions: tracks, speeds, sessions, trips, dwells.

A *fix* is one position per vehicle and snapshot minute with valid coordinates
(the latest fix text wins, then the lowest coordinates).  Per-vehicle ordered
scans go through `sequences`, so no task holds more than a day of one vehicle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import geo
from fleetlake.operators.refine import first_per_key
from fleetlake.operators.sequences import run_starts, with_previous

GAP_MINUTES = 30


def fixes(silver: DataFrame, keys=("p", "dt_delta"), extra: tuple[str, ...] = ()) -> DataFrame:
    """One valid position per key: non-null key columns, coordinates present and not (0, 0).

    Per-vehicle fixes are hash-partitioned by (p, day) once, carrying a `_day`
    column: the dedup, the per-day ordered windows and the per-day carry table
    of `sequences` all reuse that partitioning, so the whole per-vehicle scan
    costs one shuffle.
    """
    cond = geo.has_position("py", "px")
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = silver.filter(cond).select(*keys, "ta", "py", "px", *extra)
    order = [F.col("ta").desc_nulls_last(), F.col("py").asc_nulls_last(), F.col("px").asc_nulls_last()]
    if tuple(keys) == ("p", "dt_delta"):
        rows = rows.withColumn("_day", F.to_date("dt_delta")).repartition("p", "_day")
        return first_per_key(rows, ["p", "_day", "dt_delta"], order)
    return first_per_key(rows, list(keys), order)


def vehicle_trajectories(silver: DataFrame) -> DataFrame:
    """Each bus's ordered daily track: one row per (p, day) with its points sorted by time."""
    f = fixes(silver).withColumnRenamed("_day", "day")
    track = f.groupBy("p", "day").agg(
        F.sort_array(F.collect_list(F.struct(F.col("dt_delta").alias("t"), F.col("py").alias("lat"),
                                             F.col("px").alias("lon")))).alias("points"),
        F.min("dt_delta").alias("first_t"), F.max("dt_delta").alias("last_t"),
    )
    return track.select("p", "day", F.size("points").alias("n_points"), "first_t", "last_t", "points")


def _gap_s(a, b):
    return F.timestamp_diff("SECOND", F.col(a), F.col(b))


def segment_speeds(silver: DataFrame, max_gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Distance and speed between consecutive fixes of each bus at most `max_gap_minutes` apart."""
    f = with_previous(fixes(silver), ["p"], "dt_delta", ["py", "px"])
    seg = f.filter(F.col("prev_dt_delta").isNotNull()
                   & (_gap_s("prev_dt_delta", "dt_delta") <= max_gap_minutes * 60))
    dist = geo.haversine_m("prev_py", "prev_px", "py", "px")
    return seg.select(
        "p", F.col("prev_dt_delta").alias("t_from"), F.col("dt_delta").alias("t_to"),
        dist.alias("dist_m"),
        (dist / _gap_s("prev_dt_delta", "dt_delta") * 3.6).alias("speed_kmh"),
    )


def speed_outliers(silver: DataFrame, limit_kmh: float = 120.0) -> DataFrame:
    """Segments implying more than `limit_kmh`, with the line of the later fix (smallest cl)."""
    lines = (silver.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull())
             .groupBy("p", "dt_delta").agg(F.min("cl").alias("cl")))
    fast = segment_speeds(silver).filter(F.col("speed_kmh") > limit_kmh)
    joined = fast.join(lines.withColumnRenamed("dt_delta", "t_to"), on=["p", "t_to"], how="left")
    return joined.select("p", "t_to", "cl", "dist_m", "speed_kmh")


# Neighbour search grid for pairs within a few hundred metres, in cells of 0.01
# degree.  The nearer the poles, the more cells a circle reaches from east to west.
_CELL_DEG = 0.01
_METRES_PER_DEG = 111_195.0


def _grid(df: DataFrame, radius_m: float) -> DataFrame:
    """Adds the fix's cell (cy, cx) and the neighbour offsets its `radius_m` circle reaches."""
    lat, lon = F.col("py"), F.col("px")
    cy = F.floor(lat / _CELL_DEG).cast("bigint")
    cx = F.floor(lon / _CELL_DEG).cast("bigint")
    # Search margins in degrees, 5 % wide of the local metres-per-degree.
    m_lat = radius_m / _METRES_PER_DEG * 1.05
    m_lon = F.lit(radius_m * 1.05) / (_METRES_PER_DEG * F.cos(F.radians(F.least(F.abs(lat) + m_lat, F.lit(89.9)))))
    def reached(at, margin, cell):
        return F.sequence(F.floor((at - margin) / _CELL_DEG) - cell, F.floor((at + margin) / _CELL_DEG) - cell)

    dys, dxs = reached(lat, F.lit(m_lat), cy), reached(lon, m_lon, cx)
    return df.withColumn("cy", cy).withColumn("cx", cx).withColumn("_dy", dys).withColumn("_dx", dxs)


def bus_bunching(silver: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Pairs of buses on the same line and direction code within `radius_m` in the same snapshot.

    Candidate pairs come from an equi-join on (line, snapshot, grid cell).  One
    side is copied only into the neighbouring cells its `radius_m` circle
    reaches (about two copies per fix on average), so only nearby buses are
    ever paired, never every pair of a line.
    """
    f = _grid(fixes(silver, keys=("p", "cl", "dt_delta")), radius_m)
    left = f.select(F.col("cl"), F.col("dt_delta"), F.col("p").alias("p1"), F.col("py").alias("lat1"),
                    F.col("px").alias("lon1"), "cy", "cx")
    right = (f.select("cl", "dt_delta", F.col("p").alias("p2"), F.col("py").alias("lat2"), F.col("px").alias("lon2"),
                      "cy", "cx", F.explode("_dy").alias("dy"), "_dx")
             .select("*", F.explode("_dx").alias("dx"))
             .select("cl", "dt_delta", "p2", "lat2", "lon2", (F.col("cy") + F.col("dy")).alias("cy"),
                     (F.col("cx") + F.col("dx")).alias("cx")))
    pairs = left.join(right, on=["cl", "dt_delta", "cy", "cx"]).filter(F.col("p1") < F.col("p2"))
    dist = geo.haversine_m("lat1", "lon1", "lat2", "lon2")
    return pairs.select("cl", "dt_delta", "p1", "p2", dist.alias("dist_m")).filter(F.col("dist_m") <= radius_m)


def service_sessions(silver: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each bus's reports split into sessions at gaps longer than `gap_minutes`."""
    rows = silver.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull())
    times = with_previous(_by_vehicle_day(rows.select("p", "dt_delta")).distinct(), ["p"], "dt_delta", [])
    starts = times.withColumn(
        "_new", F.col("prev_dt_delta").isNull() | (_gap_s("prev_dt_delta", "dt_delta") > gap_minutes * 60))
    sess = run_starts(starts, ["p"], "dt_delta", "_new", "start").select("p", "dt_delta", "start")
    lines = rows.filter(F.col("cl").isNotNull()).select("p", "dt_delta", "cl").distinct()
    per_time = sess.join(lines, on=["p", "dt_delta"], how="left")
    return per_time.groupBy("p", "start").agg(
        F.max("dt_delta").alias("end"),
        F.count_distinct("dt_delta").alias("n_snapshots"),
        F.array_sort(F.collect_set("cl")).alias("lines"),
    )


def _by_vehicle_day(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by (p, day), the layout every per-vehicle scan below reuses."""
    return rows.withColumn("_day", F.to_date("dt_delta")).repartition("p", "_day")


def _smallest_line(silver: DataFrame, with_direction: bool = False) -> DataFrame:
    rows = silver.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull() & F.col("cl").isNotNull())
    rows = _by_vehicle_day(rows.select("p", "dt_delta", "cl", "sl"))
    if with_direction:
        return first_per_key(rows, ["p", "_day", "dt_delta"], [F.col("cl").asc(), F.col("sl").asc_nulls_last()])
    return rows.groupBy("p", "_day", "dt_delta").agg(F.min("cl").alias("cl"))


def vehicle_line_switches(silver: DataFrame) -> DataFrame:
    """Snapshots where a bus appears on a different line from its previous snapshot."""
    seq = with_previous(_smallest_line(silver), ["p"], "dt_delta", ["cl"])
    sw = seq.filter(F.col("prev_cl").isNotNull() & (F.col("prev_cl") != F.col("cl")))
    return sw.select("p", "dt_delta", F.col("prev_cl").alias("from_cl"), F.col("cl").alias("to_cl"),
                     _gap_s("prev_dt_delta", "dt_delta").alias("gap_s"))


def trip_rows(silver: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each (p, dt_delta) with its line and direction (smallest) and the start of the trip it belongs to."""
    seq = with_previous(_smallest_line(silver, with_direction=True), ["p"], "dt_delta", ["cl", "sl"])
    new = (F.col("prev_dt_delta").isNull()
           | (_gap_s("prev_dt_delta", "dt_delta") > gap_minutes * 60)
           | ~F.col("cl").eqNullSafe(F.col("prev_cl"))
           | ~F.col("sl").eqNullSafe(F.col("prev_sl")))
    return run_starts(seq.withColumn("_new", new), ["p"], "dt_delta", "_new", "start").select(
        "p", "dt_delta", "cl", "sl", "start")


def trip_segmentation(silver: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Maximal runs of a bus's snapshots on the same line and direction with gaps of at most `gap_minutes`."""
    return trip_rows(silver, gap_minutes).groupBy("p", "start").agg(
        F.max("dt_delta").alias("end"), F.first("cl").alias("cl"), F.first("sl").alias("sl"),
        F.count("*").alias("snapshots"),
    ).select("p", "start", "end", "cl", "sl", "snapshots")


def stale_vehicles(silver: DataFrame, silent_minutes: int = 30, window_minutes: int = 60,
                   min_fixes: int = 3, still_m: float = 50.0) -> DataFrame:
    """Buses whose latest report is old, or that have not moved over their last hour of reports."""
    rows = silver.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull())
    asof = silver.select(F.max("dt_delta")).scalar()
    last = rows.groupBy("p").agg(F.max("dt_delta").alias("last_seen"))
    # The window can only hold fixes of the last day seen and the day before, so the
    # fixes are joined on (p, day), the layout they already have; a bus's whole
    # history never meets one task.
    span = last.select("p", "last_seen", F.explode(F.array(
        F.to_date("last_seen"), F.date_sub(F.to_date("last_seen"), 1))).alias("_day"))
    win = (fixes(rows).join(span, on=["p", "_day"])
           .filter(F.col("dt_delta") >= F.col("last_seen") - F.expr(f"INTERVAL {window_minutes} MINUTES")))
    final = win.groupBy("p").agg(F.max_by(F.struct("py", "px"), F.col("dt_delta")).alias("_end"))
    moved = (win.join(final, on="p")
             .groupBy("p").agg(F.count("*").alias("fixes"),
                               F.max(geo.haversine_m("py", "px", F.col("_end.py"), F.col("_end.px"))).alias("moved_m")))
    out = last.join(moved, on="p", how="left").withColumn(
        "silent_min", F.timestamp_diff("MINUTE", F.col("last_seen"), asof))
    flagged = out.filter((F.col("silent_min") > silent_minutes)
                         | (F.coalesce(F.col("fixes"), F.lit(0)) >= min_fixes) & (F.col("moved_m") < still_m))
    return flagged.select("p", "last_seen", "silent_min", F.coalesce("fixes", F.lit(0)).alias("fixes"), "moved_m")


_DWELL_SCHEMA = "p bigint, start timestamp_ntz, end timestamp_ntz, fixes bigint, lat double, lon double"


def _near_anchor(lat: np.ndarray, lon: np.ndarray, i: int, end: int, radius_m: float) -> int:
    """The first place after `i` that lies beyond `radius_m` of it, or `end`, looking ahead in growing blocks."""
    at, size = i + 1, 64
    while at < end:
        upto = min(at + size, end)
        y, x = lat[at:upto], lon[at:upto]
        a = np.sin((y - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(y) * np.sin((x - lon[i]) / 2) ** 2
        beyond = 2 * geo.EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a))) > radius_m
        if beyond.any():
            return at + int(beyond.argmax())
        at, size = upto, 2 * size
    return end


def _greedy_dwells(radius_m: float, min_fixes: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt_delta")
        lat, lon = np.radians(pdf["py"].to_numpy()), np.radians(pdf["px"].to_numpy())
        stretch = pdf["stretch"].to_numpy()
        ends = [*(np.flatnonzero(stretch[1:] != stretch[:-1]) + 1), len(pdf)]
        runs, i = [], 0
        for end in ends:
            while i < end:
                j = _near_anchor(lat, lon, i, end, radius_m)
                if j - i >= min_fixes:
                    runs.append((i, j))
                i = j
        first, last = np.array(runs, dtype=int).reshape(-1, 2).T
        at = pdf.iloc[first]
        return pd.DataFrame({"p": at["p"].to_numpy(), "start": at["dt_delta"].to_numpy(), "end": pdf["dt_delta"].to_numpy()[last - 1],
                             "fixes": last - first, "lat": at["py"].to_numpy(), "lon": at["px"].to_numpy()})
    return scan


def dwell_detection(silver: DataFrame, radius_m: float = 50.0, min_fixes: int = 3,
                    gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Runs of at least `min_fixes` consecutive fixes within `radius_m` of the run's first fix.

    The greedy scan is sequential, so each bus's fixes are first cut into
    independent stretches: a run can never cross a gap over `gap_minutes`, nor a
    step of more than 2 * `radius_m` (both ends cannot lie within `radius_m` of
    one anchor).  Only stretches of `min_fixes` or more are scanned in pandas, all
    that begin on one day of a bus together.
    """
    f = with_previous(fixes(silver), ["p"], "dt_delta", ["py", "px"])
    cut = (F.col("prev_dt_delta").isNull()
           | (_gap_s("prev_dt_delta", "dt_delta") > gap_minutes * 60)
           | (geo.haversine_m("prev_py", "prev_px", "py", "px") > 2 * radius_m))
    stretches = run_starts(f.withColumn("_new", cut), ["p"], "dt_delta", "_new", "stretch")
    dealt = stretches.withColumn("_begun", F.to_date("stretch")).repartition("p", "_begun")
    counted = dealt.withColumn("_n", F.count("*").over(Window.partitionBy("p", "_begun", "stretch")))
    candidates = counted.filter(F.col("_n") >= min_fixes).select("p", "_begun", "stretch", "dt_delta", "py", "px")
    dwells = candidates.groupBy("p", "_begun").applyInPandas(_greedy_dwells(radius_m, min_fixes), _DWELL_SCHEMA)
    return dwells.withColumn("p", F.col("p").cast(silver.schema["p"].dataType))


def line_catalog_history(silver: DataFrame, normalise) -> DataFrame:
    """Versioned catalog of each line code's sign, origin and destination.

    `normalise` maps a text column to its comparison form.  It runs once per
    distinct (line, minute, texts) group, after a partial aggregation, not on
    every row.
    """
    rows = silver.filter(F.col("cl").isNotNull() & F.col("dt_delta").isNotNull())
    raw = rows.groupBy("cl", "dt_delta", "c", "lt0", "lt1").agg(F.count("*").alias("n"))
    norm = raw.select("cl", "dt_delta", normalise(F.col("c")).alias("c"), normalise(F.col("lt0")).alias("lt0"),
                      normalise(F.col("lt1")).alias("lt1"), "n")
    counts = norm.groupBy("cl", "dt_delta", "c", "lt0", "lt1").agg(F.sum("n").alias("n"))
    top = first_per_key(counts, ["cl", "dt_delta"], [F.col("n").desc(), F.col("c").asc_nulls_last(),
                                                     F.col("lt0").asc_nulls_last(), F.col("lt1").asc_nulls_last()])
    seq = with_previous(top.select("cl", "dt_delta", "c", "lt0", "lt1"), ["cl"], "dt_delta", ["c", "lt0", "lt1"])
    new = (F.col("prev_dt_delta").isNull() | ~F.col("c").eqNullSafe(F.col("prev_c"))
           | ~F.col("lt0").eqNullSafe(F.col("prev_lt0")) | ~F.col("lt1").eqNullSafe(F.col("prev_lt1")))
    versions = seq.filter(new).select("cl", F.col("dt_delta").alias("valid_from"), "c", "lt0", "lt1")
    nxt = Window.partitionBy("cl").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return out.select("cl", "valid_from", "valid_to", "c", "lt0", "lt1", F.col("valid_to").isNull().alias("current"))

