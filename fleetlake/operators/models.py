"""Learned location and lag models: stop clusters, route shapes and position anomaly scores.

Every iteration is a distributed join plus aggregation.  Points are only ever
compared with centres or vertices of their own grid neighbourhood or line
direction, never with each other, so no step pairs all points of a group.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import clock, geo
from fleetlake.operators.mobility import fixes, segment_speeds, trip_rows

# Grid for candidate search around cluster centres: about 110 m of latitude,
# and 0.002 degrees of longitude (about 204 m at 23.5 degrees south).
_CELL_LAT = 0.001
_CELL_LON = 0.002


def dwell_points(silver: DataFrame, max_kmh: float = 3.0) -> DataFrame:
    """Positions where a bus stood still between two polls (segment speed below `max_kmh`)."""
    slow = segment_speeds(silver).filter(F.col("speed_kmh") < max_kmh)
    f = fixes(silver).select("p", F.col("dt_delta").alias("t_to"), "py", "px")
    pts = slow.join(f, on=["p", "t_to"]).select("p", "t_to", F.col("py").alias("lat"), F.col("px").alias("lon"),
                                                 F.timestamp_diff("SECOND", F.col("t_from"), F.col("t_to")).alias("still_s"))
    lines = silver.filter(F.col("p").isNotNull() & F.col("dt_delta").isNotNull()).groupBy(
        "p", F.col("dt_delta").alias("t_to")).agg(F.min("cl").alias("cl"))
    return pts.join(lines, on=["p", "t_to"], how="left")


def _cells(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return (df.withColumn("cy", F.floor(F.col(lat) / _CELL_LAT).cast("bigint"))
              .withColumn("cx", F.floor(F.col(lon) / _CELL_LON).cast("bigint")))


def _neighbourhood(centres: DataFrame) -> DataFrame:
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    return (_cells(centres, "c_lat", "c_lon").select("*", F.explode(offsets).alias("o"))
            .withColumn("cy", F.col("cy") + F.col("o.dy")).withColumn("cx", F.col("cx") + F.col("o.dx")).drop("o"))


def _settled(before: DataFrame, after: DataFrame, key: str, lat: str, lon: str, tolerance_m: float = 1.0) -> bool:
    """Whether an iteration changed nothing: same keys, and no point moved more than `tolerance_m`.

    One small aggregate per iteration decides whether to stop; the centres
    themselves never leave the cluster.
    """
    b = before.select(key, F.col(lat).alias("_lat0"), F.col(lon).alias("_lon0"))
    joined = after.join(b, on=key, how="full")
    moved = geo.haversine_m("_lat0", "_lon0", lat, lon)
    changed = joined.filter(F.col("_lat0").isNull() | F.col(lat).isNull() | (moved > tolerance_m))
    return changed.isEmpty()


def _merge_close(centres: DataFrame, radius_m: float) -> DataFrame:
    """Merges centres closer than `radius_m` into the one with the smallest id (point-weighted mean)."""
    other = _neighbourhood(centres.select(F.col("cid").alias("cid2"), "c_lat", "c_lon")).select(
        "cid2", F.col("c_lat").alias("lat2"), F.col("c_lon").alias("lon2"), "cy", "cx")
    near = (_cells(centres, "c_lat", "c_lon").join(other, on=["cy", "cx"])
            .filter(geo.haversine_m("c_lat", "c_lon", "lat2", "lon2") <= radius_m))
    rep = near.groupBy("cid").agg(F.min("cid2").alias("rep"))
    joined = centres.join(rep, on="cid")
    return joined.groupBy(F.col("rep").alias("cid")).agg(
        (F.sum(F.col("c_lat") * F.col("n")) / F.sum("n")).alias("c_lat"),
        (F.sum(F.col("c_lon") * F.col("n")) / F.sum("n")).alias("c_lon"))


def _nearest(around: str, lat: str = "lat", lon: str = "lon"):
    """Distance `d` and `id` of the nearest entry of an array of (lat, lon, id); the smallest id wins a tie."""
    return F.array_min(F.transform(around, lambda c: F.struct(
        geo.haversine_m(F.col(lat), F.col(lon), c["lat"], c["lon"]).alias("d"), c["id"].alias("id"))))


def _assigned(pts: DataFrame, centres: DataFrame, radius_m: float) -> DataFrame:
    """Points with their nearest centre (cid, d) within `radius_m`, picked in place from the few around their cell."""
    around = _neighbourhood(centres).groupBy("cy", "cx").agg(F.collect_list(
        F.struct(F.col("c_lat").alias("lat"), F.col("c_lon").alias("lon"), F.col("cid").alias("id"))).alias("around"))
    near = pts.join(around, on=["cy", "cx"]).withColumn("near", _nearest("around")).drop("around")
    return near.filter(F.col("near.d") <= radius_m).select("*", F.col("near.id").alias("cid"), F.col("near.d").alias("d"))


def stop_location_clusters(silver: DataFrame, radius_m: float = 100.0, iterations: int = 50,
                           min_points: int = 3) -> DataFrame:
    """Candidate stop and terminal locations from dwell points, refined by iterated local means.

    Seeds are the means of dwell points per ~100 m grid cell.  Each iteration
    assigns every point to its nearest centre within `radius_m` (searching
    the 3 x 3 cells around it), moves centres to the mean of their points and
    merges centres closer than `radius_m` into one, until no centre moves by more than
    a metre.  A warning tells when they still move after `iterations`.  Clusters with fewer than
    `min_points` points are dropped; a cluster served by several lines with
    long stands is labelled a terminal.
    """
    pts = _cells(dwell_points(silver), "lat", "lon").checkpoint()
    centres = pts.groupBy("cy", "cx").agg(F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon")).select(
        F.concat_ws(":", "cy", "cx").alias("cid"), "c_lat", "c_lon")
    centres = centres.checkpoint()
    for _ in range(iterations):
        moved = _assigned(pts, centres, radius_m).groupBy("cid").agg(
            F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"), F.count("*").alias("n"))
        previous, centres = centres, _merge_close(moved, radius_m).checkpoint()
        if _settled(previous, centres, "cid", "c_lat", "c_lon"):
            break
    else:
        warnings.warn(f"stop clusters still move after {iterations} iterations")
    final = _assigned(pts, centres, radius_m)
    clusters = final.groupBy("cid").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count("*").alias("n_points"),
        F.count_distinct("p").alias("n_buses"), F.count_distinct("cl").alias("n_lines"),
        F.avg("still_s").alias("mean_still_s"), F.max("d").alias("radius_m"))
    kind = F.when((F.col("n_lines") >= 2) & (F.col("mean_still_s") >= 300), F.lit("terminal")).otherwise(F.lit("stop"))
    return clusters.filter(F.col("n_points") >= min_points).select(
        F.col("cid").alias("cluster_id"), "lat", "lon", "n_points", "n_buses", "n_lines", "mean_still_s",
        "radius_m", kind.alias("kind"))


def route_shape_estimation(silver: DataFrame, vertices: int = 24, iterations: int = 50,
                           tolerance_m: float = 50.0) -> DataFrame:
    """Each line direction's path as an ordered polyline of `vertices` points.

    Progress along the route seeds the polyline: each fix gets the fraction of
    its trip elapsed (trips as in trip segmentation, on the trip's own line and
    direction), binned into `vertices`
    bins whose mean positions are the first vertices.  Each iteration assigns
    every fix to its nearest vertex of its own line direction, moves vertices to
    the mean of their fixes and smooths them with their neighbours (1/4, 1/2,
    1/4), until no vertex moves by more than `tolerance_m`.  A warning tells when some still
    do after `iterations`.  A line direction has only `vertices` vertices; they
    travel as one array, in which each fix finds its nearest without a shuffle.
    """
    rows = trip_rows(silver).checkpoint()
    ends = rows.groupBy("p", "start").agg(F.max("dt_delta").alias("end"))
    trips = rows.join(ends, on=["p", "start"]).filter(F.col("end") > F.col("start"))
    f = fixes(silver).select("p", "dt_delta", "py", "px")
    # Each fix meets its own (p, dt_delta) trip row only: every join here is on a bounded key.
    on_trip = f.join(trips, on=["p", "dt_delta"])
    frac = (F.timestamp_diff("SECOND", F.col("start"), F.col("dt_delta"))
            / F.timestamp_diff("SECOND", F.col("start"), F.col("end")))
    pts = on_trip.select("cl", "sl", F.col("py").alias("lat"), F.col("px").alias("lon"),
                         F.least(F.floor(frac * vertices), F.lit(vertices - 1)).cast("int").alias("seq"))
    pts = pts.checkpoint()
    shape = pts.groupBy("cl", "sl", "seq").agg(F.avg("lat").alias("v_lat"), F.avg("lon").alias("v_lon"),
                                               F.count("*").alias("n_points")).checkpoint()
    line = Window.partitionBy("cl", "sl").orderBy("seq")
    vertex = F.to_json(F.struct("cl", "sl", "seq"))
    for _ in range(iterations):
        own = shape.groupBy(F.col("cl").alias("v_cl"), F.col("sl").alias("v_sl")).agg(F.collect_list(
            F.struct(F.col("v_lat").alias("lat"), F.col("v_lon").alias("lon"), F.col("seq").alias("id"))).alias("around"))
        same = F.col("cl").eqNullSafe(F.col("v_cl")) & F.col("sl").eqNullSafe(F.col("v_sl"))  # a direction may be null
        near = pts.drop("seq").join(own, same).select("cl", "sl", "lat", "lon", _nearest("around")["id"].alias("seq"))
        means = near.groupBy("cl", "sl", "seq").agg(F.avg("lat").alias("m_lat"), F.avg("lon").alias("m_lon"),
                                                    F.count("*").alias("n_points"))
        smooth = means.select(
            "cl", "sl", "seq", "n_points",
            *[(0.25 * F.coalesce(F.lag(c).over(line), F.col(c)) + 0.5 * F.col(c)
               + 0.25 * F.coalesce(F.lead(c).over(line), F.col(c))).alias(v)
              for c, v in (("m_lat", "v_lat"), ("m_lon", "v_lon"))])
        previous, shape = shape, smooth.checkpoint()
        if _settled(previous.withColumn("vertex", vertex), shape.withColumn("vertex", vertex), "vertex", "v_lat", "v_lon",
                    tolerance_m):
            break
    else:
        warnings.warn(f"route shapes still move after {iterations} iterations")
    ordered = shape.withColumn("seq", (F.row_number().over(line) - 1).cast("int"))
    return ordered.select("cl", "sl", "seq", F.col("v_lat").alias("lat"), F.col("v_lon").alias("lon"), "n_points")


def train_position_model(silver: DataFrame) -> DataFrame:
    """Per line: robust centre and spread of latitude, longitude and fix-to-snapshot lag.

    Medians and median absolute deviations come from approximate percentiles
    (rank error about 1 %, ample for scoring), which are single-pass,
    mergeable sketches per line.
    """
    lag = clock.lag_seconds("ta", "dt_delta")
    rows = silver.filter(F.col("cl").isNotNull() & geo.has_position("py", "px")).select(
        "cl", "py", "px", lag.cast("double").alias("lag_s"))
    med = rows.groupBy("cl").agg(
        F.count("*").alias("n_train"),
        *[F.percentile_approx(c, 0.5, 100).alias(f"med_{c}") for c in ("py", "px", "lag_s")])
    dev = rows.join(med, on="cl").groupBy("cl").agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, 100).alias(f"mad_{c}")
          for c in ("py", "px", "lag_s")])
    return med.join(dev, on="cl")


def score_positions(model: DataFrame, bronze: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Robust z-scores of each new fix against its line's model; flags fixes beyond `threshold`.

    Spreads are floored (about 100 m of position, 30 s of lag) so lines with
    very regular data do not flag every small deviation.
    """
    rows = bronze.select("id_arquivo", "p", "cl", "hr", "ta", "py", "px",
                         clock.snapshot_time("dt_processamento", "hr").alias("dt_delta"))
    rows = rows.withColumn("lag_s", clock.lag_seconds("ta", "dt_delta").cast("double"))
    joined = rows.join(model, on="cl", how="left")
    floors = {"py": 0.001, "px": 0.001, "lag_s": 30.0}

    def z(c: str):
        return F.abs(F.col(c) - F.col(f"med_{c}")) / (1.4826 * F.greatest(F.col(f"mad_{c}"), F.lit(floors[c])))

    score = F.greatest(z("py"), z("px"), F.coalesce(z("lag_s"), F.lit(0.0)))
    reason = (F.when(F.col("n_train").isNull(), F.lit("unknown_line"))
              .when(~geo.has_position("py", "px"), F.lit("no_position"))
              .when(F.greatest(z("py"), z("px")) > threshold, F.lit("position"))
              .when(F.coalesce(z("lag_s"), F.lit(0.0)) > threshold, F.lit("lag")))
    return joined.select("id_arquivo", "p", "cl", "dt_delta", "py", "px", "lag_s", score.alias("score"),
                         reason.isNotNull().alias("anomalous"), reason.alias("reason"))
