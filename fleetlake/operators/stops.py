"""Stops learned from where buses stand, and the service seen at them: dwell times, headways, delays, arrivals.

A stop is a map cell of about 100 m in which buses stand more often than in the cells
around it.  All stop tables hold a few rows per cell of the city, so they do not
grow with the number of polls.  A *passing* is a bus's visit to a stop on one line
and direction; a *leg* leads from one passing to the same bus's next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import clock, geo
from fleetlake.operators.mobility import GAP_MINUTES, dwell_detection
from fleetlake.operators.refine import first_per_key
from fleetlake.operators.sequences import with_previous

CELL_DEG = 0.001
METRES_PER_CELL = 111.0


def _on_earth(positions: DataFrame) -> DataFrame:
    """Positions with real coordinates; NaN sorts above every number, so it is outside, too."""
    return positions.filter(geo.has_position("py", "px") & F.col("py").between(-90, 90) & F.col("px").between(-180, 180))


def _around(y: str, x: str) -> Column:
    """The cell and its eight neighbours, as an array of (cell_y, cell_x)."""
    steps = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return F.array(*[F.struct((F.col(y) + dy).alias("cell_y"), (F.col(x) + dx).alias("cell_x")) for dy, dx in steps])


def _best_around(cells: DataFrame) -> DataFrame:
    """For every cell near one of `cells` (y, x, dwells), the one with most dwells, then lowest y and x."""
    rank = F.struct((-F.col("dwells")).alias("less"), F.col("y").alias("stop_y"), F.col("x").alias("stop_x"))
    near = cells.select(rank.alias("rank"), F.explode(_around("y", "x")).alias("cell"))
    return near.groupBy("cell.cell_y", "cell.cell_x").agg(F.min("rank").alias("best"))


def stop_cells(dwells: DataFrame, min_dwells: int = 5) -> DataFrame:
    """(cell_y, cell_x, stop_y, stop_x): the stop that points of a cell belong to, for cells that have one."""
    cells = dwells.groupBy(geo.grid_cell("lat", CELL_DEG).alias("y"), geo.grid_cell("lon", CELL_DEG).alias("x")).agg(F.count("*").alias("dwells"))
    top = _best_around(cells).filter((F.col("cell_y") == F.col("best.stop_y")) & (F.col("cell_x") == F.col("best.stop_x")))
    stops = top.select(F.col("cell_y").alias("y"), F.col("cell_x").alias("x"), (-F.col("best.less")).alias("dwells"))
    return _best_around(stops.filter(F.col("dwells") >= min_dwells)).select("cell_y", "cell_x", "best.stop_y", "best.stop_x")


def _at_stops(points: DataFrame, lat: str, lon: str, stops: DataFrame) -> DataFrame:
    """Points that belong to a stop, with its cell."""
    placed = points.withColumns({"cell_y": geo.grid_cell(lat, CELL_DEG), "cell_x": geo.grid_cell(lon, CELL_DEG)})
    return placed.join(stops, ["cell_y", "cell_x"]).drop("cell_y", "cell_x")


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6


def stop_dwell_times(positions: DataFrame) -> DataFrame:
    """Per stop and hour, how many buses stand there and how long."""
    dwells = dwell_detection(_on_earth(positions))
    at = _at_stops(dwells, "lat", "lon", stop_cells(dwells)).withColumn("s", _seconds("start", "end"))
    return at.groupBy("stop_y", "stop_x", clock.hour_of("start").alias("hour")).agg(
        F.count("*").alias("dwells"), F.count_distinct("p").alias("buses"), F.avg("s").alias("mean_s"), F.max("s").alias("max_s"))


def passings(positions: DataFrame) -> DataFrame:
    """(p, cl, sl, stop_y, stop_x, at): each visit of a bus to a stop, at its first fix there.

    A visit ends when the bus is not seen there on the same line and direction for `GAP_MINUTES`.
    """
    seen = _on_earth(positions)
    stops = stop_cells(dwell_detection(seen))
    order = [F.col("ta").desc_nulls_last(), F.col("py"), F.col("px"), F.col("cl"), F.col("sl")]
    on_line = seen.filter("p is not null and dt_delta is not null and cl is not null and sl is not null")
    fixes = first_per_key(on_line.select("p", "dt_delta", "ta", "py", "px", "cl", "sl"), ["p", "dt_delta"], order)
    keys = ["p", "cl", "sl", "stop_y", "stop_x"]
    visits = with_previous(_at_stops(fixes, "py", "px", stops).select(*keys, F.col("dt_delta").alias("at")), keys, "at", [])
    return visits.filter(F.col("prev_at").isNull() | (_seconds("prev_at", "at") > GAP_MINUTES * 60)).select(*keys, "at")


def line_headways(positions: DataFrame) -> DataFrame:
    """Per line, direction and stop, the time between buses that pass one after another on the same day."""
    line = ["cl", "sl", "stop_y", "stop_x"]
    day = Window.partitionBy(*line, F.to_date("at")).orderBy("at")
    gaps = passings(positions).withColumn("before", F.lag("at").over(day)).filter("before is not null")
    gaps = gaps.withColumn("s", _seconds("before", "at"))
    return gaps.groupBy(*line).agg(
        F.count("*").alias("headways"), F.avg("s").alias("mean_s"), F.stddev_pop("s").alias("sd_s"), F.max("s").alias("max_s"))


def legs(positions: DataFrame) -> DataFrame:
    """(p, cl, sl, from_y, from_x, to_y, to_x, left_at, actual_s): rides from a stop to the next one on the same line."""
    seq = with_previous(passings(positions), ["p"], "at", ["cl", "sl", "stop_y", "stop_x"])
    moved = (F.col("stop_y") != F.col("prev_stop_y")) | (F.col("stop_x") != F.col("prev_stop_x"))
    seconds = _seconds("prev_at", "at")
    return seq.filter((F.col("cl") == F.col("prev_cl")) & (F.col("sl") == F.col("prev_sl")) & moved & (seconds <= GAP_MINUTES * 60)).select(
        "p", "cl", "sl", F.col("prev_stop_y").alias("from_y"), F.col("prev_stop_x").alias("from_x"),
        F.col("stop_y").alias("to_y"), F.col("stop_x").alias("to_x"), F.col("prev_at").alias("left_at"), seconds.alias("actual_s"))


LEG = ["cl", "sl", "from_y", "from_x", "to_y", "to_x"]


def line_delays(rides: DataFrame) -> DataFrame:
    """Per line, direction and hour, how long `legs` take against the median of the same leg."""
    usual = rides.groupBy(*LEG).agg(F.median("actual_s").alias("usual"))
    hourly = rides.join(usual, LEG).groupBy("cl", "sl", clock.hour_of("left_at").alias("hour")).agg(
        F.count("*").alias("legs"), F.count_distinct("p").alias("buses"), F.avg("actual_s").alias("mean_s"), F.avg("usual").alias("usual_s"))
    return hourly.withColumn("slowness", F.col("mean_s") / F.col("usual_s"))


def arrival_times(rides: DataFrame, weight: float = 2.0) -> DataFrame:
    """Rides of the last day with `predicted_s`, their duration as learned from rides that ended before that day.

    The prediction is the median of the same leg, drawn with `weight` rides towards what its distance
    suggests, times the usual slowness of the hour of day.  It is null if there are no earlier rides.
    """
    rides = rides.withColumn("metres", METRES_PER_CELL * F.hypot(F.col("to_y") - F.col("from_y"), F.col("to_x") - F.col("from_x")))
    rides = rides.withColumn("clock_hour", F.hour("left_at"))
    last_day = rides.select(F.max(F.to_date("left_at"))).scalar()
    ended = F.to_date(F.timestamp_add("SECOND", F.ceil("actual_s").cast("int"), F.col("left_at")))
    past = rides.filter(ended < last_day)

    by_distance = past.select(F.struct(
        F.regr_slope("actual_s", "metres").alias("slope"), F.regr_intercept("actual_s", "metres").alias("base"), F.avg("actual_s").alias("mean"))).scalar()
    by_leg = past.groupBy(*LEG).agg(F.median("actual_s").alias("usual"), F.count("*").alias("n"))

    def expected(rows: DataFrame) -> DataFrame:
        mean = by_distance["mean"]
        far = F.when(mean.isNotNull(), F.greatest(F.coalesce(by_distance["base"] + by_distance["slope"] * F.col("metres"), mean), F.lit(1.0)))
        n = F.coalesce("n", F.lit(0))
        return rows.join(by_leg, LEG, "left").withColumn("expected", (n * F.coalesce("usual", F.lit(0.0)) + weight * far) / (n + weight))

    slow = expected(past).groupBy("clock_hour").agg(F.median(F.col("actual_s") / F.col("expected")).alias("slowness"))
    today = expected(rides.filter(F.to_date("left_at") == last_day)).join(slow, "clock_hour", "left")
    return today.select("p", "left_at", *LEG, "actual_s", (F.col("expected") * F.coalesce("slowness", F.lit(1.0))).alias("predicted_s"))
