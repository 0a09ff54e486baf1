"""Dwells, stop clusters, route shapes and anomaly scores on made-up movements."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetlake.operators import mobility, models
from tests.helpers import bronze_df, silver_df

T0 = datetime(2025, 3, 5, 8, 0)


def _track(p, cl, points, start=T0, step_min=2):
    """Made-up silver rows of one bus: one fix per `step_min` minutes at the given (lat, lon)."""
    rows = []
    for i, (lat, lon) in enumerate(points):
        t = start + timedelta(minutes=step_min * i)
        rows.append({"p": p, "cl": cl, "sl": 1, "dt_delta": t, "py": lat, "px": lon,
                     "ta": (t + timedelta(hours=3)).strftime("%Y-%m-%dT%H:%M:%SZ"), "dt_processamento": None})
    return rows


def test_dwell_runs_are_anchored_at_their_first_fix(spark):
    # Stands for 4 polls (within 50 m of the first), drives off, stands again for 2 polls only.
    pts = [(-23.5, -46.6), (-23.5001, -46.6), (-23.5002, -46.6001), (-23.5003, -46.6),
           (-23.52, -46.6), (-23.54, -46.6), (-23.5401, -46.6)]
    silver = silver_df(spark, _track(1, 101, pts))
    got = [(r.start, r.end, r.fixes) for r in mobility.dwell_detection(silver).collect()]
    assert got == [(T0, T0 + timedelta(minutes=6), 4)]


def test_a_gap_ends_a_dwell(spark):
    pts = [(-23.5, -46.6)] * 2
    rows = _track(1, 101, pts) + _track(1, 101, [(-23.5, -46.6)] * 2, start=T0 + timedelta(minutes=40))
    assert mobility.dwell_detection(silver_df(spark, rows)).count() == 0


def test_stop_clusters_find_a_shared_stand(spark):
    terminal = [(-23.5, -46.6), (-23.50002, -46.60001), (-23.50001, -46.6), (-23.50003, -46.60002)]
    rows = []
    for p, cl in ((1, 101), (2, 102), (3, 101)):
        rows += _track(p, cl, terminal + [(-23.6, -46.7)], start=T0 + timedelta(minutes=p), step_min=10)
    clusters = models.stop_location_clusters(silver_df(spark, rows)).collect()
    assert len(clusters) == 1
    c = clusters[0]
    assert abs(c.lat + 23.5) < 0.001 and abs(c.lon + 46.6) < 0.001 and c.n_buses == 3 and c.n_lines == 2


def test_route_shape_follows_the_street_in_order(spark):
    line = [(-23.5 + 0.001 * i, -46.6) for i in range(30)]
    rows = []
    for p in range(1, 4):
        rows += _track(p, 101, line, start=T0 + timedelta(hours=p))
    shape = models.route_shape_estimation(silver_df(spark, rows), vertices=6).orderBy("seq").collect()
    lats = [r.lat for r in shape]
    assert len(shape) == 6 and lats == sorted(lats)
    assert lats[0] < -23.49 and lats[-1] > -23.48


def test_anomaly_scores_flag_a_far_fix(spark):
    normal = []
    for p in range(1, 6):
        normal += _track(p, 101, [(-23.5 + 0.0005 * (i % 7), -46.6 + 0.0005 * (i % 5)) for i in range(20)])
    model = models.train_position_model(silver_df(spark, normal))
    fresh = bronze_df(spark, [
        {"p": 9, "cl": 101, "hr": "08:00", "ta": "2025-03-05T11:00:00Z", "py": -23.5, "px": -46.6,
         "dt_processamento": datetime(2025, 3, 5, 8, 1), "id_arquivo": 1},
        {"p": 9, "cl": 101, "hr": "08:02", "ta": "2025-03-05T11:02:00Z", "py": -23.9, "px": -46.6,
         "dt_processamento": datetime(2025, 3, 5, 8, 3), "id_arquivo": 1},
        {"p": 9, "cl": 999, "hr": "08:02", "ta": "2025-03-05T11:02:00Z", "py": -23.5, "px": -46.6,
         "dt_processamento": datetime(2025, 3, 5, 8, 3), "id_arquivo": 1},
    ])
    scored = {(r.cl, r.py): r.reason for r in models.score_positions(model, fresh).collect()}
    assert scored == {(101, -23.5): None, (101, -23.9): "position", (999, -23.5): "unknown_line"}


def test_segments_and_outliers(spark):
    pts = [(-23.5, -46.6), (-23.5, -46.6), (-23.6, -46.6)]  # a 11 km jump in 2 minutes
    segs = mobility.segment_speeds(silver_df(spark, _track(1, 101, pts))).orderBy("t_to").collect()
    assert len(segs) == 2 and segs[0].dist_m == 0.0 and segs[1].speed_kmh > 300
    out = mobility.speed_outliers(silver_df(spark, _track(1, 101, pts))).collect()
    assert [(r.t_to, r.cl) for r in out] == [(T0 + timedelta(minutes=4), 101)]


def test_bunching_finds_every_close_pair_across_cell_edges(spark):
    import math
    import random

    rng = random.Random(11)
    rows = []
    # Made-up buses scattered around a grid corner, and a high-latitude group.
    for p in range(1, 121):
        lat0, lon0 = (-23.50, -46.60) if p <= 80 else (64.0, 10.0)
        rows.append({"p": p, "cl": 101, "sl": 1, "dt_delta": T0, "py": lat0 + rng.uniform(-0.004, 0.004),
                     "px": lon0 + rng.uniform(-0.004, 0.004), "ta": "x", "dt_processamento": None})
    got = {(r.p1, r.p2) for r in mobility.bus_bunching(silver_df(spark, rows)).collect()}

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a["py"], a["px"], b["py"], b["px"]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))

    want = {(a["p"], b["p"]) for a in rows for b in rows if a["p"] < b["p"] and dist(a, b) <= 200}
    assert got == want and len(want) > 20
