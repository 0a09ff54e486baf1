"""Stops, headways, delays and arrivals against a plain restatement in Python, on the given positions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from math import asin, cos, floor, radians, sin, sqrt
from statistics import fmean, median, pstdev

import pytest

from fleetlake.jobs import stops
from tests.oracle import rows_equal

GAP = timedelta(minutes=30)


def metres(a, b) -> float:
    (y1, x1), (y2, x2) = ((radians(r.py), radians(r.px)) for r in (a, b))
    h = sin((y2 - y1) / 2) ** 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ** 2
    return 2 * 6371000 * asin(min(1, sqrt(h)))


def chosen(rows) -> dict:
    """The fixes of each bus by time: of several at once the one with the greatest fix text, then the lowest values."""
    best = {}
    for r in sorted(rows, key=lambda r: (r.py, r.px, r.cl or 0, r.sl or 0)):
        at = (r.p, r.dt_delta)
        if at not in best or (r.ta is not None, r.ta or "") > (best[at].ta is not None, best[at].ta or ""):
            best[at] = r
    tracks = defaultdict(list)
    for p, t in sorted(best):
        tracks[p].append(best[p, t])
    return tracks


def cell(r):
    return floor(r.py / 0.001), floor(r.px / 0.001)


def around(c):
    return [(c[0] + dy, c[1] + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def city(spark, tables):
    """(dwells, the stop of a fix, passings of each bus) of a folder's positions."""
    rows = spark.read.parquet(f"{tables}/track_positions.parquet").collect()
    rows = [r for r in rows if None not in (r.p, r.dt_delta, r.py, r.px) and (r.py or r.px) and abs(r.py) <= 90 and abs(r.px) <= 180]
    dwells = []
    for track in chosen(rows).values():
        i = 0
        while i < len(track):
            j = i + 1
            while j < len(track) and track[j].dt_delta - track[j - 1].dt_delta <= GAP and metres(track[i], track[j]) <= 50:
                j += 1
            if j - i >= 3:
                dwells.append((track[i], track[j - 1].dt_delta))
            i = j
    count = Counter(cell(r) for r, _ in dwells)
    rank = lambda c: (-count[c], c)
    clusters = {c for c, n in count.items() if n >= 5 and min((x for x in around(c) if x in count), key=rank) == c}
    stop = lambda r: min((c for c in around(cell(r)) if c in clusters), key=rank, default=None)
    visits = defaultdict(list)
    for p, track in chosen(r for r in rows if r.cl is not None and r.sl is not None).items():
        last = {}
        for r in track:
            if c := stop(r):
                key = (r.cl, r.sl, c)
                if key not in last or r.dt_delta - last[key] > GAP:
                    visits[p].append((r.dt_delta, key))
                last[key] = r.dt_delta
    return dwells, stop, visits


def rides(visits):
    for p, seen in visits.items():
        for (t, (cl, sl, a)), (u, (cl2, sl2, b)) in zip(seen, seen[1:]):
            if (cl, sl) == (cl2, sl2) and a != b and u - t <= GAP:
                yield p, t, (cl, sl, a, b), (u - t).total_seconds()


def check(frame, expected):
    ok, why = rows_equal(frame.collect(), frame.columns, expected, frame.columns)
    assert ok and expected, why


def test_stop_dwell_times(spark, tables, city):
    dwells, stop, _ = city
    found = defaultdict(list)
    for r, end in dwells:
        if c := stop(r):
            found[c, r.dt_delta.replace(minute=0, second=0)].append((r.p, (end - r.dt_delta).total_seconds()))
    check(stops.stop_dwell_times(spark, tables), [
        (*c, h, len(x), len({p for p, _ in x}), fmean(s for _, s in x), max(s for _, s in x)) for (c, h), x in found.items()])


def test_line_headways(spark, tables, city):
    days, gaps = defaultdict(list), defaultdict(list)
    for seen in city[2].values():
        for t, key in seen:
            days[key, t.date()].append(t)
    for (key, _), times in days.items():
        times.sort()
        gaps[key] += [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    check(stops.line_headways(spark, tables), [(cl, sl, *c, len(g), fmean(g), pstdev(g), max(g)) for (cl, sl, c), g in gaps.items() if g])


def test_line_delays(spark, tables, city):
    usual, hours = defaultdict(list), defaultdict(list)
    for p, t, leg, s in rides(city[2]):
        usual[leg].append(s)
        hours[leg[0], leg[1], t.replace(minute=0, second=0)].append((p, leg, s))
    expected = []
    for key, x in hours.items():
        mean, normal = fmean(s for *_, s in x), fmean(median(usual[leg]) for _, leg, _ in x)
        expected.append((*key, len(x), len({p for p, *_ in x}), mean, normal, mean / normal))
    check(stops.line_delays(spark, tables), expected)


def test_arrival_predictions_beat_the_mean(spark, tables, city):
    known = list(rides(city[2]))
    last = max(t.date() for _, t, *_ in known)
    past = [s for _, t, _, s in known if (t + timedelta(seconds=s)).date() < last]
    rows = stops.arrival_time_model(spark, tables).collect()
    assert Counter((r.p, r.left_at, r.actual_s) for r in rows) == Counter((p, t, s) for p, t, _, s in known if t.date() == last)
    assert all(r.predicted_s > 0 if past else r.predicted_s is None for r in rows)
    if min(len(past), len(rows)) >= 100:
        error, plain = (fmean(abs(r.actual_s - x(r)) for r in rows) for x in (lambda r: r.predicted_s, lambda r: fmean(past)))
        print(f"mean error {error:.1f} s, of the mean {plain:.1f} s")
        assert error < plain
