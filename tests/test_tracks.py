"""Tracks of a shared vehicle id against a plain search, and against vehicles whose ids were taken away."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.tracks import shared_vehicle_tracks
from roadwatch.sources.tables import car_reports

from .rows import reports, trip


def plain(rows):
    """The rule, pair by pair."""
    def first(x):
        return tuple((v is not None, v) for v in x)

    kept = {}
    for r in rows:
        key, copy = (r.time, r.xway, r.dir, r.pos), (r.recv_time, r.seg, r.spd, r.lane)
        kept[key] = min(kept.get(key, copy), copy, key=first)
    at = {}
    for key in kept:
        at.setdefault(key[:3], []).append(key)
    after, before = {}, {}
    for a in kept:
        for seconds in (30, 31, 60, 61):
            for b in at.get((a[0] + seconds, *a[1:3]), []):
                spd = kept[b][2] if kept[b][2] is not None else kept[a][2]
                metres = (b[3] - a[3]) * (1 if a[2] == 0 else -1)
                if spd is not None and (misfit := abs(2.236936 * metres / seconds - spd)) <= 10:
                    after[a] = min(after.get(a, (999,)), (seconds, misfit, b[3], b))
                    before[b] = min(before.get(b, (999,)), (seconds, misfit, a[3], a))
    start, out = {}, []
    for key in sorted(kept):
        previous = before.get(key, (None,))[-1]
        linked = previous is not None and after[previous][-1] == key
        start[key] = start[previous] if linked else key
        recv_time, seg, spd, lane = kept[key]
        out.append((key[1], key[2], start[key][0], start[key][3], key[0], key[3], seg, spd, lane, recv_time))
    return Counter(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tracks_equal_a_plain_search(spark, folder, request):
    history = car_reports(spark, request.getfixturevalue(folder))
    got = shared_vehicle_tracks(history)
    assert Counter(map(tuple, got.collect())) == plain(history.where("vid = 0").collect())


def test_known_vehicles_are_found_again(spark):
    # 25 m/s is 56 mph; the last one drives west, and one report has no speed.
    cars = [trip(k, 0, 9000 * k, 750, 20, t0=7 * k, spd=56) for k in range(1, 6)] + [trip(6, 1, 90_000, -750, 20, spd=56)]
    cars[0][5]["spd"] = None
    known = reports(spark, [r for car in cars for r in car])
    tracks = shared_vehicle_tracks(known.withColumn("vid", F.lit(0))).groupBy("dir", "start_time", "start_pos").count()
    assert sorted(map(tuple, tracks.collect())) == sorted((c[0]["dir"], c[0]["time"], c[0]["pos"], 20) for c in cars)


def test_tracks_leave_the_driver_free(spark):
    tracks = shared_vehicle_tracks(reports(spark, trip(0, 0, 9000, 750, 20, spd=56)))
    assert tracks.count() == 20
    assert "Broadcast" not in tracks._jdf.queryExecution().executedPlan().toString()
