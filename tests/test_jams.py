"""Traffic jams against a flood fill in plain Python, and the components they rest on."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from roadwatch.functions.components import connected_components
from roadwatch.operators.jams import traffic_jams
from roadwatch.sources.tables import car_reports

from .rows import reports


def flood_fill(rows) -> Counter:
    speeds = defaultdict(list)
    for r in rows:
        if r.spd is not None:
            speeds[r.xway, r.dir, r.seg, r.time // 60].append(r.spd)
    slow = {c for c, s in speeds.items() if sum(s) < 40 * len(s)}
    jams = Counter()
    while slow:
        jam, edge = [], [slow.pop()]
        while edge:
            x, d, s, m = cell = edge.pop()
            jam.append(cell)
            near = {(x, d, s - 1, m), (x, d, s + 1, m), (x, d, s, m - 1), (x, d, s, m + 1)} & slow
            slow -= near
            edge += near
        minute, seg = min((m, s) for _, _, s, m in jam)
        segs = [c[2] for c in jam]
        jams[(*jam[0][:2], minute, seg, max(c[3] for c in jam), min(segs), max(segs), len(jam),
              sum(len(speeds[c]) for c in jam))] += 1
    return jams


def jams_of(df) -> Counter:
    return Counter(tuple(r) for r in traffic_jams(df).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jams_of_tables(spark, request, folder):
    df = car_reports(spark, request.getfixturevalue(folder))
    found = jams_of(df)
    assert found and found == flood_fill(df.collect())


def test_jam_moves_up_the_road_and_past_midnight(spark):
    wave = [dict(time=60 * (1425 + k), seg=90 - k // 2, spd=39) for k in range(60)]
    others = [dict(time=60 * 1425, seg=88, spd=40), dict(time=0, seg=5, spd=10), dict(time=0, seg=5, spd=None),
              dict(time=60, seg=6, spd=10), dict(time=-1, seg=5, spd=0), dict(time=0, seg=5, spd=10, dir=1)]
    df = reports(spark, wave + others)
    assert jams_of(df) == flood_fill(df.collect())
    assert jams_of(df.limit(0)) == Counter()


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(100, 400)] + [(7, 7), (9, 8), (8, 9), (9, 8)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 401)} | {8: 8, 9: 8}


def test_components_leave_the_driver_free(spark):
    found = connected_components(spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b"))
    assert {r.component for r in found.collect()} == {1}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
