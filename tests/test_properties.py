"""Property tests: random small report sets against brute-force statements of the rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import accidents as acc
from roadwatch.operators import section as sec

from .rows import reports

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Few vehicles, few positions and a short time range, so stops, repeated
# times, exact repeats and U-turns all happen often.
report = st.fixed_dictionaries({
    "vid": st.integers(0, 2),
    "time": st.integers(0, 300),
    "pos": st.sampled_from([274560, 280000, 285120, 290400, 295680, 300000]),
    "xway": st.integers(0, 1),
    "dir": st.integers(0, 2),
})


def with_seg(rows):
    return [dict(r, seg=r["pos"] // 5280) for r in rows]


def brute_accidents(rows):
    out = Counter()
    for vid in {r["vid"] for r in rows}:
        mine = [r for r in rows if r["vid"] == vid]
        ks = {r["time"] // 30 - j for r in mine for j in range(4)}
        for k in ks:
            w = [r for r in mine if 30 * k <= r["time"] < 30 * k + 120]
            if len(w) == 4 and len({r["pos"] for r in w}) == 1:
                first = min((r["time"], r["xway"], r["seg"], r["dir"]) for r in w)
                out[(first[0], max(r["time"] for r in w), vid, first[1], first[2], first[3],
                     w[0]["pos"])] += 1
    return out


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40))
def test_accidents_match_brute_force(spark, rows):
    rows = with_seg(rows)
    got = Counter(tuple(r) for r in acc.accidents(reports(spark, rows)).collect())
    assert got == brute_accidents(rows)


def rec(r):
    return (r["time"], r["xway"], r["dir"], r["seg"], r["pos"])


def east(r):
    return r["dir"] == 0


def brute_avg_speed(rows, a=52, b=56, limit=60):
    out = Counter()
    for vid in {r["vid"] for r in rows}:
        mine = sorted((r for r in rows if r["vid"] == vid and a <= r["seg"] <= b),
                      key=lambda r: r["time"])
        sessions, cur = [], []
        for r in mine:
            if cur and r["time"] - cur[-1]["time"] > 30:
                sessions.append(cur)
                cur = []
            cur.append(r)
        if cur:
            sessions.append(cur)
        for s in sessions:
            f_a = min((rec(r) for r in s if r["seg"] == a), default=None)
            f_b = min((rec(r) for r in s if r["seg"] == b), default=None)
            e_b = max((rec(r) for r in s if east(r) and r["seg"] == b), default=None)
            w_a = max((rec(r) for r in s if not east(r) and r["seg"] == a), default=None)
            exit_ = max((rec(r) for r in s if (east(r) and r["seg"] == b)
                         or (not east(r) and r["seg"] == a)), default=None)
            entries = ([f_a[0]] if f_a and f_a[2] == 0 else []) + \
                      ([f_b[0]] if f_b and f_b[2] != 0 else [])
            middle = (any(r["seg"] == a + 2 for r in s)
                      and any((east(r) and r["seg"] == a + 1) or (not east(r) and r["seg"] == b - 1)
                              for r in s)
                      and any((east(r) and r["seg"] == b - 1) or (not east(r) and r["seg"] == a + 1)
                              for r in s))
            if not entries or exit_ is None or not middle:
                continue
            t1, t2 = max(entries), exit_[0]
            if t1 == t2:
                continue
            dist = ((e_b or f_b)[4] if (e_b or f_b) else 0) - ((w_a or f_a)[4] if (w_a or f_a) else 0)
            q = abs(dist) // abs(t2 - t1)
            mps = q if (dist >= 0) == (t2 - t1 > 0) else -q
            spd = int(mps * 2.236936)
            if spd > limit:
                out[(t1, t2, vid, exit_[1], exit_[2], spd)] += 1
    return out


crossing = st.fixed_dictionaries({
    "vid": st.integers(0, 1),
    "time": st.integers(0, 200),
    "seg": st.integers(51, 57),
    "xway": st.integers(0, 1),
    "dir": st.integers(0, 1),
})


@SETTINGS
@given(st.lists(crossing, min_size=1, max_size=30))
def test_avg_speed_matches_brute_force(spark, rows):
    rows = [dict(r, pos=r["seg"] * 5280 + (r["time"] * 7) % 5280) for r in rows]
    got = Counter(tuple(r) for r in sec.avg_speed_fines(reports(spark, rows)).collect())
    assert got == brute_avg_speed(rows)


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40), st.integers(1, 6))
def test_order_and_partitioning_do_not_matter(spark, rows, parts):
    df = reports(spark, with_seg(rows))
    shuffled = df.repartition(parts).orderBy("pos", "time")
    assert Counter(map(tuple, acc.accidents(df).collect())) == Counter(
        map(tuple, acc.accidents(shuffled).collect()))


def test_stops_go_on_over_several_hours(spark):
    from roadwatch.operators.movement import stopped_vehicle_runs

    stays = [dict(time=t, vid=0, pos=500) for t in range(3000, 12_000, 300)]
    breaks = [dict(time=20_000, vid=0, pos=500), dict(time=20_000, vid=0, pos=700)]
    after = [dict(time=t, vid=0, pos=700) for t in (30_000, 40_000, 50_000)]
    found = stopped_vehicle_runs(reports(spark, stays + breaks + after)).collect()
    assert sorted((r.pos, r.start_time, r.end_time, r.reports) for r in found) == [(500, 3000, 20_000, 31), (700, 20_000, 50_000, 4)]


def test_window_counts_move_reports_once(spark, capsys):
    from roadwatch.operators.accidents import sliding_window_counts

    found = sliding_window_counts(reports(spark, [dict(vid=1, time=t) for t in (0, 100, 130)]))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted((r.window_start, r.reports) for r in found.collect())[-3:] == [(60, 2), (90, 2), (120, 1)]


def test_more_reports_are_dealt_to_more_tasks(spark):
    from roadwatch.functions.chunks import dealt

    assert [dealt(spark.range(n), ["id"], n, 100).rdd.getNumPartitions() for n in (0, 100, 1001)] == [1, 1, 11]


def test_moving_traffic_is_not_ordered_to_find_stops(spark):
    from roadwatch.operators.movement import stopped_vehicle_runs

    moving = [dict(vid=2, time=30 * k, pos=1000 * k) for k in range(9)]
    found = stopped_vehicle_runs(reports(spark, [dict(vid=1, time=30 * k) for k in range(4)] + moving))
    assert [(r.vid, r.reports) for r in found.collect()] == [(1, 4)]
    followed = spark.read.parquet(*found.inputFiles())
    assert {r.vid for r in followed.collect()} == {1}


def test_accidents_drop_moving_traffic_where_it_is_read(spark, capsys):
    import re

    acc.accidents(reports(spark, [dict(time=t) for t in (0, 30, 60, 90)])).explain()
    assert re.search("BroadcastHashJoin.*LeftSemi", capsys.readouterr().out)
