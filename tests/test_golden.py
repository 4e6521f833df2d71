"""Golden cases for each threshold, boundary and quirk of the three detectors."""

from __future__ import annotations

from collections import Counter

import pytest

from roadwatch.operators import accidents as acc
from roadwatch.operators import radar
from roadwatch.operators import section as sec

from .rows import reports, segment_walk, trip


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


# Raw lines, each made up for the test, with the verdict the parser must give.
LINE_CASES = [
    ("0,1,91,0,1,0,10,52800", "ok"),
    ("0,1,91,0,1,0,10,52800,,", "ok"),
    ("+0,1,-5,0,9,7,010,52800", "ok"),
    ("0,1,91,0,1,0,10", "invalid record"),
    ("0,1,91,0,1,0,10,52800,9", "invalid record"),
    ("", "invalid record"),
    (",,,,", "invalid record"),
    ("0,1,,0,1,0,10,52800", "invalid field"),
    ("0, 1,91,0,1,0,10,52800", "invalid field"),
    ("0,1 ,91,0,1,0,10,52800", "invalid field"),
    ("0,1,91.0,0,1,0,10,52800", "invalid field"),
    ("0,2147483648,91,0,1,0,10,52800", "invalid field"),
    ("0,-2147483648,91,0,1,0,10,52800", "ok"),
    ('"0",1,91,0,1,0,10,52800', "invalid field"),
    ("0,1,91,0,x,0,10,52800", "invalid field"),
    ("0,1,91,0,NA,0,10,52800", "invalid field"),
    ("Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", "invalid field"),
    ("0,1,91,0,1,0,10,52800\r", "invalid field"),
    ("0;1;91;0;1;0;10;52800", "invalid record"),
    ("0,1,٩١,0,1,0,10,52800", "invalid field"),
    ("0,1,９１,0,1,0,10,52800", "invalid field"),
    ("0,1,91,0,1,0,10,52800\n", "invalid field"),
]


def test_speed_limit_is_exclusive(spark):
    df = reports(spark, [
        dict(time=0, vid=1, spd=90), dict(time=30, vid=1, spd=91, pos=54000),
        dict(time=30, vid=2, spd=100, xway=3, lane=4, dir=1, seg=99, pos=527999),
        dict(time=60, vid=3, spd=None), dict(time=60, vid=3, spd=255),
    ])
    assert rows_of(radar.speed_fines(df)) == Counter(
        [(30, 1, 0, 10, 0, 91), (30, 2, 3, 99, 1, 100), (60, 3, 0, 10, 0, 255)]
    )


ACCIDENT_CASES = [
    (10, [0, 30, 60, 90], {}, [(0, 90)]),
    (11, [7, 37, 67, 97, 127], {}, [(7, 97), (37, 127)]),
    (12, [0, 30, 60], {}, []),
    (13, [0, 30, 60, 90], {"spd": 50}, [(0, 90)]),
    (15, [0, 1, 2, 3], {}, [(0, 3)] * 4),
    (16, [0, 40, 80, 120], {}, []),
    (17, [0, 20, 40, 60, 80, 100], {}, [(40, 100)]),
]


@pytest.mark.parametrize("vid,times,extra,expected", ACCIDENT_CASES)
def test_accident_cases(spark, vid, times, extra, expected):
    df = reports(spark, [dict(time=t, vid=vid, **extra) for t in times])
    got = rows_of(acc.accidents(df))
    assert got == Counter((a, b, vid, 0, 10, 0, 53000) for a, b in expected)


def test_accident_position_change_and_first_row(spark):
    moved = [dict(time=t, vid=14) for t in (0, 30, 60)] + [dict(time=90, vid=14, pos=53001)]
    assert rows_of(acc.accidents(reports(spark, moved))) == Counter()
    other_way = [dict(time=0, vid=18)] + [dict(time=t, vid=18, xway=1) for t in (30, 60, 90)]
    assert rows_of(acc.accidents(reports(spark, other_way))) == Counter(
        [(0, 90, 18, 0, 10, 0, 53000)]
    )
    twice = [dict(time=0, vid=19), dict(time=30, vid=19), dict(time=30, vid=19, pos=53001),
             dict(time=60, vid=19)]
    assert rows_of(acc.accidents(reports(spark, twice))) == Counter()


def test_stop_of_n_reports_gives_n_minus_3_alerts(spark):
    for n in (4, 5, 9):
        df = reports(spark, [dict(time=30 * i, vid=40) for i in range(n)])
        assert acc.accidents(df).count() == n - 3


AVG_CASES = [
    (20, trip(20, 0, 274560, 900, 30), [(0, 870, 20, 0, 0, 67)]),
    (21, trip(21, 1, 300959, -900, 30), [(0, 870, 21, 0, 1, 67)]),
    (22, trip(22, 0, 274560, 839, 32), []),
    (23, trip(23, 0, 274560, 840, 32), [(0, 930, 23, 0, 0, 62)]),
    (24, trip(24, 0, 274560, 900, 30, shift_from=15), []),
    (25, trip(25, 0, 274560, 900, 23), []),
    (26, trip(26, 0, 274560, 900, 30) + trip(26, 0, 274560, 900, 30, t0=3000),
     [(0, 870, 26, 0, 0, 67), (3000, 3870, 26, 0, 0, 67)]),
    (27, segment_walk(27, [(0, 52), (0, 53), (0, 55), (0, 56)]), []),
    (28, segment_walk(28, [(0, 52), (0, 53), (0, 54), (0, 55), (0, 56),
                           (1, 56), (1, 55), (1, 54), (1, 53), (1, 52)]),
     [(0, 270, 28, 0, 1, 174)]),
    (29, segment_walk(29, [(1, 56), (1, 55), (1, 54), (1, 53),
                           (0, 53), (0, 54), (0, 55), (0, 56)]),
     [(0, 210, 29, 0, 0, 3149)]),
    (30, [dict(time=0, vid=30, dir=0, seg=s, pos=s * 5280) for s in range(52, 57)], []),
]


@pytest.mark.parametrize("vid,rows,expected", AVG_CASES)
def test_avg_speed_cases(spark, vid, rows, expected):
    got = rows_of(sec.avg_speed_fines(reports(spark, rows)))
    assert got == Counter(expected)


def test_mirrored_trips_have_equal_speeds(spark):
    east = trip(50, 0, 274560, 1000, 28)
    west = trip(51, 1, 300959, -1000, 28)
    speeds = {r.vid: r.avg_spd for r in sec.section_speeds(reports(spark, east + west)).collect()}
    assert speeds[50] == speeds[51]


def test_all_sections_match_classic_rule_for_one_direction(spark, small_dir):
    from roadwatch.sources.tables import car_reports, control_sections

    r = car_reports(spark, small_dir)
    one_way = sec.section_sessions(r).where("directions = 1").select("vid", "session_start")
    classic = sec.avg_speed_fines(r).join(
        one_way.withColumnRenamed("session_start", "s"), "vid"
    )
    all_sec = sec.avg_speed_fines_all_sections(r, control_sections(spark, small_dir))
    classic_keys = {(x.vid, x.time1) for x in classic.collect() if x.s <= x.time1}
    generic = {(x.vid, x.time1) for x in all_sec.where("limit_mph = 60").collect()}
    assert classic_keys <= generic
