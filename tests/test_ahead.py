"""Warnings of stopped vehicles ahead."""

from __future__ import annotations

from roadwatch.operators.ahead import stopped_vehicle_ahead

from .rows import reports


def test_a_report_moves_once_to_find_the_nearest_stop(spark, capsys):
    stops = [dict(vid=v, time=t, pos=p) for v, p in ((8, 60_000), (9, 70_000)) for t in range(3500, 3900, 30)]
    cars = [dict(vid=1, time=3590, pos=50_000), dict(vid=1, time=3610, pos=60_000), dict(vid=1, time=3890, pos=69_999),
            dict(vid=1, time=3610, pos=70_000), dict(vid=2, time=3700, pos=43_599), dict(vid=2, time=3700, pos=43_600)]
    found = stopped_vehicle_ahead(reports(spark, stops + cars + cars))
    got = sorted((r.vid, r.time, r.pos, r.stopped_vid, r.distance) for r in found.where("vid < 8").collect())
    assert got == [(1, 3590, 50_000, 8, 10_000), (1, 3610, 60_000, 9, 10_000), (1, 3890, 69_999, 9, 1),
                   (2, 3700, 43_599, 8, 16_401), (2, 3700, 43_600, 8, 16_400)]
    found.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1
