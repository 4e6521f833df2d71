"""Traffic figures from stored summaries against exact ones from the reports."""

from __future__ import annotations

from collections import defaultdict

import pytest

from roadwatch.plans import periods
from roadwatch.session import new_work_folder
from roadwatch.sources.tables import car_reports

from .conftest import data_root
from .rows import reports


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_period(spark, folder):
    history, store = car_reports(spark, f"{data_root()}/{folder}"), new_work_folder(spark, "test-periods")
    found = {tuple(r)[:4]: r for r in periods.any_period_traffic(spark, history, store).collect()}
    roads = defaultdict(lambda: defaultdict(list))
    for r in history.collect():
        roads[r.xway, r.dir][r.time // 900].append(r)
    assert len(found) == sum(len(q) * (len(q) + 1) // 2 for q in roads.values())
    for (xway, direction, first, last), got in found.items():
        rows = [r for q, part in roads[xway, direction].items() if first <= q <= last for r in part]
        vehicles, speeds = len({r.vid for r in rows}), [r.spd for r in rows if r.spd is not None]
        assert got.reports == len(rows) and abs(got.vehicles_est - vehicles) <= 0.05 * vehicles
        if speeds:
            assert sum(s < got.p85 for s in speeds) <= 0.86 * len(speeds)
            assert sum(s <= got.p85 for s in speeds) >= 0.84 * len(speeds)
        else:
            assert got.p85 is None
    again = periods.any_period_traffic(spark, history, store)  # a rerun adds nothing
    assert {tuple(r)[:4]: r.reports for r in again.collect()} == {k: r.reports for k, r in found.items()}
    one = periods.period_traffic(periods.read_summaries(spark, store), 2, 5).collect()
    assert {(r.xway, r.dir): r.reports for r in one} == {
        road: n for road, qs in roads.items() if (n := sum(len(p) for q, p in qs.items() if 2 <= q <= 5))}


def test_late_reports_and_missing_speeds(spark):
    rows = reports(spark, [dict(time=10, vid=1, spd=None), dict(time=20, vid=1, spd=None, recv_time=4000), dict(time=1000, vid=2, spd=50)])
    found = periods.any_period_traffic(spark, rows, new_work_folder(spark, "test-late")).collect()
    found = [(r.first_quarter, r.last_quarter, r.reports, round(r.vehicles_est), r.p85) for r in sorted(found)]
    assert found == [(0, 0, 2, 1, None), (0, 1, 3, 2, 50), (1, 1, 1, 1, 50)]
