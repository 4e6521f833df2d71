"""Approximate views stay within their stated error against exact answers."""

from __future__ import annotations

from roadwatch.plans import reports as rp

from .oracle import duckdb_rows


def test_distinct_vehicle_estimates_within_5_percent(spark, small_dir):
    got = {(r.xway, r.seg, r.hour): r.vehicles_est
           for r in rp.approx_distinct_vehicles_hourly_report(spark, small_dir).collect()}
    exact = duckdb_rows(small_dir, """
        SELECT xway, seg, CAST(floor(time / 3600) AS INTEGER) AS hour, count(DISTINCT vid) AS n
        FROM car_reports GROUP BY ALL""")
    want = {(int(r.xway), int(r.seg), int(r.hour)): int(r.n) for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_speed_percentiles_within_rank_error(spark, small_dir):
    got = {(r.xway, r.dir, r.seg): r for r in
           rp.segment_speed_percentiles_report(spark, small_dir).collect()}
    speeds = duckdb_rows(small_dir, "SELECT xway, dir, seg, spd FROM car_reports WHERE spd IS NOT NULL")
    groups = speeds.groupby(["xway", "dir", "seg"])["spd"]
    assert len(got) == groups.ngroups
    for key, s in groups:
        row = got[tuple(int(k) for k in key)]
        assert row.n == len(s)
        for q, v in ((0.5, row.p50), (0.85, row.p85)):
            assert (s < v).sum() <= (q + 0.01) * len(s)
            assert (s <= v).sum() >= (q - 0.01) * len(s)
