"""Fines of units that share one id, against those of the same units under ids of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from roadwatch.operators.accidents import ACCIDENTS_SQL
from roadwatch.operators.radar import SPEED_FINES_SQL
from roadwatch.operators.section import AVG_SPEED_FINES_SQL
from roadwatch.operators.tracks import shared_vehicle_tracks
from roadwatch.plans.shared_fines import TRACK, fine_shared_vehicle
from roadwatch.session import new_work_folder
from roadwatch.sources import paths
from roadwatch.sources.tables import car_reports

from .rows import reports


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables(spark, folder, request, tmp_path):
    import duckdb

    history, ledger = car_reports(spark, request.getfixturevalue(folder)), new_work_folder(spark, "test-shared")
    found = [tuple(r) for r in fine_shared_vehicle(spark, history, ledger).collect()]
    numbered = shared_vehicle_tracks(history).withColumn("vid", F.dense_rank().over(Window.orderBy(*TRACK)))
    numbered.write.parquet(f"{tmp_path}/tracks")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW car_reports AS SELECT * FROM read_parquet('{tmp_path}/tracks/*.parquet')")
    name = {r[0]: r[1:] for r in con.execute(f"SELECT DISTINCT vid, {', '.join(TRACK)} FROM car_reports").fetchall()}
    best = {}
    for sql, columns in [(SPEED_FINES_SQL, "'speed', vid, time, time, seg, spd"), (ACCIDENTS_SQL, "'stop', vid, time1, time2, seg, pos"),
                         (AVG_SPEED_FINES_SQL, "'average', vid, time1, time2, NULL, avg_spd")]:
        for kind, vid, time1, *rest in con.execute(f"SELECT {columns} FROM ({sql})").fetchall():
            key = (kind, *name[vid], time1)
            best[key] = max(best.get(key, rest), rest, key=lambda r: (r[0], r[1] or 0, r[2]))
    assert found and sorted(found, key=str) == sorted(((*k, *v) for k, v in best.items()), key=str)

    before = paths.child_names(spark, ledger)
    assert fine_shared_vehicle(spark, history, ledger).count() == len(found)  # a rerun
    assert paths.child_names(spark, ledger) == before
