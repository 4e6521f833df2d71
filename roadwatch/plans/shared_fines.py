"""Fines for the units that share one vehicle id, each judged by its own movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators import enforcement as enf
from roadwatch.operators.tracks import SHARED_VID, shared_vehicle_tracks
from roadwatch.plans.jobs import fines_ledger_rows, read_ledger, upsert_ledger
from roadwatch.schema import LEDGER_SCHEMA, REPORT_FIELDS
from roadwatch.sources.tables import stored

TRACK = ["xway", "dir", "start_time", "start_pos"]
_TRACK_TYPE = T.StructType([T.StructField(c, T.IntegerType()) for c in TRACK])
TRACK_LEDGER_SCHEMA = T.StructType(
    [T.StructField(f.name, _TRACK_TYPE if f.name == "vid" else f.dataType) for f in LEDGER_SCHEMA]
)


def fine_shared_vehicle(spark: SparkSession, reports: DataFrame, ledger_dir: str, vid: int = SHARED_VID) -> DataFrame:
    """Enter the fines of each track of vehicle ``vid`` in a ledger of their own, and return it.

    A track stands in for the vehicle id, so all three detectors see single vehicles.  Only
    fines that the ledger lacks are written; a rerun leaves it untouched.
    """
    tracks = shared_vehicle_tracks(reports, vid).withColumn("vid", F.struct(*TRACK))
    tracks = stored(tracks.select(*REPORT_FIELDS, "recv_time"), "single-units")
    fines = enf.ledger_winners(fines_ledger_rows(tracks)).select(*LEDGER_SCHEMA.names)
    missing = stored(fines.subtract(read_ledger(spark, ledger_dir, TRACK_LEDGER_SCHEMA)), "missing-fines")
    if not missing.isEmpty():
        upsert_ledger(spark, ledger_dir, missing)
    ledger = read_ledger(spark, ledger_dir, TRACK_LEDGER_SCHEMA)
    return ledger.select("kind", *[f"vid.{c}" for c in TRACK], "time1", "time2", "seg", "value")
