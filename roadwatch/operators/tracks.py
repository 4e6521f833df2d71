"""Parting the reports of a shared vehicle id into the tracks of single units.

Units without an id of their own all report as vehicle 0.  What tells them apart is how they
move: a report can follow another if the way between them fits the reported speed.  Each
report prefers one successor and one predecessor, and two that prefer each other are linked.

Where a unit can have been a few seconds earlier follows from its speed to within some
hundred metres, so candidates are found by an equality join on time and stretches of road.
Joins merge sorted rows: a table of reports is small as a file, but not in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.components import connected_components
from roadwatch.functions.time import floor_div
from roadwatch.operators.section import MPS_TO_MPH
from roadwatch.sources.tables import stored

SHARED_VID = 0
STEPS_S = (30, 31, 60, 61)  # one or two reporting intervals, with a clock that may slip by a second
MOST_MISFIT_MPH = 10
STRETCH = 600
_PLACE = ["time", "xway", "dir", "pos"]


def _stretches(speed: Column, seconds: Column, ahead: bool) -> Column:
    """The stretches of road where a unit of this speed is after, or was before, so many seconds."""
    east = F.when(F.col("dir") == 0, 1).otherwise(-1) * (1 if ahead else -1)
    ends = [F.col("pos") + east * seconds * (speed + off) / MPS_TO_MPH for off in (-MOST_MISFIT_MPH, MOST_MISFIT_MPH)]
    low, high = (F.floor(f(*ends) / STRETCH + edge) for f, edge in ((F.least, -0.001), (F.greatest, 0.001)))
    return F.sequence(low, high)


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs of reports (numbers ``a`` and ``b``) of which the second can follow the first."""
    steps = F.explode(F.array(*[F.lit(s) for s in STEPS_S])).alias("seconds")
    first = rows.select("xway", "dir", *[F.col(c).alias(f"{c}_a") for c in ("id", "time", "pos", "spd")])
    second = rows.select("xway", "dir", *[F.col(c).alias(f"{c}_b") for c in ("id", "time", "pos", "spd")])

    # A second report with a speed tells where the first one was, and the other way round.
    looking_back = rows.where("spd is not null").select("*", steps).select(
        "xway", "dir", (F.col("time") - F.col("seconds")).alias("time_a"), F.col("id").alias("id_b"), F.col("time").alias("time_b"),
        F.col("pos").alias("pos_b"), F.col("spd").alias("spd_b"), F.explode(_stretches(F.col("spd"), F.col("seconds"), False)).alias("stretch"))
    found = looking_back.join(first.withColumn("stretch", floor_div("pos_a", STRETCH).cast("long")).hint("merge"),
                              ["xway", "dir", "time_a", "stretch"])
    looking_ahead = rows.where("spd is not null").select("*", steps).select(
        "xway", "dir", (F.col("time") + F.col("seconds")).alias("time_b"), F.col("id").alias("id_a"), F.col("time").alias("time_a"),
        F.col("pos").alias("pos_a"), F.col("spd").alias("spd_a"), F.explode(_stretches(F.col("spd"), F.col("seconds"), True)).alias("stretch"))
    silent = second.where("spd_b is null").withColumn("stretch", floor_div("pos_b", STRETCH).cast("long"))
    found = found.unionByName(looking_ahead.join(silent.hint("merge"), ["xway", "dir", "time_b", "stretch"]))

    seconds = F.col("time_b") - F.col("time_a")
    metres = (F.col("pos_b") - F.col("pos_a")) * F.when(F.col("dir") == 0, 1).otherwise(-1)
    misfit = F.abs(F.lit(MPS_TO_MPH) * metres / seconds - F.coalesce("spd_b", "spd_a"))
    return found.select("id_a", "id_b", "pos_a", "pos_b", seconds.alias("seconds"), misfit.alias("misfit")).where(
        F.col("misfit") <= MOST_MISFIT_MPH)


def shared_vehicle_tracks(reports: DataFrame, vid: int = SHARED_VID) -> DataFrame:
    """Every distinct report of vehicle ``vid`` with the time and position at which its track starts.

    Of reports with the same time, highway, direction and position the one with the smallest
    (recv_time, seg, spd, lane) is kept, nulls first.  Successors and predecessors are
    preferred by the fewest seconds, then the least misfit of speed, then the lowest
    position.  A report without a link is a track of its own.
    """
    copy = F.min(F.struct("recv_time", "seg", "spd", "lane")).alias("copy")
    rows = reports.where(F.col("vid") == vid).groupBy(*_PLACE).agg(copy).select(*_PLACE, "copy.*")
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "shared-vehicle")
    pairs = stored(_candidates(rows), "followers")
    after = pairs.groupBy("id_a").agg(F.min(F.struct("seconds", "misfit", "pos_b", "id_b"))["id_b"].alias("id_b"))
    before = pairs.groupBy("id_b").agg(F.min(F.struct("seconds", "misfit", "pos_a", "id_a"))["id_a"].alias("id_a"))
    links = after.join(before.hint("merge"), ["id_a", "id_b"]).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    tracks = stored(rows.join(connected_components(links).hint("merge"), "id", "left").withColumn("track", F.coalesce("component", "id")), "tracks")
    starts = tracks.groupBy("track").agg(F.min(F.struct("time", "pos")).alias("start"))
    return tracks.join(starts.hint("merge"), "track").select(
        "xway", "dir", F.col("start.time").alias("start_time"), F.col("start.pos").alias("start_pos"),
        "time", "pos", "seg", "spd", "lane", "recv_time")
