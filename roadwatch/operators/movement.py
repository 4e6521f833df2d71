"""Per-vehicle sequences: trips, reporting gaps, U-turns, stops and speed plausibility.

These views follow each vehicle through time, which on a naive plan means a
window partitioned by vehicle id -- and the shared default id 0 holds about a
tenth of all reports, so it would land in a single task.  Each view here
therefore first collapses the reports to one row per (vid, second) with
mergeable aggregates (hash-partitioned on (vid, time), so a hot id spreads
over many tasks).  Everything but speed plausibility, which leaves vehicle 0 out, is
then ordered per vehicle and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.chunks import dealt, with_look_back, with_session_start
from roadwatch.functions.time import hour_of
from roadwatch.operators.section import MPS_TO_MPH
from roadwatch.sources.tables import stored, stored_keys

TRIP_GAP_S = 300
CADENCE_S = 30
# Largest gap listed as a missed report; longer silences separate trips.
MAX_LISTED_GAP_S = 300
STOP_MIN_REPORTS = 4
STOPPER_ROWS_A_TASK = 1_000_000
PLAUSIBLE_DIFF_MPH = 20


def vehicle_trips(reports: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Trips separated by silences above ``gap_s``: when, where, how many reports."""
    rec = F.struct("time", "xway", "seg", "dir", "pos")
    per_second = reports.groupBy("vid", "time", "seg").agg(
        F.count(F.lit(1)).alias("n"), F.min(rec).alias("lo"), F.max(rec).alias("hi")
    )
    trips = with_session_start(per_second, ["vid"], gap_s).groupBy("vid", "session_start").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.sum("n").alias("reports"),
        F.min("lo").alias("first"),
        F.max("hi").alias("last"),
        F.size(F.collect_set("seg")).cast("bigint").alias("segments"),
    )
    return trips.select(
        "vid",
        "start_time",
        "end_time",
        "reports",
        F.col("first.xway").alias("first_xway"),
        F.col("first.seg").alias("first_seg"),
        F.col("first.dir").alias("first_dir"),
        F.col("last.seg").alias("last_seg"),
        F.col("last.dir").alias("last_dir"),
        "segments",
    )


def report_gaps(
    reports: DataFrame, cadence_s: int = CADENCE_S, max_gap_s: int = MAX_LISTED_GAP_S
) -> DataFrame:
    """Consecutive distinct report times of a vehicle more than ``cadence_s`` and at most ``max_gap_s`` apart."""
    seconds = with_look_back(reports.select("vid", "time").distinct(), max_gap_s)
    prev = F.lag("time").over(Window.partitionBy("vid", "chunk").orderBy("time"))
    return (
        seconds.withColumn("prev_time", prev)
        .where("own_chunk")
        .withColumn("gap", F.col("time") - F.col("prev_time"))
        .where((F.col("gap") > cadence_s) & (F.col("gap") <= max_gap_s))
        .select("vid", "prev_time", "time", "gap")
    )


def direction_changes(reports: DataFrame, within_s: int = CADENCE_S) -> DataFrame:
    """Reports whose direction differs from the vehicle's previous report within ``within_s``.

    Order is (time, xway, seg, dir, pos) over distinct rows.  The previous
    report of the first row in a second is the last row of the vehicle's
    previous second, taken from a per-(vid, second) summary; later rows in the
    same second take their predecessor within the second.
    """
    rows = reports.select("vid", "time", "xway", "seg", "dir", "pos").distinct()
    in_second = Window.partitionBy("vid", "time").orderBy("xway", "seg", "dir", "pos")
    local = rows.withColumn("local_prev_dir", F.lag("dir").over(in_second))
    last = F.max(F.struct("xway", "seg", "dir", "pos")).alias("last")
    per_second = with_look_back(rows.groupBy("vid", "time").agg(last), within_s)
    by_vid = Window.partitionBy("vid", "chunk").orderBy("time")
    linked = per_second.select(
        "vid",
        "time",
        "own_chunk",
        F.lag("time").over(by_vid).alias("prev_second"),
        F.lag("last.dir").over(by_vid).alias("prev_second_dir"),
    )
    joined = local.join(linked.where("own_chunk").drop("own_chunk"), ["vid", "time"])
    has_local = F.col("local_prev_dir").isNotNull()
    prev_time = F.when(has_local, F.col("time")).otherwise(F.col("prev_second"))
    prev_dir = F.when(has_local, F.col("local_prev_dir")).otherwise(F.col("prev_second_dir"))
    return (
        joined.withColumn("prev_time", prev_time)
        .withColumn("prev_dir", prev_dir)
        .where(
            ((F.col("prev_dir") == 0) != (F.col("dir") == 0))  # any other value is westbound
            & (F.col("time") - F.col("prev_time") <= within_s)
        )
        .select("vid", "time", "prev_time", "prev_dir", "dir", "xway", "seg", "pos")
    )


def stopped_vehicle_runs(reports: DataFrame, min_reports: int = STOP_MIN_REPORTS) -> DataFrame:
    """Runs of at least ``min_reports`` consecutive reports of a vehicle at one position.

    Reports are ordered by (time, pos) with repeated (time, pos) rows dropped.
    Positions within one second are distinct, so a run longer than one row
    chains whole seconds: it leaves a second through its largest position and
    enters the next through its smallest.  Every second is summarised by its
    smallest and largest position, and every hour by its last second and the
    start of its last run: a run that goes on over the hour is put together
    from these.  No task orders more than one hour of a vehicle.
    """
    # A run of ``min_reports`` needs that many reports at one position: only those
    # vehicles are followed, with all of their positions (any other position breaks a
    # run).  They are few, so the moving traffic is left where it is read.
    stoppers = (
        dealt(reports.select("vid", "pos"), ["vid", "pos"], reports.count(), STOPPER_ROWS_A_TASK)
        .groupBy("vid", "pos")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_reports))
        .select("vid")
        .distinct()
    )
    stoppers = stored_keys(stoppers, "stopping-vehicles")
    attrs = F.min(F.struct("xway", "seg", "dir")).alias("a")
    rows = reports.join(stoppers, "vid", "left_semi").groupBy("vid", "time", "pos").agg(attrs)
    row = F.struct("pos", F.col("a.xway").alias("xway"), F.col("a.seg").alias("seg"),
                   F.col("a.dir").alias("dir"))
    per_second = rows.groupBy("vid", "time").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("k")
    )
    per_second = stored(per_second.withColumn("hour", hour_of("time")), "stopping-seconds")
    w = Window.partitionBy("vid", "hour").orderBy("time")
    hours = Window.partitionBy("vid").orderBy("hour")

    last = per_second.groupBy("vid", "hour").agg(F.max(F.struct("time", "hi.pos"))["pos"].alias("last_pos"))
    before = last.withColumn("pos_before", F.lag("last_pos").over(hours)).drop("last_pos")
    link = F.col("lo.pos") == F.coalesce(F.lag("hi.pos").over(w), "pos_before")
    linked = per_second.join(before, ["vid", "hour"]).withColumn("link", F.coalesce(link, F.lit(False)))
    linked = linked.withColumn("begins", F.when((F.col("k") > 1) | ~F.col("link"), F.col("time")))

    latest = linked.groupBy("vid", "hour").agg(F.max("begins").alias("latest"))
    carried = F.max("latest").over(hours.rowsBetween(Window.unboundedPreceding, -1))
    latest = latest.withColumn("carried", carried).drop("latest")
    here = F.max("begins").over(w.rangeBetween(Window.unboundedPreceding, 0))
    chained = linked.join(latest, ["vid", "hour"]).withColumn("chain", F.coalesce(here, "carried"))
    chained = chained.withColumn("prev_chain", F.coalesce(F.lag("chain").over(w), "carried"))
    tail = chained.select(
        "vid", "chain", "time", F.col("hi.pos").alias("pos"),
        F.struct("time", "hi.xway", "hi.seg", "hi.dir").alias("rec"),
    )
    head = chained.where(F.col("link") & (F.col("k") > 1)).select(
        "vid", F.col("prev_chain").alias("chain"), "time", F.col("lo.pos").alias("pos"),
        F.struct("time", "lo.xway", "lo.seg", "lo.dir").alias("rec"),
    )
    runs = tail.unionByName(head).groupBy("vid", "chain").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("pos").alias("pos"),
        F.min("rec").alias("first"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
    )
    return runs.where(F.col("reports") >= min_reports).select(
        "vid",
        "pos",
        F.col("first.xway").alias("xway"),
        F.col("first.seg").alias("seg"),
        F.col("first.dir").alias("dir"),
        "start_time",
        "end_time",
        "reports",
    )


def speed_plausibility(
    reports: DataFrame, max_diff_mph: float = PLAUSIBLE_DIFF_MPH, within_s: int = CADENCE_S
) -> DataFrame:
    """Reports whose speed differs by more than ``max_diff_mph`` from the speed implied by positions.

    The shared default id 0 and null speeds are skipped; per vehicle and
    second the report with the smallest position is kept.
    """
    kept = (
        reports.where(F.col("spd").isNotNull() & (F.col("vid") != 0))
        .groupBy("vid", "time")
        .agg(F.min(F.struct("pos", "spd", "xway", "seg")).alias("r"))
        .select("vid", "time", "r.pos", "r.spd", "r.xway", "r.seg")
    )
    w = Window.partitionBy("vid").orderBy("time")
    dt = F.col("time") - F.lag("time").over(w)
    moved = F.abs(F.col("pos") - F.lag("pos").over(w))
    implied = moved.cast("double") / dt * F.lit(MPS_TO_MPH)
    same_xway = F.col("xway") == F.lag("xway").over(w)
    return (
        kept.withColumn("implied", F.when(dt.between(1, within_s) & same_xway, implied))
        .where(F.abs(F.col("spd") - F.col("implied")) > max_diff_mph)
        .select("vid", "time", "xway", "seg", "spd", "implied")
    )


# DuckDB statements over the ``car_reports`` view.
VEHICLE_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT vid, time FROM car_reports),
g AS (SELECT vid, time, CASE WHEN time - lag(time) OVER (PARTITION BY vid ORDER BY time) <= 300
                             THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT vid, time, sum(brk) OVER (PARTITION BY vid ORDER BY time ROWS UNBOUNDED PRECEDING) AS trip
      FROM g),
j AS (SELECT r.*, s.trip FROM car_reports r JOIN s USING (vid, time))
SELECT vid, min(time) AS start_time, max(time) AS end_time, count(*) AS reports,
       min({'t': time, 'x': xway, 's': seg, 'd': dir, 'p': pos}).x AS first_xway,
       min({'t': time, 'x': xway, 's': seg, 'd': dir, 'p': pos}).s AS first_seg,
       min({'t': time, 'x': xway, 's': seg, 'd': dir, 'p': pos}).d AS first_dir,
       max({'t': time, 'x': xway, 's': seg, 'd': dir, 'p': pos}).s AS last_seg,
       max({'t': time, 'x': xway, 's': seg, 'd': dir, 'p': pos}).d AS last_dir,
       count(DISTINCT seg) AS segments
FROM j GROUP BY vid, trip
"""

REPORT_GAPS_SQL = """
SELECT vid, prev_time, time, time - prev_time AS gap FROM (
  SELECT vid, time, lag(time) OVER (PARTITION BY vid ORDER BY time) AS prev_time
  FROM (SELECT DISTINCT vid, time FROM car_reports))
WHERE time - prev_time > 30 AND time - prev_time <= 300
"""

DIRECTION_CHANGES_SQL = """
SELECT vid, time, prev_time, prev_dir, dir, xway, seg, pos FROM (
  SELECT *, lag(time) OVER w AS prev_time, lag(dir) OVER w AS prev_dir
  FROM (SELECT DISTINCT vid, time, xway, seg, dir, pos FROM car_reports)
  WINDOW w AS (PARTITION BY vid ORDER BY time, xway, seg, dir, pos))
WHERE (prev_dir = 0) <> (dir = 0) AND time - prev_time <= 30
"""

STOPPED_VEHICLE_RUNS_SQL = """
WITH d AS (
  SELECT vid, time, pos, min({'x': xway, 's': seg, 'd': dir}) AS a
  FROM car_reports GROUP BY vid, time, pos
), f AS (
  SELECT *, CASE WHEN lag(pos) OVER (PARTITION BY vid ORDER BY time, pos) = pos THEN 0 ELSE 1 END AS brk
  FROM d
), g AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid ORDER BY time, pos ROWS UNBOUNDED PRECEDING) AS run
  FROM f
)
SELECT vid, min(pos) AS pos,
       min({'t': time, 'x': a.x, 's': a.s, 'd': a.d}).x AS xway,
       min({'t': time, 'x': a.x, 's': a.s, 'd': a.d}).s AS seg,
       min({'t': time, 'x': a.x, 's': a.s, 'd': a.d}).d AS dir,
       min(time) AS start_time, max(time) AS end_time, count(*) AS reports
FROM g GROUP BY vid, run HAVING count(*) >= 4
"""

SPEED_PLAUSIBILITY_SQL = """
WITH k AS (
  SELECT vid, time, min({'p': pos, 's': spd, 'x': xway, 'g': seg}) AS r
  FROM car_reports WHERE spd IS NOT NULL AND vid <> 0 GROUP BY vid, time
), l AS (
  SELECT vid, time, r.p AS pos, r.s AS spd, r.x AS xway, r.g AS seg,
         lag(time) OVER w AS pt, lag(r.p) OVER w AS pp, lag(r.x) OVER w AS px
  FROM k WINDOW w AS (PARTITION BY vid ORDER BY time)
), m AS (
  SELECT *, abs(pos - pp) / (time - pt) * 2.236936 AS implied FROM l
  WHERE time - pt BETWEEN 1 AND 30 AND xway = px
)
SELECT vid, time, xway, seg, spd, implied FROM m WHERE abs(spd - implied) > 20
"""
