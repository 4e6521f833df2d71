"""Accident reporter and the views that explain and summarise its alerts.

The detector slides a 120 s window every 30 s over each vehicle's reports and
raises an alert for a window holding exactly four reports from one position.
Windows are grouped by (vid, window), so the hash exchange spreads even the
shared default vehicle id over many tasks, and the partial aggregate before
the exchange keeps one fixed-size buffer per (vid, window) per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.chunks import CHUNK_S, dealt, with_look_ahead
from roadwatch.functions.time import floor_div
from roadwatch.sources.tables import stored_keys

WINDOW_S = 120
SLIDE_S = 30
STOP_REPORTS = 4
STRETCH = 4  # successive windows of a vehicle that one task counts
# Event-time delay of the streaming detector: a window closes as soon as the
# newest report is past its end.
STREAM_DELAY_S = 0


def stop_candidates(reports: DataFrame) -> DataFrame:
    """The columns the accident reporter reads: time, vid, xway, seg, dir, pos, spd.

    Every report is a candidate; speed is carried but not tested.
    """
    return reports.select("time", "vid", "xway", "seg", "dir", "pos", "spd")


def accidents(
    reports: DataFrame,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    count: int = STOP_REPORTS,
    delay_s: int = STREAM_DELAY_S,
) -> DataFrame:
    """One alert per (vid, window) holding exactly ``count`` reports at one position.

    Columns: time1, time2, vid, xway, seg, dir, pos.  A stop of n reports 30 s
    apart gives n - 3 alerts; the same four reports may fill up to four
    windows and give identical rows, which are all kept.  On a streaming
    frame the windows close under an event-time watermark of ``delay_s``.
    """
    if reports.isStreaming:
        from roadwatch.streaming.open_windows import accidents_stream

        return accidents_stream(reports, size_s, slide_s, count, delay_s)
    return _batch_accidents(reports, size_s, slide_s, count)


def window_index(time: str, size_s: int, slide_s: int):
    """Explode each report into the integer indices k of its windows [k*slide, k*slide+size)."""
    per_row = -(-size_s // slide_s)
    windows = F.transform(
        F.sequence(F.lit(0), F.lit(per_row - 1)),
        lambda j: F.floor(F.col(time) / slide_s).cast("long") - j,
    )
    if size_s % slide_s:  # the earliest of them may end before the report
        windows = F.filter(windows, lambda k: k * slide_s + size_s > F.col(time))
    return F.explode(windows)


def _batch_accidents(reports, size_s, slide_s, count) -> DataFrame:
    # Window statistics on an integer window index are plain hash aggregates
    # (fast to sort, combined map-side).  The first report's attributes are
    # then looked up only for the alert windows: the first report is at
    # (vid, time1) and, as all four share it, at the window's position.
    # The alert side is small, so AQE broadcasts it at run time.
    #
    # Only a vehicle with ``count`` reports at one position can raise an
    # alert, so windows are built for those vehicles alone -- with all of
    # their reports, as every report counts towards a window.  Moving traffic
    # never reaches the window expansion.  This is judged hour by hour, so the
    # shared vehicle id 0 spreads over many tasks: a window that goes on into
    # the next hour counts for the hour of its first report, and the reports of
    # both hours are kept.  The stopping vehicles are few, so the other reports
    # are dropped where they are read.
    stoppers = (
        with_look_ahead(reports.select("vid", "pos", "time"), size_s)
        .groupBy("vid", "pos", "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(count))
        .select("vid", F.explode(F.array(F.col("chunk"), F.col("chunk") + 1)).alias("chunk"))
        .distinct()
    )
    reports = reports.withColumn("chunk", floor_div("time", CHUNK_S)).join(
        stored_keys(stoppers, "stopping-vehicle-hours"), ["vid", "chunk"], "left_semi"
    )
    per_window = (
        reports.select("vid", "time", "pos", window_index("time", size_s, slide_s).alias("k"))
        .groupBy("vid", "k")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("time").alias("time1"),
            F.max("time").alias("time2"),
            F.min("pos").alias("pos"),
            F.max("pos").alias("max_pos"),
        )
        .where((F.col("n") == F.lit(count)) & (F.col("pos") == F.col("max_pos")))
        .select("vid", "k", "time1", "time2", "pos")
    )
    at_first = reports.select(
        "vid", F.col("time").alias("time1"), "pos", F.struct("xway", "seg", "dir").alias("a")
    )
    return (
        per_window.join(at_first, ["vid", "time1", "pos"])
        .groupBy("vid", "k", "time1", "time2", "pos")
        .agg(F.min("a").alias("a"))
        .select(
            "time1", "time2", "vid", F.col("a.xway").alias("xway"), F.col("a.seg").alias("seg"),
            F.col("a.dir").alias("dir"), "pos",
        )
    )


def sliding_window_counts(
    reports: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Every non-empty (vid, window) with its report count and distinct positions.

    Windows are dealt to tasks by vehicle and stretch of successive windows.  Reports are moved
    once, before they are repeated for each of their windows, and only those near the end of a
    stretch go to two tasks.
    """
    last = F.floor(F.col("time") / slide_s).cast("long")
    first = last - (-(-size_s // slide_s) - 1)
    stretches = F.sequence(F.floor(first / STRETCH).cast("long"), F.floor(last / STRETCH).cast("long"))
    moved = dealt(reports.select("vid", "time", "pos", F.explode(stretches).alias("stretch")),
                  ["vid", "stretch"], reports.count())
    windows = moved.select("*", window_index("time", size_s, slide_s).alias("k")).where(
        F.floor(F.col("k") / STRETCH) == F.col("stretch"))
    return windows.groupBy("vid", "stretch", "k").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("pos").alias("positions"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ).select(
        "vid",
        (F.col("k") * slide_s).cast("int").alias("window_start"),
        (F.col("k") * slide_s + size_s).cast("int").alias("window_end"),
        "reports",
        "positions",
        "first_time",
        "last_time",
    )


def accident_hotspots(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct stopped vehicles per (xway, dir, seg), most alerts first."""
    return (
        alerts.groupBy("xway", "dir", "seg")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_distinct("vid").alias("vehicles"),
            F.min("time1").alias("first_time"),
            F.max("time2").alias("last_time"),
        )
        .orderBy(F.desc("alerts"), "xway", "dir", "seg")
    )


def accident_incidents(alerts: DataFrame) -> DataFrame:
    """Merge alerts of one (vid, pos) whose [time1, time2] overlap or touch.

    Interval merging per (vid, pos): ordered by time1, an alert opens a new
    incident when it starts after every earlier alert has ended.  Alerts of
    one (vid, pos) are few, so the window partitions stay small.
    """
    w = Window.partitionBy("vid", "pos").orderBy("time1", "time2")
    reach = F.max("time2").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = alerts.withColumn(
        "opens", F.when(reach.isNull() | (F.col("time1") > reach), 1).otherwise(0)
    ).withColumn("incident", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy("vid", "pos", "incident").agg(
        F.min(F.struct("time1", "xway", "seg", "dir")).alias("first"),
        F.min("time1").alias("start_time"),
        F.max("time2").alias("end_time"),
        F.count(F.lit(1)).alias("alerts"),
    ).select(
        "vid",
        "pos",
        F.col("first.xway").alias("xway"),
        F.col("first.seg").alias("seg"),
        F.col("first.dir").alias("dir"),
        "start_time",
        "end_time",
        "alerts",
    )


# DuckDB statement of the accident alerts: every report joins the four windows
# k = floor(time / 30) - j, j = 0..3.
ACCIDENTS_SQL = """
WITH w AS (
  SELECT r.*, CAST(floor(r.time / 30.0) AS BIGINT) - j.k AS wk
  FROM car_reports r, range(4) AS j(k)
)
SELECT min(time) AS time1, max(time) AS time2, vid,
       min({'t': time, 'x': xway, 's': seg, 'd': dir}).x AS xway,
       min({'t': time, 'x': xway, 's': seg, 'd': dir}).s AS seg,
       min({'t': time, 'x': xway, 's': seg, 'd': dir}).d AS dir,
       min(pos) AS pos
FROM w
GROUP BY vid, wk
HAVING count(*) = 4 AND min(pos) = max(pos)
"""

SLIDING_WINDOW_COUNTS_SQL = """
WITH w AS (
  SELECT r.*, CAST(floor(r.time / 30.0) AS BIGINT) - j.k AS wk
  FROM car_reports r, range(4) AS j(k)
)
SELECT vid, CAST(wk * 30 AS INTEGER) AS window_start, CAST(wk * 30 + 120 AS INTEGER) AS window_end,
       count(*) AS reports, count(DISTINCT pos) AS positions,
       min(time) AS first_time, max(time) AS last_time
FROM w
GROUP BY vid, wk
"""

ACCIDENT_HOTSPOTS_SQL = "WITH a AS (" + ACCIDENTS_SQL + ")" + """
SELECT xway, dir, seg, count(*) AS alerts, count(DISTINCT vid) AS vehicles,
       min(time1) AS first_time, max(time2) AS last_time
FROM a GROUP BY xway, dir, seg
"""

ACCIDENT_INCIDENTS_SQL = "WITH a AS (" + ACCIDENTS_SQL + ")," + """
f AS (
  SELECT *, CASE WHEN max(time2) OVER (PARTITION BY vid, pos ORDER BY time1, time2
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= time1
                 THEN 0 ELSE 1 END AS opens
  FROM a
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, pos ORDER BY time1, time2
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
  FROM f
)
SELECT vid, pos,
       min({'t': time1, 'x': xway, 's': seg, 'd': dir}).x AS xway,
       min({'t': time1, 'x': xway, 's': seg, 'd': dir}).s AS seg,
       min({'t': time1, 'x': xway, 's': seg, 'd': dir}).d AS dir,
       min(time1) AS start_time, max(time2) AS end_time, count(*) AS alerts
FROM g GROUP BY vid, pos, incident
"""
