"""Average-speed control over a road section (segments 52 to 56 by default).

Reports inside the section are cut into per-vehicle sessions at gaps of more
than 30 s.  For each session the control needs the entry report, the exit
report, whether the middle segments were seen, and the positions used for the
distance -- all of them mergeable aggregates (struct ``min``/``max`` for
first/last, ``bool_or`` for coverage), so no session is ever materialised as a
list.

Batch plan: reports are first pre-aggregated per (vid, time, dir, seg); the
session windows then run over those rows.  The pre-aggregation spreads a hot
vehicle id (the shared default id) over many tasks by time, and bounds what
the per-vehicle session step sees by the number of distinct seconds instead
of the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.chunks import with_session_start
from roadwatch.functions.time import hour_of
from roadwatch.schema import AVG_SPEED_FINE_COLUMNS

FIRST_SEG = 52
LAST_SEG = 56
LIMIT_MPH = 60
GAP_S = 30
LATENESS_S = 60
# Metres per second -> miles per hour, the factor the control has always used.
MPS_TO_MPH = 2.236936
# Largest number of control sections broadcast to every task.
MAX_BROADCAST_SECTIONS = 100_000

_REPORT = ["time", "xway", "dir", "seg", "pos"]


def _rec() -> Column:
    # Ordering of "first" and "last": time, then (xway, dir, seg, pos).
    return F.struct(*_REPORT)


def _eastbound() -> Column:
    return F.col("dir") == 0


def _row_aggs(a: Column, b: Column, middle: str) -> list[Column]:
    """Session aggregates over raw report rows.

    ``a``/``b`` are the entry and exit segments for eastbound traffic (and the
    other way round westbound).  ``middle`` is ``"directional"`` for the
    classic 52..56 rule or ``"every"`` for "each inner segment seen".
    """
    east, west = _eastbound(), ~_eastbound()
    seg = F.col("seg")
    aggs = [
        F.count(F.lit(1)).alias("reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(F.when(seg == a, _rec())).alias("first_a"),
        F.min(F.when(seg == b, _rec())).alias("first_b"),
        F.max(F.when(east & (seg == b), _rec())).alias("last_east_b"),
        F.max(F.when(west & (seg == a), _rec())).alias("last_west_a"),
        F.max(F.when((east & (seg == b)) | (west & (seg == a)), _rec())).alias("exit"),
    ]
    if middle == "directional":
        aggs += [
            F.bool_or(seg == a + 2).alias("mid_center"),
            F.bool_or((east & (seg == a + 1)) | (west & (seg == b - 1))).alias("mid_near"),
            F.bool_or((east & (seg == b - 1)) | (west & (seg == a + 1))).alias("mid_far"),
        ]
    else:
        aggs.append(F.collect_set(F.when((seg > a) & (seg < b), seg)).alias("inner_segs"))
    return aggs


def _merge_aggs(middle: str) -> list[Column]:
    """The same aggregates over pre-aggregated rows."""
    aggs = [
        F.sum("reports").alias("reports"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("first_a").alias("first_a"),
        F.min("first_b").alias("first_b"),
        F.max("last_east_b").alias("last_east_b"),
        F.max("last_west_a").alias("last_west_a"),
        F.max("exit").alias("exit"),
        F.collect_set("dir").alias("dirs"),
        F.collect_set("seg").alias("segs"),
    ]
    if middle == "directional":
        aggs += [F.bool_or(c).alias(c) for c in ("mid_center", "mid_near", "mid_far")]
    else:
        aggs.append(F.array_distinct(F.flatten(F.collect_list("inner_segs"))).alias("inner_segs"))
    return aggs


def _derive(df: DataFrame, a: Column, b: Column, middle: str) -> DataFrame:
    """Entry time, exit, coverage, distance and average speed of each session."""
    entry_east = F.when(F.col("first_a.dir") == 0, F.col("first_a.time"))
    entry_west = F.when(F.col("first_b.dir") != 0, F.col("first_b.time"))
    if middle == "directional":
        has_middle = F.col("mid_center") & F.col("mid_near") & F.col("mid_far")
    else:
        has_middle = F.size("inner_segs") == (b - a - 1)
    time1 = F.greatest(entry_east, entry_west)
    time2 = F.col("exit.time")
    dist = F.coalesce(F.col("last_east_b.pos"), F.col("first_b.pos"), F.lit(0)) - F.coalesce(
        F.col("last_west_a.pos"), F.col("first_a.pos"), F.lit(0)
    )
    return (
        df.withColumn("time1", time1)
        .withColumn("time2", time2)
        .withColumn("has_entry", F.col("time1").isNotNull())
        .withColumn("has_exit", F.col("exit").isNotNull())
        .withColumn("has_middle", F.coalesce(has_middle, F.lit(False)))
        .withColumn("covered", F.col("has_entry") & F.col("has_exit") & F.col("has_middle"))
        .withColumn("elapsed_ok", F.col("covered") & (F.col("time2") != F.col("time1")))
        .withColumn("dist", dist.cast("int"))
        .withColumn("avg_spd", average_speed_mph())
    )


def average_speed_mph(dist: str = "dist", time1: str = "time1", time2: str = "time2") -> Column:
    """Integer m/s (truncating ``div``), times 2.236936, truncated to int.

    Null when no time elapsed.  The integer division before widening is part
    of the rule: 27 m/s gives 60 mph and 28 m/s gives 62 mph.
    """
    return F.expr(
        f"CAST(CASE WHEN {time2} <> {time1} "
        f"THEN ({dist} div ({time2} - {time1})) * CAST({MPS_TO_MPH} AS DOUBLE) END AS INT)"
    )


def _in_section(first_seg: int | Column, last_seg: int | Column) -> Column:
    return (F.col("seg") >= first_seg) & (F.col("seg") <= last_seg)


def section_session_members(
    reports: DataFrame, first_seg: int = FIRST_SEG, last_seg: int = LAST_SEG, gap_s: int = GAP_S
) -> DataFrame:
    """Every in-section report with the start of the session it belongs to."""
    inside = with_session_start(reports.where(_in_section(first_seg, last_seg)), ["vid"], gap_s)
    return inside.select("vid", "session_start", *[c for c in reports.columns if c != "vid"])


def section_session_stats(
    reports: DataFrame,
    first_seg: int = FIRST_SEG,
    last_seg: int = LAST_SEG,
    gap_s: int = GAP_S,
) -> DataFrame:
    """One row per (vid, session) of in-section reports with every control figure.

    Columns include session_start/session_end (seconds), reports, time1,
    time2, xway, dir, dist, avg_spd and the coverage flags.  Streams follow
    sessions by ``roadwatch.streaming.revisions`` instead.
    """
    a, b = first_seg, last_seg
    per_second = (
        reports.where(_in_section(a, b))
        .groupBy("vid", "time", "dir", "seg")
        .agg(*_row_aggs(a, b, "directional"))
    )
    sessions = with_session_start(per_second, ["vid"], gap_s).groupBy("vid", "session_start").agg(
        *_merge_aggs("directional")
    )
    return _derive(sessions, a, b, "directional").withColumn(
        "session_end", F.col("last_time") + gap_s
    )


def section_sessions(reports: DataFrame, **kw) -> DataFrame:
    """Sessions of in-section reports: reports, distinct directions and segments."""
    s = section_session_stats(reports, **kw)
    return s.select(
        "vid",
        "session_start",
        "session_end",
        "reports",
        F.size("dirs").cast("bigint").alias("directions"),
        F.size("segs").cast("bigint").alias("segments"),
    )


def section_coverage(reports: DataFrame, **kw) -> DataFrame:
    """Which average-speed conditions hold for each section session."""
    s = section_session_stats(reports, **kw)
    return s.select(
        "vid", "session_start", "has_entry", "has_exit", "has_middle", "covered", "elapsed_ok"
    )


def _speed_columns(s: DataFrame) -> DataFrame:
    return s.where(F.col("covered")).select(
        "vid",
        "time1",
        "time2",
        F.col("exit.xway").alias("xway"),
        F.col("exit.dir").alias("dir"),
        "dist",
        "avg_spd",
    )


def section_speeds(reports: DataFrame, **kw) -> DataFrame:
    """Average speed of every covered crossing, fined or not (null when no time elapsed)."""
    return _speed_columns(section_session_stats(reports, **kw))


def avg_speed_fines(reports: DataFrame, limit: int = LIMIT_MPH, **kw) -> DataFrame:
    """Fines for covered crossings with an average speed above ``limit`` mph.

    Columns: time1, time2, vid, xway, dir, avg_spd.
    """
    speeds = _speed_columns(section_session_stats(reports, **kw))
    return speeds.where(F.col("avg_spd") > F.lit(limit)).select(*AVG_SPEED_FINE_COLUMNS)


def section_travel_times(speeds: DataFrame, limit: int = LIMIT_MPH) -> DataFrame:
    """Crossings, mean and longest travel time and fines per (xway, dir, hour of entry)."""
    elapsed = F.col("time2") - F.col("time1")
    return speeds.groupBy("xway", "dir", hour_of("time1").alias("hour")).agg(
        F.count(F.lit(1)).alias("crossings"),
        F.avg(elapsed.cast("double")).alias("mean_seconds"),
        F.max(elapsed).cast("int").alias("max_seconds"),
        F.count(F.when(F.col("avg_spd") > F.lit(limit), 1)).alias("fined"),
    )


def _sections_for_join(sections: DataFrame) -> tuple[DataFrame, bool]:
    """Usable sections, and whether they are few enough to broadcast.

    The section table is configuration, but its size is still checked before
    it is shipped to every task; a larger table takes a shuffled equi-join on
    (xway, seg) instead.
    """
    usable = sections.where(F.col("first_seg") < F.col("last_seg")).select(
        "section_id", F.col("xway").alias("sec_xway"), "first_seg", "last_seg", "limit_mph"
    )
    n = usable.count()
    return usable, n <= MAX_BROADCAST_SECTIONS


def avg_speed_fines_all_sections(
    reports: DataFrame, sections: DataFrame, gap_s: int = GAP_S
) -> DataFrame:
    """Average-speed control for every configured section, each with its own limit.

    Sessions are formed per (section, vid) over the section's highway and
    segments; coverage needs a report in every inner segment.
    """
    usable, small = _sections_for_join(sections)
    if small:
        joined = reports.join(
            F.broadcast(usable),
            (reports["xway"] == usable["sec_xway"])
            & reports["seg"].between(usable["first_seg"], usable["last_seg"]),
        )
    else:
        per_seg = usable.withColumn("seg", F.explode(F.sequence("first_seg", "last_seg")))
        joined = reports.join(
            per_seg, (reports["xway"] == per_seg["sec_xway"]) & (reports["seg"] == per_seg["seg"])
        ).drop(per_seg["seg"])
    a, b = F.col("first_seg"), F.col("last_seg")
    keys = ["section_id", "first_seg", "last_seg", "limit_mph", "vid"]
    per_second = joined.groupBy(*keys, "time", "dir", "seg").agg(*_row_aggs(a, b, "every"))
    sessions = with_session_start(per_second, keys, gap_s).groupBy(
        *keys, "session_start"
    ).agg(*_merge_aggs("every"))
    out = _derive(sessions, a, b, "every")
    return out.where(
        F.col("covered") & (F.col("avg_spd") > F.col("limit_mph"))
    ).select(
        "section_id",
        "time1",
        "time2",
        "vid",
        F.col("exit.xway").alias("xway"),
        F.col("exit.dir").alias("dir"),
        "avg_spd",
        "limit_mph",
    )


# DuckDB statement of every section session of segments 52..56 with the
# control's figures; the views below select from it.
SECTION_SESSION_STATS_SQL = """
WITH r AS (SELECT * FROM car_reports WHERE seg BETWEEN 52 AND 56),
t AS (SELECT DISTINCT vid, time FROM r),
g AS (SELECT vid, time, CASE WHEN time - lag(time) OVER (PARTITION BY vid ORDER BY time) <= 30
                             THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT vid, time, sum(brk) OVER (PARTITION BY vid ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
      FROM g),
j AS (SELECT r.*, s.sid, {'t': time, 'x': xway, 'd': dir, 's': seg, 'p': pos} AS rec
      FROM r JOIN s USING (vid, time)),
k AS (
  SELECT vid, sid, min(time) AS session_start, max(time) + 30 AS session_end,
         count(*) AS reports, count(DISTINCT dir) AS directions, count(DISTINCT seg) AS segments,
         min(rec) FILTER (WHERE seg = 52) AS fa,
         min(rec) FILTER (WHERE seg = 56) AS fb,
         max(rec) FILTER (WHERE dir = 0 AND seg = 56) AS eb,
         max(rec) FILTER (WHERE dir <> 0 AND seg = 52) AS wa,
         max(rec) FILTER (WHERE (dir = 0 AND seg = 56) OR (dir <> 0 AND seg = 52)) AS ex,
         bool_or(seg = 54) AND bool_or((dir = 0 AND seg = 53) OR (dir <> 0 AND seg = 55))
           AND bool_or((dir = 0 AND seg = 55) OR (dir <> 0 AND seg = 53)) AS has_middle
  FROM j GROUP BY vid, sid
), d AS (
  SELECT *, CASE WHEN fa.d = 0 AND fb.d <> 0 THEN greatest(fa.t, fb.t)
                 WHEN fa.d = 0 THEN fa.t WHEN fb.d <> 0 THEN fb.t END AS time1,
         ex.t AS time2, ex.x AS xway, ex.d AS dir,
         coalesce(eb.p, fb.p, 0) - coalesce(wa.p, fa.p, 0) AS dist
  FROM k
)
SELECT *, time1 IS NOT NULL AS has_entry, ex IS NOT NULL AS has_exit,
       time1 IS NOT NULL AND ex IS NOT NULL AND has_middle AS covered,
       CAST(trunc((dist // nullif(time2 - time1, 0)) * 2.236936::DOUBLE) AS INTEGER) AS avg_spd
FROM d
"""

SECTION_SESSIONS_SQL = (
    "SELECT vid, session_start, session_end, reports, directions, segments FROM ("
    + SECTION_SESSION_STATS_SQL + ")"
)

SECTION_SESSION_MEMBERS_SQL = """
WITH inside AS (
  SELECT *, time - lag(time) OVER (PARTITION BY vid ORDER BY time) AS quiet
  FROM car_reports WHERE seg BETWEEN 52 AND 56
)
SELECT vid,
       max(CASE WHEN quiet IS NULL OR quiet > 30 THEN time END)
         OVER (PARTITION BY vid ORDER BY time) AS session_start,
       time, spd, xway, lane, dir, seg, pos, recv_time
FROM inside
"""

SECTION_COVERAGE_SQL = (
    "SELECT vid, session_start, has_entry, has_exit, has_middle, covered, "
    "covered AND time2 <> time1 AS elapsed_ok FROM (" + SECTION_SESSION_STATS_SQL + ")"
)

SECTION_SPEEDS_SQL = (
    "SELECT vid, time1, time2, xway, dir, dist, avg_spd FROM ("
    + SECTION_SESSION_STATS_SQL + ") WHERE covered"
)

AVG_SPEED_FINES_SQL = (
    "SELECT time1, time2, vid, xway, dir, avg_spd FROM ("
    + SECTION_SESSION_STATS_SQL + ") WHERE covered AND avg_spd > 60"
)

SECTION_TRAVEL_TIMES_SQL = (
    "SELECT xway, dir, CAST(floor(time1 / 3600) AS INTEGER) AS hour, count(*) AS crossings, "
    "avg(time2 - time1) AS mean_seconds, max(time2 - time1) AS max_seconds, "
    "count(*) FILTER (WHERE avg_spd > 60) AS fined FROM ("
    + SECTION_SESSION_STATS_SQL + ") WHERE covered GROUP BY ALL"
)

AVG_SPEED_FINES_ALL_SECTIONS_SQL = """
WITH r AS (
  SELECT c.section_id, c.first_seg AS a, c.last_seg AS b, c.limit_mph, r.*
  FROM car_reports r JOIN control_sections c
    ON r.xway = c.xway AND r.seg BETWEEN c.first_seg AND c.last_seg
  WHERE c.first_seg < c.last_seg
),
t AS (SELECT DISTINCT section_id, vid, time FROM r),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY section_id, vid ORDER BY time) <= 30
                     THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT section_id, vid, time,
             sum(brk) OVER (PARTITION BY section_id, vid ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
      FROM g),
j AS (SELECT r.*, s.sid, {'t': time, 'x': xway, 'd': dir, 's': seg, 'p': pos} AS rec
      FROM r JOIN s USING (section_id, vid, time)),
k AS (
  SELECT section_id, vid, sid, any_value(a) AS a, any_value(b) AS b, any_value(limit_mph) AS limit_mph,
         min(rec) FILTER (WHERE seg = a) AS fa,
         min(rec) FILTER (WHERE seg = b) AS fb,
         max(rec) FILTER (WHERE dir = 0 AND seg = b) AS eb,
         max(rec) FILTER (WHERE dir <> 0 AND seg = a) AS wa,
         max(rec) FILTER (WHERE (dir = 0 AND seg = b) OR (dir <> 0 AND seg = a)) AS ex,
         count(DISTINCT seg) FILTER (WHERE seg > a AND seg < b) AS inner_segs
  FROM j GROUP BY section_id, vid, sid
), d AS (
  SELECT *, CASE WHEN fa.d = 0 AND fb.d <> 0 THEN greatest(fa.t, fb.t)
                 WHEN fa.d = 0 THEN fa.t WHEN fb.d <> 0 THEN fb.t END AS time1,
         ex.t AS time2, coalesce(eb.p, fb.p, 0) - coalesce(wa.p, fa.p, 0) AS dist
  FROM k
), e AS (
  SELECT *, CAST(trunc((dist // nullif(time2 - time1, 0)) * 2.236936::DOUBLE) AS INTEGER) AS avg_spd
  FROM d WHERE time1 IS NOT NULL AND ex IS NOT NULL AND inner_segs = b - a - 1
)
SELECT section_id, time1, time2, vid, ex.x AS xway, ex.d AS dir, avg_spd, limit_mph
FROM e WHERE avg_spd > limit_mph
"""
