"""Warnings of stopped vehicles: for each report the nearest one ahead on the same road.

A stop is cut into whole hours, whole minutes and single seconds, so even one of a month takes
less than a thousand rows.  A report looks into its hour, its minute and its second.  Within
each of these and a stretch of road, one pass in the order of positions finds the nearest stop,
so the work grows with reports and stops and not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.chunks import dealt
from roadwatch.functions.time import floor_div, hour_of
from roadwatch.operators.movement import STOPPED_VEHICLE_RUNS_SQL, stopped_vehicle_runs
from roadwatch.sources.tables import stored, stored_keys

REACH = 26_400  # five segments
SPANS_S = (1, 60, 3600)
_TASK = ["xway", "dir", "stretch", "hour"]  # what one task sees of a road


def _parts(low: str, high: str, span: int) -> Column:
    """The parts of ``span`` seconds from second ``low`` up to, not including, ``high``."""
    numbers = F.sequence(floor_div(low, span), floor_div(high, span) - 1)
    found = F.when(F.col(low) < F.col(high), numbers).otherwise(F.array().cast("array<int>"))
    return F.transform(found, lambda n: F.struct(F.lit(span).alias("span"), n.alias("part")))


def with_time_parts(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Repeat each row for the parts (``span``, ``part``) that its seconds ``start`` to ``end`` consist of."""
    rows, parts = rows.withColumns({"_low": F.col(start), "_high": F.col(end) + 1}), []
    for k, span in enumerate(SPANS_S):
        low, high = f"_low{k}", f"_high{k}"
        if span == SPANS_S[-1]:
            parts.append(_parts("_low", "_high", span))
            break
        # The whole parts of the next longer span are left to it.
        longer = SPANS_S[k + 1]
        first, last = -floor_div(-F.col("_low"), longer) * longer, floor_div("_high", longer) * longer
        rows = rows.withColumns({low: F.when(first < last, first).otherwise(F.col("_high")),
                                 high: F.when(first < last, last).otherwise(F.col("_high"))})
        rows = rows.withColumn(f"_parts{k}", F.concat(_parts("_low", low, span), _parts(high, "_high", span)))
        rows = rows.withColumns({"_low": F.col(low), "_high": F.col(high)}).drop(low, high)
        parts.append(F.col(f"_parts{k}"))
    rows = rows.withColumn("_part", F.explode(F.concat(*parts)))
    return rows.select("*", "_part.*").drop("_low", "_high", "_part", *[f"_parts{k}" for k in range(len(SPANS_S))])


def stopped_vehicle_ahead(reports: DataFrame, reach: int = REACH) -> DataFrame:
    """The nearest stop at most ``reach`` ahead of each distinct report, while that stop lasts.

    Stops are those of :func:`stopped_vehicle_runs`.  Of equally near ones the smallest
    vehicle id counts, then the earliest start.  Reports with nothing ahead give no row.
    """
    behind = F.when(F.col("dir") == 0, -F.col("pos")).otherwise(F.col("pos"))  # falls in the direction of travel
    stretch = floor_div("behind", reach)
    stop = F.struct((-F.col("behind")).alias("place"), F.col("vid").alias("stopped_vid"),
                    F.col("start_time").alias("stopped_since"), F.col("pos").alias("stopped_pos"))
    stops = with_time_parts(stopped_vehicle_runs(reports).withColumn("behind", behind), "start_time", "end_time")
    stops = stops.withColumns({"stretch": F.explode(F.array(stretch, stretch + 1)),
                               "hour": hour_of(F.col("part") * F.col("span"))})
    stops = stored(stops.select(*_TASK, "span", "part", "behind", stop.alias("stop")), "stops")

    looking = reports.select("vid", "time", "xway", "dir", "pos", behind.alias("behind"), hour_of("time").alias("hour"))
    looking = looking.withColumn("stretch", stretch).join(
        stored_keys(stops.select(*_TASK).distinct(), "stopped-hours"), _TASK, "left_semi")

    # A report moves once.  It is repeated for its hour, minute and second where it has arrived.
    seen = dealt(looking.unionByName(stops, allowMissingColumns=True), _TASK, reports.count())
    spans = F.array(*[F.struct(F.lit(s).alias("span"), floor_div("time", s).alias("part")) for s in SPANS_S])
    at = F.when(F.col("stop").isNull(), spans).otherwise(F.array(F.struct("span", "part")))
    seen = seen.withColumn("at", F.explode(at)).drop("span", "part").select("*", "at.*").drop("at")
    passed = Window.partitionBy(*_TASK, "span", "part").orderBy("behind").rangeBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("nearest", F.min("stop").over(passed)).where("stop is null and nearest is not null")
    seen = seen.withColumn("distance", F.col("behind") + F.col("nearest.place")).where(F.col("distance") <= reach)
    best = F.min(F.struct("distance", "nearest.stopped_vid", "nearest.stopped_since", "nearest.stopped_pos")).alias("best")
    found = seen.groupBy(*_TASK, "vid", "time", "pos").agg(best)
    return found.select("vid", "time", "xway", "dir", "pos", "best.stopped_vid", "best.stopped_pos",
                        "best.stopped_since", "best.distance")


# DuckDB statement over the ``car_reports`` view: every report with every stop.
STOPPED_VEHICLE_AHEAD_SQL = f"""
WITH stops AS ({STOPPED_VEHICLE_RUNS_SQL}),
pairs AS (
  SELECT r.*, s.vid AS stopped_vid, s.pos AS stopped_pos, s.start_time AS stopped_since,
         CASE WHEN r.dir = 0 THEN s.pos - r.pos ELSE r.pos - s.pos END AS distance
  FROM (SELECT DISTINCT vid, time, xway, dir, pos FROM car_reports) r
  JOIN stops s ON r.xway = s.xway AND r.dir = s.dir AND r.time BETWEEN s.start_time AND s.end_time
)
SELECT * FROM pairs WHERE distance BETWEEN 1 AND 26400
QUALIFY row_number() OVER (PARTITION BY vid, time, xway, dir, pos
                           ORDER BY distance, stopped_vid, stopped_since) = 1
"""
