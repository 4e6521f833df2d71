"""Traffic jams: slow stretches of road that hang together in space and time.

A cell is one segment of a carriageway in one minute.  It is slow when the mean
reported speed is below a limit, and slow cells touch when they are neighbours
along the road in the same minute, or follow each other in the same segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.components import connected_components
from roadwatch.functions.time import floor_div
from roadwatch.sources.tables import stored

SLOW_MPH = 40
DAY_MIN = 1440


def traffic_jams(reports: DataFrame, slow_mph: int = SLOW_MPH) -> DataFrame:
    """One row per jam: where and when it began, how far it spread, its cells and reports.

    Reports without a speed are left out.  A lone slow cell is a jam too.  Reports shrink
    to one row per slow cell first.  Minutes in a row form a spell of a segment, cut at
    midnight so that no task orders a segment's whole history; only spells are linked.
    """
    place = ["xway", "dir", "seg"]
    cells = (
        reports.where(F.col("spd").isNotNull())
        .groupBy(*place, floor_div("time", 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("spd").alias("speeds"))
        .where(F.col("speeds") < F.col("reports") * slow_mph)
        .select(*place, "minute", "reports", F.monotonically_increasing_id().alias("cell"))
    )
    in_day = Window.partitionBy(*place, floor_div("minute", DAY_MIN)).orderBy("minute")
    follows = F.lag("minute").over(in_day) == F.col("minute") - 1
    first = F.when(~F.coalesce(follows, F.lit(False)), F.col("cell"))
    cells = stored(cells, "slow-cells").withColumn("first", first)
    cells = stored(cells.withColumn("spell", F.last("first", ignorenulls=True).over(in_day)).drop("first", "cell"), "spells")

    up_road = cells.select("xway", "dir", (F.col("seg") - 1).alias("seg"), "minute", F.col("spell").alias("other"))
    past_midnight = cells.where(F.pmod("minute", F.lit(DAY_MIN)) == 0).select(
        *place, (F.col("minute") - 1).alias("minute"), F.col("spell").alias("other"))
    touching = cells.join(up_road.union(past_midnight), [*place, "minute"])
    jams = connected_components(touching.select(F.col("spell").alias("a"), F.col("other").alias("b")))
    start = F.min(F.struct("minute", "seg"))
    return (
        cells.join(jams.withColumnRenamed("id", "spell"), "spell", "left")
        .groupBy("xway", "dir", F.coalesce("component", "spell").alias("jam"))
        .agg(start.alias("start"), F.max("minute").alias("end_minute"), F.min("seg").alias("first_seg"),
             F.max("seg").alias("last_seg"), F.count(F.lit(1)).alias("cells"), F.sum("reports").alias("reports"))
        .select("xway", "dir", F.col("start.minute").alias("start_minute"), F.col("start.seg").alias("start_seg"),
                "end_minute", "first_seg", "last_seg", "cells", "reports")
    )
