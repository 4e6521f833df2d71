"""Traffic statistics over position reports.

All of these are single hash aggregations: Spark combines map-side before the
exchange, so a hot group (the shared default vehicle id, one busy segment)
costs one buffer per map task, not one row per report.  Exact distinct counts
plan as a two-level aggregate over (group, vid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import hour_of, minute_start
from roadwatch.operators.radar import SPEED_LIMIT_MPH

# Relative standard deviation of the HyperLogLog++ sketch behind the cheap
# distinct-vehicle estimate; 1% keeps every estimate well inside 5%.
APPROX_DISTINCT_LOG_REGISTERS = 14
# Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _speeding(limit: int):
    return F.count(F.when(F.col("spd") > F.lit(limit), 1))


def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Reports, distinct vehicles and mean speed per (xway, dir, seg, minute)."""
    return reports.groupBy("xway", "dir", "seg", minute_start("time").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vid").alias("vehicles"),
        F.avg("spd").alias("avg_spd"),
    )


def hourly_volume(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports, vehicles and share above the limit per (xway, dir, hour)."""
    return (
        reports.groupBy("xway", "dir", hour_of("time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("vid").alias("vehicles"),
            _speeding(limit).alias("speeding"),
        )
        .withColumn("speeding_share", F.col("speeding") / F.col("reports"))
    )


def approx_distinct_vehicles_hourly(
    reports: DataFrame, log_registers: int = APPROX_DISTINCT_LOG_REGISTERS
) -> DataFrame:
    """Estimated distinct vehicles per (xway, seg, hour) from a HyperLogLog sketch."""
    return reports.groupBy("xway", "seg", hour_of("time").alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vid", log_registers)).cast("double").alias("vehicles_est")
    )


def segment_speed_percentiles(
    reports: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Median and 85th-percentile reported speed per (xway, dir, seg)."""
    p = F.percentile_approx("spd", [0.5, 0.85], accuracy)
    return (
        reports.where(F.col("spd").isNotNull())
        .groupBy("xway", "dir", "seg")
        .agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
        .select(
            "xway",
            "dir",
            "seg",
            "n",
            F.col("p").getItem(0).cast("int").alias("p50"),
            F.col("p").getItem(1).cast("int").alias("p85"),
        )
    )


def lane_usage(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports, vehicles and speeding reports per (xway, lane); null lane is its own group."""
    return reports.groupBy("xway", "lane").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vid").alias("vehicles"),
        _speeding(limit).alias("speeding"),
    )


def vehicle_speed_profile(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One line per vehicle: volume, first and last sighting, speeds and highways."""
    return reports.groupBy("vid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("spd").alias("max_spd"),
        F.avg("spd").alias("mean_spd"),
        _speeding(limit).alias("speeding"),
        F.count_distinct("xway").alias("highways"),
    )


# DuckDB statements over the ``car_reports`` view.
SEGMENT_MINUTE_STATS_SQL = """
SELECT xway, dir, seg, CAST(60 * floor(time / 60) AS INTEGER) AS minute_start,
       count(*) AS reports, count(DISTINCT vid) AS vehicles, avg(spd) AS avg_spd
FROM car_reports GROUP BY ALL
"""

HOURLY_VOLUME_SQL = """
SELECT xway, dir, CAST(floor(time / 3600) AS INTEGER) AS hour,
       count(*) AS reports, count(DISTINCT vid) AS vehicles,
       count(*) FILTER (WHERE spd > 90) AS speeding,
       (count(*) FILTER (WHERE spd > 90)) / count(*) AS speeding_share
FROM car_reports GROUP BY ALL
"""

LANE_USAGE_SQL = """
SELECT xway, lane, count(*) AS reports, count(DISTINCT vid) AS vehicles,
       count(*) FILTER (WHERE spd > 90) AS speeding
FROM car_reports GROUP BY ALL
"""

VEHICLE_SPEED_PROFILE_SQL = """
SELECT vid, count(*) AS reports, min(time) AS first_time, max(time) AS last_time,
       max(spd) AS max_spd, avg(spd) AS mean_spd,
       count(*) FILTER (WHERE spd > 90) AS speeding, count(DISTINCT xway) AS highways
FROM car_reports GROUP BY vid
"""
