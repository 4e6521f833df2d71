"""Traffic figures for any period from small stored summaries, without rereading reports.

There is one summary for every road, direction and quarter of an hour: the number of reports,
a HyperLogLog sketch of the vehicles and a KLL sketch of the speeds.  All three can be merged,
and none grows with the reports it covers.

The store is a folder with one Parquet folder for every delivery.  It holds the new summaries of
the quarters that the delivery has reports of; the latest summary of a quarter is in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_div, hour_of
from roadwatch.plans.corrections import finished_deliveries

QUARTER_S = 900
LOG_REGISTERS = 14  # a standard error of 0.8 % in the number of vehicles
SPEED_DETAIL = 2000  # ranks of speeds are right to about 0.3 %
PERCENTILE = 0.85
_KEY = ["xway", "dir", "quarter"]
_PARTS = ["reports", "with_speed", "vehicles", "speeds"]
_SUMMARIES = ("delivery int, xway int, dir int, quarter int, reports bigint, with_speed bigint, "
              "vehicles binary, speeds binary")


def summarise(reports: DataFrame) -> DataFrame:
    """One summary per xway, dir and quarter of an hour of event time."""
    return reports.groupBy("xway", "dir", floor_div("time", QUARTER_S).alias("quarter")).agg(
        F.count(F.lit(1)).alias("reports"), F.count("spd").alias("with_speed"),
        F.hll_sketch_agg("vid", LOG_REGISTERS).alias("vehicles"),
        F.kll_sketch_agg_bigint(F.col("spd").cast("bigint"), SPEED_DETAIL).alias("speeds"))


def _merged() -> dict[str, Column]:
    return {"reports": F.sum("reports"), "with_speed": F.sum("with_speed"),
            "vehicles": F.hll_union_agg("vehicles"), "speeds": F.kll_merge_agg_bigint("speeds", SPEED_DETAIL)}


def _figures() -> list[Column]:
    p85 = F.when(F.col("with_speed") > 0, F.kll_sketch_get_quantile_bigint("speeds", F.lit(PERCENTILE)))
    return [F.col("reports"), F.hll_sketch_estimate("vehicles").cast("double").alias("vehicles_est"),
            p85.cast("int").alias("p85")]


def read_summaries(spark: SparkSession, store_dir: str) -> DataFrame:
    """The summaries in force: xway, dir, quarter, reports, with_speed, vehicles, speeds."""
    folders = list(finished_deliveries(spark, store_dir.rstrip("/")).values())
    rows = spark.read.schema(_SUMMARIES).parquet(*folders) if folders else spark.createDataFrame([], _SUMMARIES)
    latest = rows.groupBy(*_KEY).agg(F.max_by(F.struct(*_PARTS), "delivery").alias("latest"))
    return latest.select(*_KEY, "latest.*")


def add_delivery(spark: SparkSession, reports: DataFrame, delivery: int, store_dir: str) -> None:
    """Merge the reports of one delivery into the summaries; one that the store has changes nothing.

    ``reports`` are those of this delivery alone.  Deliveries are added in rising order.
    """
    store_dir = store_dir.rstrip("/")
    if delivery in finished_deliveries(spark, store_dir):
        return
    new = summarise(reports)
    old = read_summaries(spark, store_dir).join(new.select(*_KEY), _KEY, "left_semi")
    merged = new.unionByName(old).groupBy(*_KEY).agg(*[c.alias(n) for n, c in _merged().items()])
    merged.select(F.lit(delivery).alias("delivery"), *_KEY, *_PARTS).write.parquet(
        f"{store_dir}/delivery-{delivery}-{uuid.uuid4().hex}")


def period_traffic(summaries: DataFrame, first_quarter: int, last_quarter: int) -> DataFrame:
    """Reports, vehicles and 85th-percentile speed of each xway and dir from one quarter through another."""
    inside = summaries.where(F.col("quarter").between(first_quarter, last_quarter))
    return inside.groupBy("xway", "dir").agg(*[c.alias(n) for n, c in _merged().items()]).select("xway", "dir", *_figures())


def every_period_traffic(summaries: DataFrame) -> DataFrame:
    """The same for every period that starts and ends in quarters with reports.

    Each period is the one that ends a quarter earlier with one more summary merged in.
    """
    firsts = summaries.select("xway", "dir", F.col("quarter").alias("first_quarter"))
    rows = summaries.join(firsts, ["xway", "dir"]).where("first_quarter <= quarter")
    so_far = Window.partitionBy("xway", "dir", "first_quarter").orderBy("quarter")
    keys = ["xway", "dir", "first_quarter", F.col("quarter").alias("last_quarter")]
    return rows.select(*keys, *[c.over(so_far).alias(n) for n, c in _merged().items()]).select(
        "xway", "dir", "first_quarter", "last_quarter", *_figures())


def any_period_traffic(spark: SparkSession, reports: DataFrame, store_dir: str) -> DataFrame:
    """Add every delivery that ``reports`` hold, by the hour received, and answer all periods."""
    arrived = hour_of("recv_time")
    hours = reports.select(arrived.alias("hour")).where("hour is not null").distinct().collect()
    for hour in sorted(r["hour"] for r in hours):
        add_delivery(spark, reports.where(arrived == hour), hour, store_dir)
    return every_period_traffic(read_summaries(spark, store_dir))
