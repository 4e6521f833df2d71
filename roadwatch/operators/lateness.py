"""What arrival lateness costs the streaming detectors, computed from the history.

The live detectors see reports in receive order, one micro-batch per receive
minute (rows with 60m <= recv_time < 60m + 60).  After each batch the
watermark is the largest event time seen so far minus the detector's delay;
a report is refused by a window or session that the watermark in force at the
start of its batch has already closed.  These functions replay that rule over
a batch table, so the cost of a watermark delay can be measured on the whole
history without running the stream.

The per-batch watermarks are one row per receive minute -- the table grows
with the length of the history, not with traffic -- and are joined to the
reports by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators import accidents as acc
from roadwatch.operators import section as sec

BATCH_S = 60
LATE_REPORT_S = 60
MAX_BROADCAST_BATCHES = 5_000_000


def batch_watermarks(reports: DataFrame, delay_s: int, batch_s: int = BATCH_S) -> DataFrame:
    """(batch, watermark) for every receive batch; null before any report was seen."""
    per_batch = reports.groupBy(
        F.floor(F.col("recv_time") / batch_s).cast("long").alias("batch")
    ).agg(F.max("time").alias("max_time"))
    seen = F.max("max_time").over(
        Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_batch.select("batch", (seen - F.lit(delay_s)).alias("watermark"))


def with_watermark_at_arrival(
    reports: DataFrame, delay_s: int, batch_s: int = BATCH_S
) -> DataFrame:
    """Each report with the watermark in force when its receive batch started."""
    marks = batch_watermarks(reports, delay_s, batch_s)
    if marks.count() <= MAX_BROADCAST_BATCHES:
        marks = F.broadcast(marks)
    batch = F.floor(F.col("recv_time") / batch_s).cast("long")
    return reports.withColumn("batch", batch).join(marks, "batch", "left")


def accident_window_refusals(
    reports: DataFrame, delay_s: int = acc.STREAM_DELAY_S, size_s: int = acc.WINDOW_S,
    slide_s: int = acc.SLIDE_S,
) -> DataFrame:
    """(report, window) pairs in which a closed sliding window refused the report."""
    marked = with_watermark_at_arrival(reports, delay_s)
    pairs = marked.select("*", acc.window_index("time", size_s, slide_s).alias("k"))
    pairs = pairs.withColumn("window_end", F.col("k") * slide_s + size_s).drop("k")
    return pairs.where(F.col("window_end") <= F.col("watermark"))


def section_refusals(reports: DataFrame, lateness_s: int = sec.LATENESS_S,
                     gap_s: int = sec.GAP_S) -> DataFrame:
    """In-section reports dropped because their own session span had already closed."""
    marked = with_watermark_at_arrival(reports, lateness_s)
    return marked.where(
        F.col("seg").between(sec.FIRST_SEG, sec.LAST_SEG)
        & (F.col("time") + gap_s <= F.col("watermark"))
    )


def late_report_drops(reports: DataFrame) -> DataFrame:
    """Per streaming detector: refused reports and the reports at least 60 s late."""
    late = reports.where(F.col("recv_time") - F.col("time") >= LATE_REPORT_S).select(
        F.count(F.lit(1))
    ).scalar()
    accidents = accident_window_refusals(reports).select(
        F.lit("accidents").alias("detector"), F.count(F.lit(1)).alias("refused")
    )
    average = section_refusals(reports).select(
        F.lit("avgspeed").alias("detector"), F.count(F.lit(1)).alias("refused")
    )
    return accidents.unionByName(average).withColumn("late_reports", late)


def accidents_as_streamed(reports: DataFrame, delay_s: int = acc.STREAM_DELAY_S) -> DataFrame:
    """The alerts the live accident detector emits: the rule over accepted pairs only."""
    marked = with_watermark_at_arrival(reports, delay_s)
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(acc.WINDOW_S // acc.SLIDE_S - 1)),
        lambda j: (F.floor(F.col("time") / acc.SLIDE_S) - j) * acc.SLIDE_S + acc.WINDOW_S,
    )
    pairs = marked.select("*", F.explode(ends).alias("window_end")).where(
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))
    )
    stats = pairs.groupBy("vid", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("time", "xway", "seg", "dir")).alias("first"),
        F.max("time").alias("time2"),
        F.min("pos").alias("lo"),
        F.max("pos").alias("hi"),
    )
    return stats.where((F.col("n") == acc.STOP_REPORTS) & (F.col("lo") == F.col("hi"))).select(
        F.col("first.time").alias("time1"), "time2", "vid", F.col("first.xway").alias("xway"),
        F.col("first.seg").alias("seg"), F.col("first.dir").alias("dir"),
        F.col("lo").alias("pos"),
    )
