"""Raw report files as text: the input format of the classic three-report job.

A report file is plain text, one report per line, eight comma-separated
integers, no header.  ``read_report_text`` reads any number of such files
(a file, a folder or a glob) into the raw-line shape the validators take:
line_id, file_name, line_no, line.

Line numbers are exact even when Spark splits a large file across tasks.  Each task numbers its
lines as it stores them, and the lines before a split are summed up from one small row per
split.  Those rows go to the text, which is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.sources.tables import stored

MOST_SENT = 1_000_000  # splits whose rows every executor may be sent, some hundred MB


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of report text files: line_id (unique), file_name, line_no, line.

    The lines are stored with their ids first.  Spark may split the files in another way each
    time it reads them, as that depends on the number of executors.
    """
    # Lines end at "\n" only: a carriage return stays part of the line (and
    # makes it invalid), exactly as in the stored raw-line tables.
    raw = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    ), "text-lines")
    splits = raw.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id"))
    before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = stored(splits.select("file_name", "split", "first_id", F.coalesce(before, F.lit(0)).alias("before")), "text-splits")
    if starts.count() <= MOST_SENT:
        starts = F.broadcast(starts)
    return raw.join(starts, ["file_name", "split"]).select(
        "line_id",
        "file_name",
        (F.col("before") + F.col("line_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "line",
    )
