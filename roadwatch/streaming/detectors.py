"""Streaming detectors: the batch definitions under event-time watermarks.

Each ``start_*`` function takes a streaming DataFrame of typed reports (or of
raw lines), starts one Structured Streaming query with its own checkpoint,
and returns the ``StreamingQuery``.  The detectors are the very functions the
batch reports use; on a streaming frame they add their watermark:

* speed fines -- stateless, every report is judged as it arrives;
* accidents -- sliding 120 s / 30 s windows, watermark delay 0 s, so a window
  closes as soon as a newer report is past its end and refuses later ones;
* average speed -- see ``revisions``, which follows sessions with a state of its own.

File sinks are exactly-once: each micro-batch's files are committed in the
sink's metadata log together with the checkpoint, so a restart neither loses
nor repeats rows.  ``foreachBatch`` sinks write per-batch folders keyed by
batch id (overwritten on replay) or upsert by key, which makes a replayed batch
harmless.

Finite inputs: Spark keeps the last windows open when the input stops.
``end_of_input_reports`` gives the marker rows a finite feed appends last --
reports far in the future, from no vehicle and outside every section, which
move the watermark past every real window without producing output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.time import EVENT_TIME, event_time, to_seconds
from roadwatch.operators import accidents as acc
from roadwatch.operators import radar
from roadwatch.schema import CAR_REPORT_SCHEMA, REPORT_FIELDS, REPORT_LINE_SCHEMA, REPORT_OUTPUTS
from roadwatch.sources import lines as lns

# Event time of the end-of-input markers: far past any report.
END_OF_INPUT_TIME = 2_000_000_000
MARKER_VID = -1
STATS_DELAY_S = 60
DEDUP_DELAY_S = 1800
_ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"


def read_report_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Typed reports arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(CAR_REPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Raw report lines arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(REPORT_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def end_of_input_reports(spark: SparkSession, step: int = 0) -> DataFrame:
    """One marker report; feed markers with ``step`` 0 and 1 as the last two batches."""
    row = dict(time=END_OF_INPUT_TIME + step, vid=MARKER_VID, spd=0, xway=-1, lane=-1,
               dir=0, seg=-1, pos=-1, recv_time=END_OF_INPUT_TIME + step)
    return spark.createDataFrame([tuple(row[c] for c in CAR_REPORT_SCHEMA.names)],
                                 CAR_REPORT_SCHEMA)


def end_of_input_line(step: int = 0) -> str:
    """The raw-line form of the marker report."""
    return f"{END_OF_INPUT_TIME + step},{MARKER_VID},0,-1,-1,0,-1,-1"


@contextmanager
def exact_lateness(spark: SparkSession) -> Iterator[None]:
    """Judge late rows against the watermark in force when their batch starts.

    By default Spark filters late rows with the previous batch's watermark
    (so that chained stateful operators agree); the detectors have a single
    stateful step and use the current one, so a closed window never takes a
    row.  A query copies the session's settings when it starts, so the setting
    is put back right after the start.
    """
    before = spark.conf.get(_ALLOW_MULTIPLE, None)
    spark.conf.set(_ALLOW_MULTIPLE, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ALLOW_MULTIPLE)
        else:
            spark.conf.set(_ALLOW_MULTIPLE, before)


def append_parquet(
    df: DataFrame, folder: str, checkpoint: str, trigger: dict | None, parts: list[str] | None = None
) -> StreamingQuery:
    """Start a query that appends ``df`` to a Parquet folder, split by the columns ``parts``, each row once."""
    with exact_lateness(df.sparkSession):
        return (
            df.writeStream.format("parquet")
            .partitionBy(*(parts or []))
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def csv_sink(df: DataFrame, out_dir: str, report: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a query that appends ``df`` to the CSV folder of a report, each row once."""
    folder = f"{out_dir.rstrip('/')}/{REPORT_OUTPUTS[report][0]}"
    columns = [f.name for f in REPORT_OUTPUTS[report][1].fields]
    with exact_lateness(df.sparkSession):
        return (
            df.select(*columns)
            .writeStream.format("csv")
            .option("header", "false")
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )


def start_speed_fines(
    reports: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every speeding report to ``out_dir``/speedfines.csv as it arrives."""
    return csv_sink(radar.speed_fines(reports), out_dir, "speedfines", checkpoint,
                     trigger or {"availableNow": True})


def start_accidents(
    reports: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    delay_s: int = acc.STREAM_DELAY_S,
) -> StreamingQuery:
    """Append each accident alert to ``out_dir``/accidents.csv when its window closes."""
    return csv_sink(acc.accidents(reports, delay_s=delay_s), out_dir, "accidents", checkpoint,
                     trigger or {"availableNow": True})


def segment_minute_stats_stream(reports: DataFrame, delay_s: int = STATS_DELAY_S) -> DataFrame:
    """Per (xway, dir, seg, minute): reports, distinct vehicles, mean speed; final at close."""
    df = reports.withColumn(EVENT_TIME, event_time("time")).withWatermark(
        EVENT_TIME, f"{delay_s} seconds"
    )
    win = F.window(EVENT_TIME, "60 seconds").alias("minute")
    return df.groupBy("xway", "dir", "seg", win).agg(
        F.count(F.lit(1)).alias("reports"),
        # The set of vehicle ids of one segment-minute is small; its size is
        # the exact distinct count, which streaming aggregation cannot plan.
        F.size(F.collect_set("vid")).cast("bigint").alias("vehicles"),
        F.avg("spd").alias("avg_spd"),
    ).select(
        "xway", "dir", "seg", to_seconds(F.col("minute.start")).alias("minute_start"),
        "reports", "vehicles", "avg_spd",
    )


def start_segment_minute_stats(
    reports: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each closed segment-minute to a Parquet folder ``out_dir``/segment_minute_stats."""
    folder = f"{out_dir.rstrip('/')}/segment_minute_stats"
    return append_parquet(segment_minute_stats_stream(reports), folder, checkpoint, trigger)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def start_line_validation(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate raw lines as files arrive: typed reports and rejects, each row once.

    One pass over a micro-batch judges its lines and appends them to ``out_dir``/lines, which
    holds reports and rejects in folders of their own.
    """
    judged = lns.judged_fields(lines, ["line_id", "file_name", "line_no"])
    output = F.when(F.col("verdict") == lns.VERDICT_OK, F.lit("reports")).otherwise(F.lit("rejects"))
    folder = f"{out_dir.rstrip('/')}/lines"
    return append_parquet(judged.withColumn("output", output), folder, checkpoint, trigger, ["output"])


def read_validated(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Everything ``start_line_validation`` wrote to ``reports`` or ``rejects``."""
    columns = {"reports": ["line_id", "file_name", *REPORT_FIELDS],
               "rejects": ["line_id", "file_name", "line_no", "line", "verdict"]}
    lines = spark.read.parquet(f"{out_dir.rstrip('/')}/lines")
    return lines.where(F.col("output") == name).select(*columns[name])


def typed_report_stream(lines: DataFrame) -> DataFrame:
    """The valid lines of a raw-line stream as typed reports (no receive time)."""
    return lns.typed_fields(lns.judge_lines(lines), [])


def rejects_stream(lines: DataFrame) -> DataFrame:
    return lns.rejects(lns.judge_lines(lines))
