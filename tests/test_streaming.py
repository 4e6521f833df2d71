"""Streaming detectors on scripted micro-batches: watermarks, late rows, end of input.

Each batch is one Parquet file written by the test into a watched folder;
the query processes it before the next file arrives.
"""

from __future__ import annotations

from roadwatch.schema import REPORT_LINE_SCHEMA
from roadwatch.session import new_work_folder
from roadwatch.sources import paths
from roadwatch.streaming import detectors as sd

from .rows import reports, trip


def tick(t, seg=52, vid=900):
    return dict(time=t, vid=vid, seg=seg, pos=seg * 5280, spd=0)


def run_batches(spark, batches, start, pauses="true"):
    source = new_work_folder(spark, "test-stream-src")
    paths.make_dirs(spark, source)
    # Without pauses, no empty batch comes between those with reports.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", pauses)
    query = start(sd.read_report_stream(spark, source, files_per_batch=1))
    try:
        for rows in batches:
            reports(spark, rows).coalesce(1).write.mode("append").parquet(source)
            query.processAllAvailable()
    finally:
        query.stop()


def stopped(*times):
    return [dict(time=t, vid=10) for t in times]


EAST_TRIP = trip(20, 0, 274560, 900, 30)


def test_lines_are_validated_in_one_pass_across_a_restart(spark):
    # Made-up report lines, one of them damaged in each file.
    files = [["0,10,95,0,1,0,10,53000", "no report"], ["30,10,0,0,1,0,10,53000,", "30, 10,0,0,1,0,10,53000"]]
    source, out = new_work_folder(spark, "test-lines"), new_work_folder(spark, "test-validated")
    ck = new_work_folder(spark, "test-validated-ck")
    paths.make_dirs(spark, source)
    for i, lines in enumerate(files):
        rows = [(10 * i + k, f"file-{i}", k, line) for k, line in enumerate(lines)]
        spark.createDataFrame(rows, REPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = sd.start_line_validation(sd.read_line_stream(spark, source), out, ck)
        query.awaitTermination()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    got = sorted(tuple(r) for r in sd.read_validated(spark, out, "reports").collect())
    assert got == [(0, "file-0", 0, 10, 95, 0, 1, 0, 10, 53000), (10, "file-1", 30, 10, 0, 0, 1, 0, 10, 53000)]
    got = sorted(tuple(r) for r in sd.read_validated(spark, out, "rejects").collect())
    assert got == [(1, "file-0", 1, "no report", "invalid record"),
                   (11, "file-1", 1, "30, 10,0,0,1,0,10,53000", "invalid field")]
