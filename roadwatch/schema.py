"""Schemas of the inputs and of the three enforcement reports.

Column order is part of each report's format: the CSV files carry no header,
so readers rely on the order given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()

# Fields of one position report, in the order of a raw report line.
REPORT_FIELDS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

# A typed report as it is landed from the feed: the eight fields plus the
# second the collector received it.
CAR_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, _INT, True) for name in REPORT_FIELDS + ["recv_time"]]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", _INT, True),
        T.StructField("line", T.StringType(), True),
    ]
)

CONTROL_SECTION_SCHEMA = T.StructType(
    [
        T.StructField("section_id", T.LongType(), True),
        T.StructField("xway", _INT, True),
        T.StructField("first_seg", _INT, True),
        T.StructField("last_seg", _INT, True),
        T.StructField("limit_mph", _INT, True),
        T.StructField("label", T.StringType(), True),
    ]
)


def _ints(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, _INT, True) for n in names])


SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]
ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]

SPEED_FINE_SCHEMA = _ints(SPEED_FINE_COLUMNS)
ACCIDENT_SCHEMA = _ints(ACCIDENT_COLUMNS)
AVG_SPEED_FINE_SCHEMA = _ints(AVG_SPEED_FINE_COLUMNS)

# Report name -> (output folder name, schema).  The folder names are the
# file names the enforcement reports are known by.
REPORT_OUTPUTS = {
    "speedfines": ("speedfines.csv", SPEED_FINE_SCHEMA),
    "accidents": ("accidents.csv", ACCIDENT_SCHEMA),
    "avgspeedfines": ("avgspeedfines.csv", AVG_SPEED_FINE_SCHEMA),
}

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), True),
        T.StructField("vid", _INT, True),
        T.StructField("time1", _INT, True),
        T.StructField("time2", _INT, True),
        T.StructField("xway", _INT, True),
        T.StructField("seg", _INT, True),
        T.StructField("dir", _INT, True),
        T.StructField("value", _INT, True),
    ]
)

# Rows of the loaded-lines table kept by idempotent file ingest: the verdict of
# every line, the raw text of invalid ones, the fields of valid ones.
LOADED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", _INT, True),
        T.StructField("verdict", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
    + [T.StructField(name, _INT, True) for name in REPORT_FIELDS]
    + [T.StructField("file_name", T.StringType(), True)]
)
