"""Readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per table: ``car_reports`` (typed
position reports with their receive time), ``report_lines`` (raw report files,
one row per text line) and ``control_sections`` (average-speed enforcement
sections).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import (
    CAR_REPORT_SCHEMA,
    CONTROL_SECTION_SCHEMA,
    REPORT_LINE_SCHEMA,
)
from roadwatch.session import new_work_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def car_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position reports; the largest table."""
    return spark.read.schema(CAR_REPORT_SCHEMA).parquet(table_path(data_dir, "car_reports"))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report files, one row per line, keyed by ``line_id``."""
    return spark.read.schema(REPORT_LINE_SCHEMA).parquet(table_path(data_dir, "report_lines"))


def control_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed enforcement sections; a small, fixed table."""
    return spark.read.schema(CONTROL_SECTION_SCHEMA).parquet(
        table_path(data_dir, "control_sections")
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    A table used twice is computed once, and a lost executor costs a re-read only.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


MAX_BROADCAST_ROWS = 1_000_000


def stored_keys(keys: DataFrame, purpose: str) -> DataFrame:
    """Store the keys of the rows to keep; few of them go to every task, so that the rows need not move."""
    keys = stored(keys, purpose)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys
