"""A second chance for rejected report lines whose values are certain in spite of their faults.

Other separators, blanks and quotes around a field, digits of other scripts and decimals of
zero leave no doubt about a value.  Missing fields, surplus ones and values that are no
numbers stay rejected: nothing is guessed.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources import lines as lns
from roadwatch.sources import paths

_KEEP = ["line_id", "file_name", "line_no"]


@cache
def _other_digits() -> tuple[str, str]:
    """All decimal digits beyond ASCII, and the ASCII digits of the same values."""
    found = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(found), "".join(str(unicodedata.decimal(c)) for c in found)


def repaired(line: str | Column) -> Column:
    """The line with every fault mended that leaves its values certain."""
    def mend(field: Column) -> Column:
        bare = F.regexp_replace(field, r'\A[ \t\r"]+|[ \t\r"]+\z', "")
        return F.regexp_replace(F.translate(bare, *_other_digits()), r"\A([+-]?[0-9]+)\.0+\z", "$1")

    return F.array_join(F.transform(F.split(F.translate(line, ";", ","), ",", -1), mend), ",")


def _judged_again(lines: DataFrame) -> DataFrame:
    rejected = lns.judge_lines(lines).where(F.col("verdict") != lns.VERDICT_OK).drop("verdict")
    mended = rejected.withColumn("original", F.col("line")).withColumn("line", repaired("line"))
    judged = lns.judged_fields(mended, [*_KEEP, "original"])
    return judged.drop("line").withColumnRenamed("original", "line")


def repair_rejected_lines(spark: SparkSession, lines: DataFrame, table_dir: str) -> None:
    """Judge the rejected ones of ``lines`` again after repair, and add them to the table at ``table_dir``.

    The table holds each line once: its text as delivered, its new verdict, and its fields where
    that is ok.  Lines that it has already are left out, so a rerun, or a run after one
    that died halfway, adds only what is missing.
    """
    judged = _judged_again(lines)
    if paths.exists(spark, table_dir) and paths.child_names(spark, table_dir):
        known = spark.read.schema(judged.schema).parquet(table_dir).select("line_id")
        judged = judged.join(known, "line_id", "left_anti").select(*judged.columns)
    judged.write.mode("append").parquet(table_dir)


def recovered_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reports table: line_id, file_name, line_no and the eight fields of each recovered line."""
    return spark.read.parquet(table_dir).where(F.col("verdict") == lns.VERDICT_OK).select(*_KEEP, *REPORT_FIELDS)


def final_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines beyond repair, with their text as delivered and the verdict after the attempt."""
    return lns.rejects(spark.read.parquet(table_dir))
