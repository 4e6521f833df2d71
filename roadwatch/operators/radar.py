"""Speed radar: one fine per report above the speed limit.

A pure scan -> filter -> project plan with no shuffle: the speed predicate
reaches the Parquet scan as a pushed filter and only six columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import SPEED_FINE_COLUMNS

SPEED_LIMIT_MPH = 90


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports with ``spd > limit`` as (time, vid, xway, seg, dir, spd).

    The limit is exclusive; a null speed is never fined; repeated reports give
    repeated fines.  Works on batch and streaming frames alike.
    """
    return reports.where(F.col("spd") > F.lit(limit)).select(*SPEED_FINE_COLUMNS)


# DuckDB statement of the speed fines over the ``car_reports`` view.
SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd
FROM car_reports
WHERE spd > 90
"""
