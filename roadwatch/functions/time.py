"""Event-time column expressions.

Report times are integer seconds.  Windowed operators work on a timestamp
column derived from them, and results are turned back into integer seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME = "event_time"


def event_time(seconds: str | Column = "time") -> Column:
    """Integer seconds -> TimestampType, without the millisecond overflow of int math."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(col.cast("bigint"))


def to_seconds(ts: Column) -> Column:
    """TimestampType -> integer seconds."""
    return F.unix_seconds(ts).cast("int")


def floor_div(value: str | Column, divisor: int) -> Column:
    """Floor division that also floors negative values (``div`` truncates)."""
    col = F.col(value) if isinstance(value, str) else value
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("int")


def hour_of(seconds: str | Column = "time") -> Column:
    return floor_div(seconds, 3600)


def minute_start(seconds: str | Column = "time") -> Column:
    return (floor_div(seconds, 60) * F.lit(60)).cast("int")
