"""Following one vehicle through time without bringing its whole history into one task.

Many units report under the shared vehicle id 0, so its history grows with the feed.  Time is
cut into hours, and each (vehicle, hour) is ordered on its own, together with the rows
shortly before the hour that its first rows may have to look back at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_div

CHUNK_S = 3600
ROWS_A_TASK = 200_000


def dealt(rows: DataFrame, keys: list[str], n_rows: int, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Bring rows of equal ``keys`` together, in more tasks the more rows there are.

    A fixed number of tasks would each need memory that grows with the history.
    """
    return rows.repartition(max(1, -(-n_rows // rows_a_task)), *keys)


def with_look_back(rows: DataFrame, reach_s: int) -> DataFrame:
    """Add ``chunk``, the row's hour, and repeat rows for the next hour if that is within ``reach_s``.

    ``own_chunk`` is false for the repeats: they are there to be looked back at.
    """
    if reach_s > CHUNK_S:
        raise ValueError(f"cannot look back further than {CHUNK_S} s")
    hour, later = floor_div("time", CHUNK_S), floor_div(F.col("time") + reach_s, CHUNK_S)
    return (rows.withColumn("chunk", F.explode(F.array_distinct(F.array(hour, later))))
            .withColumn("own_chunk", F.col("chunk") == hour))


def with_look_ahead(rows: DataFrame, reach_s: int) -> DataFrame:
    """Add ``chunk``, the row's hour, and repeat rows for the hour before if that is within ``reach_s``."""
    hour, before = floor_div("time", CHUNK_S), floor_div(F.col("time") - reach_s, CHUNK_S)
    return rows.withColumn("chunk", F.explode(F.array_distinct(F.array(hour, before))))


def with_session_start(rows: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Add ``session_start``: sessions of a key end when nothing follows for over ``gap_s``.

    A session that goes on over the hour takes its start from the last hour in which one
    began; that is looked up in a summary with one row per key and hour.
    """
    order = Window.partitionBy(*keys, "chunk").orderBy("time")
    quiet = F.col("time") - F.lag("time").over(order)
    begins = F.when(quiet.isNull() | (quiet > gap_s), F.col("time"))
    marked = with_look_back(rows, gap_s).withColumn("begins", begins).where("own_chunk")
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = marked.groupBy(*keys, "chunk").agg(F.max("begins").alias("last_start"))
    last = last.withColumn("carried", F.max("last_start").over(earlier)).drop("last_start")
    here = F.max("begins").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.withColumn("here", here).join(last, [*keys, "chunk"])
            .withColumn("session_start", F.coalesce("here", "carried"))
            .drop("chunk", "own_chunk", "begins", "here", "carried"))
