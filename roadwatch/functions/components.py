"""Connected components of a graph given as links, as a few Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has columns ``a`` and ``b`` (long) in any order, repeats and loops
    included.  Returns ``id`` and ``component``, one row for each id that has a
    link to another id; without such links the result is empty.

    Each pass moves every id to its lowest neighbour and keeps only the links
    between different targets, so the graph shrinks.  Low is judged by a hash that
    is different for every long: in the order of the ids themselves, a chain of
    rising ids would lose only one link a pass.  The moves are then followed from the
    last pass to the first.  Tables as large as the graph are merged, not broadcast:
    hashes take little room in a file and much in the memory of the driver.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    links = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        move = stored(nearest.select(F.col("a").alias("place"), F.least("a", "b").alias("to")), "moves")
        moves.append(move)
        left = move.select(F.col("place").alias("a"), F.col("to").alias("to_a")).hint("merge")
        right = move.select(F.col("place").alias("b"), F.col("to").alias("to_b")).hint("merge")
        moved = links.join(left, "a").join(right, "b").where("to_a <> to_b")
        links = stored(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not moves:
        return ids.select("id", F.col("id").alias("component"))
    ends = moves.pop().withColumnRenamed("to", "end")
    while moves:
        later = ends.withColumnRenamed("place", "to").hint("merge")
        ends = stored(moves.pop().join(later, "to", "left").select("place", F.coalesce("end", "to").alias("end")), "ends")
    labels = stored(ids.withColumn("place", F.xxhash64("id")).join(ends.hint("merge"), "place").select("id", "end"), "labels")
    smallest = labels.groupBy("end").agg(F.min("id").alias("component"))
    return labels.join(smallest.hint("merge"), "end").select("id", "component")
