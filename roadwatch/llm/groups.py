"""Comparing rows within groups of any size.

A group is cut into blocks, and each pair of blocks forms a tile that one task
can hold.  The comparisons within a tile run in numpy and only their outcome
leaves the task, so no list of all pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored


def tiles(rows: DataFrame, key: str, row_id: str, block: int, weight: str | None = None) -> DataFrame:
    """Give each row its tiles, and drop the rows that are alone in their group.

    A group of at most ``block`` rows (or of that total ``weight``) is one tile.
    A larger one is dealt by ``row_id`` into blocks, and each row goes to the
    tiles of its block with every other.  Adds ``part`` (the row's block),
    ``tile``, and ``own`` (the tile holds one block alone).  Two rows of the same
    part meet in several tiles, but only once where ``own`` is true.
    """
    size = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), size.alias("_size")).where("_n > 1")
    sizes = stored(sizes.select(key, F.ceil(F.col("_size") / block).cast("int").alias("_parts")), "sizes")
    return (rows.join(sizes, key)
            .withColumn("part", F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("tile", F.least("part", "_other").cast("long") * F.col("_parts")
                        + F.greatest("part", "_other"))
            .withColumn("own", F.col("part") == F.col("_other")).drop("_parts", "_other"))


def by_tile(tiled: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each tile together, one tile after the other."""
    return tiled.repartition(key, "tile").sortWithinPartitions(key, "tile")


def whole_tiles(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no tile is cut; yields (rows, first row of each tile)."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        bounds = _bounds(table, key)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
            rest = table.slice(bounds[-2])
        else:
            rest = table
    if rest is not None:
        yield rest, _bounds(rest, key)


def _bounds(table: pa.Table, key: str) -> np.ndarray:
    k, t = (table.column(c).to_numpy() for c in (key, "tile"))
    change = np.flatnonzero((k[1:] != k[:-1]) | (t[1:] != t[:-1])) + 1
    return np.concatenate([[0], change, [len(k)]])


def pairs(bounds: np.ndarray, most: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i before j, of rows of the same tile, in pieces of about ``most``."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    rows = np.arange(len(ends))
    partners = ends - rows - 1
    total = np.cumsum(partners)
    at = 0
    while at < len(rows):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
        count = partners[at:end]
        i = np.repeat(rows[at:end], count)
        if len(i):
            start = np.repeat(np.cumsum(count) - count, count)
            yield i, i + 1 + np.arange(len(i)) - start
        at = end


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For n rows linked by pairs (i, j), the first row that each can reach."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        moved = (label[i] != low) | (label[j] != low)
        if not moved.any():
            break
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
    return label
