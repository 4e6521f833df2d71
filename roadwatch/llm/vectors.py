"""Vectors of a table as numpy matrices, and their exact cosines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` (array of doubles) and ``length`` of the rows whose vector has a direction.

    Left out are vectors that are null or zero, or that hold null or non-finite components.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
             .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
             .where(F.exists("vector", lambda x: x != 0)))
    return found.withColumn("length", F.size("vector"))


def each_length(rows: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to the stored rows of each vector length, as only equally long ones compare."""
    lengths = sorted(r["length"] for r in rows.select("length").distinct().collect()) or [0]
    done = [work(rows.where(F.col("length") == n).drop("length")) for n in lengths]
    return reduce(DataFrame.union, done)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays without nulls as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of the rows, summed in the order of the components."""
    return np.sqrt(row_products(vectors, vectors))


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of matching rows, summed in the order of the components.

    Equal rows thus give equal results, wherever they stand, so ties stay ties.
    """
    total = np.zeros(len(left))
    for k in range(left.shape[1]):
        total += left[:, k] * right[:, k]
    return total
