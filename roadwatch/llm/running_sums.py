"""Running sums over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored

SLICES = 512


def sum_before(rows: DataFrame, group: str, order: Column, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one in its group.

    ``order`` is a long that is spread evenly over all its values, such as a hash.  Its
    top bits cut every group into slices.  Sums run within slices, and the totals of the
    slices before (``SLICES`` small rows for each group) are added.  Rows with equal
    ``order`` follow in the order of their other columns, so reruns agree.
    """
    rows = rows.withColumn("_order", order).withColumn("_slice", F.shiftright("_order", 55).cast("int"))
    totals = rows.groupBy(group, "_slice").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(totals.select(group, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")),
                    "slices")
    within = (Window.partitionBy(group, "_slice").orderBy("_order", *[c for c in rows.columns if c[0] != "_"])
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (summed.join(starts, [group, "_slice"]).withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_order", "_slice", "_start", "_within"))
