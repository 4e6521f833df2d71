"""Sharding by a k-d tree over document metadata.

Starting from one cell that holds everything, each cell is split at the weighted median
of its widest dimension until it has few enough bytes.  The medians of all cells of a
level are found together: each pass counts bytes in equal steps of the dimension and
goes on within the step that holds the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.running_sums import sum_before
from roadwatch.llm.tables import stored

STEPS = 1024
TOLERANCE = 0.0005  # of a cell's bytes, by which its halves may differ


def _medians(rows: DataFrame, cells: dict[int, tuple[int, int, int]], weights: dict[int, int]) -> dict[int, int]:
    """The weighted median key of each cell; cells: its dimension, lowest and highest key."""
    spark, found, before = rows.sparkSession, {}, dict.fromkeys(cells, 0)
    while cells:
        plan = spark.createDataFrame(
            [(c, d, lo, max(1, -(-(hi - lo + 1) // STEPS))) for c, (d, lo, hi) in cells.items()],
            "cell int, d int, lo long, step long")
        steps = (rows.join(F.broadcast(plan), "cell").where("keys[d] >= lo")
                 .withColumn("k", F.expr("(keys[d] - lo) div step"))
                 .where(F.col("k") < STEPS).groupBy("cell", "k", "lo", "step").agg(
                     F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        order = Window.partitionBy("cell").orderBy("k")
        passed = steps.withColumn("passed", F.sum("size").over(order))
        half = spark.createDataFrame([(c, weights[c] / 2 - before[c]) for c in cells], "cell int, half double")
        at = (passed.join(F.broadcast(half), "cell").where("passed >= half")
              .groupBy("cell").agg(F.min(F.struct("k", "lo", "step", "passed", "size", "half", "n")).alias("at")))
        for cell, (k, lo, step, passed_to, size, half_size, n) in at.collect():
            low, high = lo + k * step, lo + (k + 1) * step
            if step == 1 or n == 1 or size <= TOLERANCE * weights[cell]:
                near_end = abs(passed_to - half_size) <= abs(passed_to - size - half_size)
                found[cell] = high if near_end else low
                del cells[cell]
            else:
                cells[cell] = (cells[cell][0], low, high - 1)
                before[cell] += passed_to - size
    return found


def kd_cells(rows: DataFrame, dimensions: int, leaves: int) -> DataFrame:
    """Number the leaves of a k-d tree; ``rows`` has ``keys`` (array of longs) and ``size``.

    Adds ``cell``, from 0 to ``leaves - 1``, for a power of two of leaves.  What Spark's
    driver holds is one small record a leaf.
    """
    rows, count = rows.withColumn("cell", F.lit(0)), 1
    spans = [f(F.element_at("keys", d + 1)).alias(f"{n}{d}") for d in range(dimensions)
             for n, f in (("lo", F.min), ("hi", F.max))]
    whole: list[int] = []
    while count < leaves:
        cells, weights = {}, {}
        for r in rows.groupBy("cell").agg(F.sum("size").alias("size"), *spans).collect():
            width = [r[f"hi{d}"] - r[f"lo{d}"] for d in range(dimensions)]
            whole = whole or [max(1, w) for w in width]
            widest = max(range(dimensions), key=lambda d: width[d] / whole[d])
            cells[r["cell"]] = (widest, r[f"lo{widest}"], r[f"hi{widest}"])
            weights[r["cell"]] = r["size"]
        dims = {c: d for c, (d, _, _) in cells.items()}
        cuts = [(c, dims[c], cut) for c, cut in _medians(rows, cells, weights).items()]
        if not cuts:
            return rows
        plan = rows.sparkSession.createDataFrame(cuts, "cell int, d int, cut long")
        rows = rows.join(F.broadcast(plan), "cell").withColumn(
            "cell", F.expr("2 * cell + int(keys[d] >= cut)")).drop("d", "cut")
        count *= 2
    return rows


def shard_documents(docs: DataFrame, shards: int = 16, target_bytes: int | None = None) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, neighbours in metadata together.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The dimensions are
    the text's length and its checksum; equal texts are neighbours in both, so they
    share a shard unless a border has to run through them to keep the sizes equal.
    With ``target_bytes``, there are as many shards (a power of two) as bring them down
    to that size; else there are ``shards``, a power of two.

    Returns one row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (always 'bytes': sizes are nearly equal), ``shard`` from 0,
    ``slot`` (its place in the shard, from 0 without gaps) and ``grown_shard`` (null:
    under this law another shard count gives another tree).  Null texts count as empty
    with checksum 0.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    size = F.octet_length(text).cast("long") + 1
    last = F.shiftrightunsigned(F.xxhash64(F.col("doc_id")), 44)  # tells equal texts apart
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), crc.alias("text_crc32")),
                  "sizes")
    by_size = F.shiftleft(F.least("size", F.lit(2**26 - 1)), 36) + F.shiftleft(F.shiftright("text_crc32", 16), 20) + last
    by_crc = F.shiftleft("text_crc32", 20) + last
    if target_bytes:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = 1 << max(0, -(-total // target_bytes) - 1).bit_length()
    cells = kd_cells(rows.withColumn("keys", F.array(by_size, by_crc)), 2, shards).drop("keys")
    placed = sum_before(cells.withColumn("one", F.lit(1)), "cell", F.xxhash64("doc_id"), "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("cell").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
