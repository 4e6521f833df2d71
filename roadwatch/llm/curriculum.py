"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time.  Integrated, it gives the share of
the source's words that is due by any moment.  Inverting it turns a document's place in
its source (the words before it) into its moment in training, and sorting by moment
interleaves the sources as their schedules ask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.running_sums import sum_before
from roadwatch.llm.tables import free_names, stored, with_row_keys

WORD = r"[^\x20\x09-\x0D]++"
#: A source's weight at the start and at the end of training, relative to its mean, by turns.
SLOPES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of each source; ``sizes`` has ``source`` and ``source_size``.

    Sources in the order of their code points, null last, take the ``weights`` by turns
    and share ``total`` times all words.  No target exceeds ``most`` times its source;
    what lies above is shared again by weight until none is above.  That is worked out in
    one pass: in the order of ``most * size / weight``, a source is full if its share of
    what the fuller ones leave exceeds its limit.  One row a source goes through one task.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("turn")
    rows = sizes.select("source", "source_size", turn)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights) + 1)
    rows = rows.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) * total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("rate", rate).withColumn("full", F.col("rate") * F.col("weight") >= F.col("limit"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "turn", "rate"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("limit")).otherwise(level["rate"] * F.col("weight"))
    return rows.select("source", "turn", "source_size", target.alias("target"))


def moment(due: Column, start: Column, end: Column) -> Column:
    """When a source whose weight goes from ``start`` to ``end`` (mean 1) has given the share ``due``.

    The share given by time t is start * t + (end - start) * t * t / 2; this is its inverse.
    """
    slope = end - start
    return F.when(slope == 0, due).otherwise((F.sqrt(start * start + 2 * slope * due) - start) / slope)


def plan_mixture(docs: DataFrame, key: str | None = None, **targets) -> DataFrame:
    """Choose how often, and when in training, each document is taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored, and
    ``targets`` go to :func:`source_targets`.  Returns one row per document and pass over
    its source: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``round`` (from 0), ``taken`` (its size, or 0 if the pass ends before the middle of the
    document) and ``moment`` (0 to 1).  A source's documents follow each other in an order
    that depends on their ids alone.  Null texts have no words and are taken in pass 0.
    ``key`` names a column that tells rows apart where ids repeat or are missing; it is
    returned as ``row``, and orders the documents without an id.
    """
    own = [F.col(key).alias("row")] if key else []
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              size.alias("size"), *own), "words")
    sources = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **targets), "targets")
    same = rows["source"].eqNullSafe(sources["source"])
    rows = rows.join(sources, same).drop(sources["source"])
    order = F.xxhash64("doc_id", F.lit(11))
    if key:
        order = F.when(F.col("doc_id").isNull(), F.xxhash64("row", F.lit(11))).otherwise(order)
    rows = sum_before(rows, "turn", order, "size", "before")
    rounds = F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.try_divide(F.col("target"), F.col("source_size")))).cast("int") - 1)
    rows = rows.withColumn("round", F.explode(F.coalesce(rounds, F.array(F.lit(0)))))
    middle = F.col("round") * F.col("source_size") + F.col("before") + F.col("size") / 2
    start, end = (F.element_at(F.array(*[F.lit(s[k]) for s in SLOPES]), F.col("turn") % len(SLOPES) + 1) for k in (0, 1))
    due = F.least(F.lit(1.0), F.coalesce(F.try_divide(middle, F.col("target")), F.lit(0.0)))
    return rows.select("doc_id", "source", "size", "source_size", "target", "round",
                       F.when(middle <= F.col("target"), F.col("size")).otherwise(0).alias("taken"),
                       moment(due, start, end).alias("moment"), *(["row"] if key else []))


def mixture_sizes(docs: DataFrame, **targets) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``moments``.

    ``taken`` counts the words that :func:`plan_mixture` takes of it, repeats included, and
    ``moments`` (0 to 1) tells when in training each copy comes.  Null texts have no words,
    and neither they nor a source without words are taken.  Rows that repeat an id, or have
    none, are planned one by one.  An empty table gives an empty result.
    """
    row, = free_names(docs, "row")
    plan = plan_mixture(with_row_keys(docs, row), row, **targets)
    moments = F.sort_array(F.collect_list(F.when(F.col("taken") > 0, F.col("moment"))))
    return plan.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), moments.alias("moments")).drop("row")


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The documents of the mixture in training order, all columns kept.

    A document that the mixture takes twice comes twice.  Documents without words stay.
    Rows that repeat an id, or have none, are planned one by one.
    """
    row, own_id, moment_ = free_names(docs, "row", "own_id", "moment")
    rows = with_row_keys(docs, row)
    plan = plan_mixture(rows, row, **targets).where("taken > 0 or (size = 0 and round = 0)")
    chosen = stored(plan.select(F.col("row").alias(row), F.col("doc_id").alias(own_id), F.col("moment").alias(moment_)), "chosen")
    order = [moment_, own_id, row]
    return rows.join(chosen, row).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
