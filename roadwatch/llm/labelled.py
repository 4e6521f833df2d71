"""Bounded samples of labelled documents for training, and the split that tests them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.subwords import SubwordModel, bags_in, fit_in_folds


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    describe: Callable[[DataFrame], DataFrame]) -> tuple[pd.DataFrame, float]:
    """At most ``most`` training documents of each class, and the prior log odds they hide.

    ``docs`` has ``doc_id`` as a long.  ``describe`` turns the chosen rows, which have a
    ``label`` too, into what is collected: features of a bounded size rather than texts.
    The rows are those with the lowest hash of their ids, so reruns agree.  The second
    value is what to add to log odds learned from the sample, so that they fit the
    classes' shares among all labelled training documents.
    """
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id", F.lit(3))
    ids = [rows.where(F.col("label") == c).orderBy(order, "doc_id").limit(most) for c in (0, 1)]
    chosen = docs.join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    sample = describe(chosen).toPandas().sort_values("doc_id", ignore_index=True)
    counts = sample["label"].value_counts()
    if not all(totals.get(c) and counts.get(c) for c in (0, 1)):
        return sample, 0.0
    return sample, math.log(totals[1] / totals[0]) - math.log(counts[1] / counts[0])


def fit_in_a_task(rows: DataFrame, letters_only: bool, folds: int = 5) -> SubwordModel:
    """Fit a subword model to described rows in one task: they are a bounded sample, and the driver stays free.

    ``rows`` has ``doc_id``, ``label``, the bag in ``grams`` and ``shares``, and ``guessed``:
    whether the label is a guess, which does not calibrate.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = pa.Table.from_batches(batches)
        labels, certain = read["label"].to_numpy().astype(np.int64), ~read["guessed"].to_numpy()
        data = [bags_in(read)]
        del read
        model = fit_in_folds(data.pop(), labels, letters_only, folds, certain)  # the bags are held once
        yield pa.record_batch({"weights": [model.weights.tobytes()], "slope": [model.slope], "offset": [model.offset]})

    rows = rows.select("doc_id", "label", "grams", "shares", "guessed").repartition(1).sortWithinPartitions("guessed", "doc_id")
    row = rows.mapInArrow(run, "weights binary, slope double, offset double").first()
    return SubwordModel(np.frombuffer(row["weights"], np.float32), row["slope"], row["offset"], letters_only)
