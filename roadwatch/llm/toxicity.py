"""Toxicity scores for whole documents from a subword-bag classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.labelled import fit_in_a_task, held_out, labelled_sample
from roadwatch.llm.subwords import SubwordModel, chance, packed_bags
from roadwatch.llm.tables import stored


def _with_bags(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"],
                                   **packed_bags(batch["text"].to_pylist(), True)})
    return rows.mapInArrow(run, "doc_id long, label int, grams binary, shares binary")


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000) -> SubwordModel | None:
    """Learn from at most ``most`` labelled documents of each class, none of them held out.

    Returns None unless both classes occur.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = []

    def describe(rows: DataFrame) -> DataFrame:
        described.append(stored(_with_bags(rows), "labelled"))
        return described[0].select("doc_id", "label")

    sample, prior = labelled_sample(texts, labels, "toxic", most, describe)
    if sample["label"].nunique() < 2:
        return None
    model = fit_in_a_task(described[0].withColumn("guessed", F.lit(False)), True)
    return model._replace(offset=model.offset + prior)


def _scorer(model: SubwordModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = chance(model.log_odds(texts)) if model else np.zeros(len(texts))
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most: int = 4000) -> DataFrame:
    """Score every whole text for toxicity.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or
    null for unknown); other columns are ignored.  A score depends on the text alone.
    Returns one row per document: ``doc_id``, ``held_out`` (its label was not used for
    training), ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold).  Null, empty
    and blank texts get the score of a text without any known word part.  Without labels
    of both classes every score is 0.  An empty table gives an empty result.
    """
    model = train_toxicity(docs, labels, most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_scorer(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
