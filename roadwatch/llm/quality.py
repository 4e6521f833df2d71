"""Document quality by co-training two classifiers with different views of a document.

The content view reads a text's character n-grams.  The page view sees metadata only:
language, source and measures of the layout.  Both start from the same labelled documents.
In each round, each view labels those of all documents it is sure about, and the other view
learns from them: the page view from every one, by gradients that Spark adds up, the content
view from a sample that takes all languages and sources by turns.  At the end both are
calibrated and their log odds are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.labelled import fit_in_a_task, labelled_sample
from roadwatch.llm.subwords import SubwordModel, calibrate, chance, packed_bags
from roadwatch.llm.tables import stored
from roadwatch.llm.words import distinct, split_words, text_slices, word_hashes

SURE = 3.0  # log odds from which a view's label counts as sure
_KINDS = [np.array([b for b in range(127) if test(chr(b))]) for test in (
    str.isupper, str.isdigit, "\n".__eq__, lambda c: c > " " and not c.isalnum())]


def page_features(texts: Sequence[str | None], langs: Sequence[str | None],
                  sources: Sequence[str | None]) -> np.ndarray:
    """One row per document: layout measures with their squares, then language and source."""
    measures = [np.zeros((0, 4 + len(_KINDS)))]
    for _, part in text_slices(pa.array(list(texts), pa.string()), 100_000):
        words = split_words(part)
        hashes, first = word_hashes(words), words.first
        n = np.diff(first)
        own = np.array([len(distinct(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
        ends = np.cumsum([0, *pc.binary_length(part).to_pylist()])
        length = np.diff(ends)
        counts = np.stack([np.bincount(words.data[a:b], minlength=256) for a, b in zip(ends[:-1], ends[1:])])
        shares = [counts[:, kind].sum(axis=1) / np.maximum(1, length) for kind in _KINDS]
        measures.append(np.stack([np.log1p(length), np.log1p(n), length / np.maximum(1, n) / 10,
                                  np.log1p(own) / np.log1p(np.maximum(1, n)), *shares], 1))
    measures = np.concatenate(measures)
    named = np.zeros((len(measures), 24))
    for at, size, names in ((0, 8, langs), (8, 16, sources)):
        place = [at + zlib.crc32((x or "").encode()) % size for x in names]
        named[np.arange(len(place)), place] = 1
    return np.hstack([measures, measures**2, named, np.ones((len(measures), 1))])


class PageModel(NamedTuple):
    """Logistic regression on standardised page features."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of label 1."""
        return (features - self.center) / self.spread @ self.weights


def _views(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, list[list[str | None]]]]:
    """Small batches with their texts, languages and sources as lists, so that few texts are held as strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            yield piece, [piece[c].to_pylist() if c in piece.schema.names else [None] * piece.num_rows
                          for c in ("text", "lang", "source")]


def _added_up(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part(features, labels)`` over all stored rows, ``size`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                features = np.frombuffer(b"".join(batch["page"].to_pylist()), np.float32).reshape(batch.num_rows, -1)
                total += part(features.astype(np.float64), batch["label"].to_numpy())
        yield pa.record_batch({"place": np.arange(size), "value": total})

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[sums["place"].to_numpy(np.int64)] = sums["value"]
    return total


def fit_page(features: np.ndarray, labels: np.ndarray, others: DataFrame | None = None) -> PageModel:
    """Fit by Newton steps with a small penalty.

    ``others`` are stored rows (page, label) of documents that the content view labelled.
    Together they weigh as much as the labelled ones, unless they are fewer.
    """
    n, size = features.shape
    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    sums = moments(features, labels)
    seen = _added_up(others, moments, 2 * size + 1) if others is not None else np.zeros(2 * size + 1)
    share = min(1.0, n / seen[0]) if seen[0] else 0.0
    sums = sums + share * seen
    center = sums[1 : size + 1] / sums[0]
    spread = np.sqrt(np.maximum(0, sums[size + 1 :] / sums[0] - center**2)) + 1e-3
    center[-1], spread[-1] = 0, 1
    weights = np.zeros(size)
    for _ in range(15):
        def slopes(x: np.ndarray, y: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = (x - center) / spread
            p = chance(x @ weights)
            return np.concatenate([x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        total = slopes(features, labels)
        if share:
            total = total + share * _added_up(others, slopes, size + size * size)
        step = np.clip(np.linalg.solve(total[size:].reshape(size, size) + np.eye(size), total[:size] + weights), -2, 2)
        weights = weights - step
        if np.abs(step).max() < 0.01:
            break
    return PageModel(center, spread, weights)


class QualityModel(NamedTuple):
    """Both views with the calibration of the page view and the classes' prior log odds."""

    content: SubwordModel
    page: PageModel
    slope: float
    offset: float
    prior: float

    def log_odds(self, texts: Sequence[str | None], langs: Sequence[str | None],
                 sources: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated log odds of good quality in the content view and in the page view."""
        page = self.slope * self.page.log_odds(page_features(texts, langs, sources)) + self.offset
        return self.content.log_odds(texts) + self.prior, page + self.prior


def _described(rows: DataFrame) -> DataFrame:
    """What both views learn from: the bag and the page features of each labelled row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _views(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"], **packed_bags(columns[0], False),
                                   "page": [x.tobytes() for x in page_features(*columns).astype(np.float32)]})
    return rows.mapInArrow(run, "doc_id long, label int, grams binary, shares binary, page binary")


def _sure_rows(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that a view is sure about: ``label`` by the content, ``seen`` by the page view."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _views(batches):
            page = page_features(*columns)
            odds = model.content.log_odds(columns[0]), model.slope * model.page.log_odds(page) + model.offset
            said = [pa.array((x > 0).astype(np.int32), mask=np.abs(x) < SURE) for x in odds]
            rows = pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"], "label": said[0],
                                    "seen": said[1], "page": [x.tobytes() for x in page.astype(np.float32)]})
            yield rows.filter(pa.array((np.abs(odds[0]) >= SURE) | (np.abs(odds[1]) >= SURE)))
    return docs.mapInArrow(run, "doc_id long, lang string, source string, label int, seen int, page binary")


def _some_of_each(sure: DataFrame, most: int) -> DataFrame:
    """``most`` documents of each label of the page view, from all languages and sources by turns."""
    order = F.xxhash64("doc_id", F.lit(5)), F.col("doc_id")
    turn = F.row_number().over(Window.partitionBy("seen", "lang", "source").orderBy(*order))
    rows = sure.where("seen is not null and doc_id is not null").select("doc_id", "seen", "lang", "source")
    rows = rows.withColumn("turn", turn).where(F.col("turn") <= most)
    chosen = [rows.where(F.col("seen") == label).orderBy("turn", *order).limit(most) for label in (0, 1)]
    return chosen[0].union(chosen[1]).select("doc_id", F.col("seen").alias("label"))


def co_train(docs: DataFrame, labelled: DataFrame, prior: float = 0.0, rounds: int = 3, most: int = 750) -> QualityModel:
    """Train both views on described rows with a label, and on all ``docs`` by each other's labels.

    The content view learns from at most ``most`` more documents of each class in a round.
    """
    own = labelled.select("doc_id", "label", "page").toPandas().sort_values("doc_id")
    truth = own["label"].to_numpy(np.int64)
    page = np.frombuffer(b"".join(own["page"]), np.float32).reshape(len(own), -1).astype(np.float64)
    read, sure = labelled.withColumn("guessed", F.lit(False)), None
    for k in range(rounds):
        reader = fit_in_a_task(read, False, 3 if k == rounds - 1 else 2)  # earlier rounds only have to tell sure documents
        viewer = fit_page(page, truth, sure.where("label is not null") if sure else None)
        model = QualityModel(reader, viewer, *calibrate(viewer.log_odds(page), truth), prior)
        if k < rounds - 1:
            sure = stored(_sure_rows(docs, model), "sure")
            chosen = _some_of_each(sure, most).join(labelled.select("doc_id"), "doc_id", "left_anti")
            more = _described(docs.join(F.broadcast(chosen), "doc_id")).withColumn("guessed", F.lit(True))
            read = labelled.withColumn("guessed", F.lit(False)).union(more)
    return model


def _scorer(model: QualityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _views(batches):
            content, page = model.log_odds(*columns) if model else np.full((2, batch.num_rows), 30.0)
            yield pa.record_batch({"doc_id": batch.column(0), "content_score": chance(content),
                                   "page_score": chance(page), "score": chance((content + page) / 2)})
    return run


def _page_columns(docs: DataFrame) -> DataFrame:
    given = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c)
             for c in ("text", "lang", "source")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *given)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 1500) -> QualityModel | None:
    """Learn from at most ``most`` labelled documents of each class, and from all others without labels.

    Returns None unless both classes occur.
    """
    docs, described = _page_columns(docs), []

    def describe(rows: DataFrame) -> DataFrame:
        described.append(stored(_described(rows), "labelled"))
        return described[0].select("doc_id", "label")

    sample, prior = labelled_sample(docs, labels, "quality", most, describe)
    return co_train(docs, described[0], prior) if sample["label"].nunique() == 2 else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **sample) -> DataFrame:
    """Score every document for quality and tell which ones to keep.

    ``docs`` has ``doc_id``, ``text`` and, where known, ``lang`` and ``source``; ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown); other columns are ignored.
    ``sample`` goes to :func:`train_quality`.  Returns one row per document: ``doc_id``,
    ``content_score``, ``page_score``, ``score`` (0 to 1) and ``kept`` (score >= threshold).
    Null texts are scored as empty ones.  Without labels of both classes everything is
    kept.  An empty table gives an empty result.
    """
    scored = _page_columns(docs).mapInArrow(
        _scorer(train_quality(docs, labels, **sample)),
        "doc_id long, content_score double, page_score double, score double")
    return scored.withColumn("kept", F.col("score") >= threshold)


def _filter(model: QualityModel, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in _views(batches):
            content, page = model.log_odds(*columns)
            yield batch.filter(pa.array(chance((content + page) / 2) >= threshold))
    return run


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **sample) -> DataFrame:
    """The documents that :func:`score_quality` keeps, with all their columns."""
    model = train_quality(docs, labels, **sample)
    return docs.mapInArrow(_filter(model, threshold), docs.schema) if model else docs
