"""Held-out accuracy of the classifiers on documents invented for the tests."""

from __future__ import annotations

import random

import pytest

from roadwatch.llm import subwords
from roadwatch.llm.quality import keep_good, score_quality
from roadwatch.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["blockhead", "nitwit", "scoundrel", "dimwit"]  # stand in for toxic words


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(6)
    vocabulary = ["".join(pick.choices("aeioubcdlmnrst", k=pick.randint(2, 8))) for _ in range(500)]
    docs, labels = [(-1, None, None, "s", 1), (-2, "", "en", None, 1)], [(-1, 1, None), (-2, None, 0), (-3, 0, 1)]
    for k in range(900):
        words, toxic, bad = pick.choices(vocabulary, k=pick.randint(20, 150)), k % 4 == 0, k % 5 == 0
        if toxic:
            for _ in range(3 + len(words) // 20):
                word = pick.choice(INSULTS)
                words.insert(pick.randrange(len(words)), word + pick.choice(["", "s", "ish", "ery"]))
        text = " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."
        docs.append((k, text, "en", f"s{k % 3}", 1))
        labels.append((k, int(not bad), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score int"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_of_unseen_documents(tables):
    scored = {r.doc_id: r for r in score_toxicity(*tables).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored.values())
    unseen = [r for r in scored.values() if r.held_out and r.doc_id >= 0]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) >= 0.9 * len(unseen)


def test_toxicity_is_learned_in_a_task(tables, monkeypatch):
    def in_the_driver(*_, **__):
        raise AssertionError("n-grams of the sample are in the driver")

    monkeypatch.setattr(subwords, "train", in_the_driver)  # tasks import the module anew
    assert train_toxicity(*tables).slope > 0


def test_quality_of_unseen_documents(tables):
    scored = {r.doc_id: r.kept for r in score_quality(*tables).collect()}
    assert sum(scored[k] == (k % 5 != 0) for k in range(900)) >= 0.97 * 900
    kept = keep_good(*tables)
    assert kept.columns == tables[0].columns
    assert {r.doc_id for r in kept.collect()} == {k for k, good in scored.items() if good}


def test_without_labels_or_documents(tables):
    docs, labels = tables
    assert all(r.score == 0 for r in score_toxicity(docs, labels.limit(0)).collect())
    assert keep_good(docs, labels.limit(0)).count() == docs.count()
    assert score_toxicity(docs.limit(0), labels).count() == score_quality(docs.limit(0), labels).count() == 0
