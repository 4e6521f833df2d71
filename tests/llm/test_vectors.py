"""Vector search and vector links against all cosines, on random vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadwatch.llm.nearest_vectors import nearest_vectors
from roadwatch.llm.similar_vectors import link_similar

SCHEMA = "vec_id long, embedding array<float>, tile string, n_links int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups around shared centres at many distances, exact copies and odd rows."""
    random = np.random.default_rng(3)
    made = list(random.normal(size=(300, 32)))
    for k in range(300):
        made.append(made[k % 60] + random.normal(size=32) * random.choice([0.05, 0.2, 0.45]))
    made += [made[5]] * 40
    made = np.array(made, np.float32)
    rows = [(k, v.tolist(), "t", 1) for k, v in enumerate(made)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + k, v, "t", 1) for k, v in enumerate(odd)]
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    return unit @ unit.T, spark.createDataFrame(rows, SCHEMA)


def test_nearest_are_exact(vectors):
    cosines, table = vectors
    found = nearest_vectors(table, F.col("vec_id") % 7 == 0, k=5, query_block=20, candidate_block=100)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == list(range(0, len(cosines), 7))
    for q, rows in got.items():
        near = np.round(np.where(np.arange(len(cosines)) == q, -9, cosines[q]), 12)
        best = np.lexsort((np.arange(len(near)), -near))[:5]
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert [r.vec_id for r in rows] == best.tolist()
        assert np.allclose([r.score for r in rows], near[best], atol=1e-11)


def components(linked: np.ndarray) -> list[int]:
    """The smallest row that each can reach."""
    label = np.arange(len(linked))
    while (low := np.minimum(label, np.where(linked, label, len(label)).min(axis=1))).tolist() != label.tolist():
        label = low
    return label.tolist()


def test_links_reach_the_promised_recall(vectors):
    cosines, table = vectors
    linked = cosines >= 0.9
    np.fill_diagonal(linked, False)
    for block in (500, 15):
        got = {r.vec_id: r for r in link_similar(table, 0.9, block).collect()}
        assert len(got) == len(cosines) + 7
        counts = np.array([got[k].n_links for k in range(len(cosines))])
        assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum()
        assert all(got[k].n_links == 0 and got[k].kept for k in range(1000, 1007))
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
        assert [got[k].component_id for k in range(len(cosines))] == components(linked)


def test_only_equally_long_vectors_compare(spark):
    # The odd one out comes first.
    rows = [(0, [1.0, 2.0])] + [(k, [1.0, 2.0, k / 100]) for k in range(1, 8)] + [(9, [2.0, 4.0])] + [(7, [1.0, 2.0, 0.07])] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.lit(True), k=20).collect()}
    assert found == {(a, b) for a, _ in rows for b, _ in rows if a != b and (a in (0, 9)) == (b in (0, 9))}
    linked = {(r.vec_id, r.component_id) for r in link_similar(table).collect()}
    assert linked == {(0, 0), (9, 0)} | {(k, 1) for k in range(1, 8)}


def test_recall_near_the_threshold_holds_on_larger_tables(spark):
    random = np.random.default_rng(7)
    made = random.normal(size=(60_000, 32))
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    one, aside = made[:4000], made[4000:8000]
    aside = aside - (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = random.uniform(0.901, 0.92, (4000, 1))
    made[4000:8000] = cosine * one + np.sqrt(1 - cosine**2) * aside
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(made)), "embedding": list(made)}))
    linked = link_similar(table, 0.9).where("vec_id < 4000 and n_links > 0").count()
    assert linked >= 0.96 * 4000, linked


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, F.lit(True)).count() == 0
    assert link_similar(none).count() == 0
