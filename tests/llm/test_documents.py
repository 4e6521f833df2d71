"""Document operators against brute force, on small rows invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm.curriculum import mix_sources, mixture_sizes
from roadwatch.llm.near_duplicates import keep_distinct, near_duplicates
from roadwatch.llm.repeated_passages import remove_repeats
from roadwatch.llm.shards import shard_documents

SCHEMA = "doc_id long, text string, source string, _n string, tile int, size string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    shared = pick.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", " ", "x" * 5000, "a a " * 300]
    for k in range(60):
        words = pick.choices(vocabulary, k=pick.randint(3, 200))
        if k % 5 == 0:
            at = pick.randint(0, len(words))
            words[at:at] = shared
        texts.append(" ".join(words))
        if k % 4 == 0:
            texts.append(texts[-1])
            near = list(words)
            near[pick.randrange(len(near))] = "changed"
            texts.append("\n".join(near).title())
    rows = [(k, t, None if k % 11 == 0 else f"s{k % 5}", "n", 1, "clash") for k, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(docs):
    rows, table = docs
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[d]] == label[d] for d in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table, 3, 85).collect()}
    assert got == {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_large_groups_are_cut_into_tiles(docs):
    _, table = docs
    whole = near_duplicates(table, 3, 85).collect()
    assert sorted(whole) == sorted(near_duplicates(table, 3, 85, block=2, block_shingles=150).collect())


def test_distinct_documents_keep_their_columns(docs):
    rows, table = docs
    kept = keep_distinct(table)
    assert kept.columns == table.columns
    assert {0, 1, 2} <= {r.doc_id for r in kept.collect()}


def test_repeated_and_missing_ids_keep_one_copy(spark):
    # Invented texts: two rows share an id, and some have none.
    long, other = (" ".join(f"{w}{k}" for k in range(50)) for w in "ab")
    rows = [(None, long), (7, long), (7, long), (None, other), (None, other), (7, "short text"), (None, None)]
    kept = keep_distinct(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(7, long), (None, other), (7, "short text"), (None, None)])
    assert {long, other} <= {r.text for r in remove_repeats(kept, 35).collect()}


def test_mixture_plans_rows_with_repeated_and_missing_ids(spark):
    rows = [(None if k % 3 else 7, f"text{k} " * 10, "s") for k in range(12)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), total=1.0)
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


@pytest.mark.parametrize("window", [5, 35])
def test_repeats_equal_brute_force(docs, window):
    rows, table = docs
    count = Counter(tuple(w[k : k + window]) for w in (words_of(r[1]) for r in rows) for k in range(len(w) - window + 1))
    want = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        gone = {k + i for k in range(len(w) - window + 1) if count[tuple(w[k : k + window])] > 1 for i in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(table, window, digest=True).collect()}
    assert got == want


def test_texts_without_repeats_stay_as_they_are(docs):
    rows, table = docs
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.n_removed or r.text == texts[r.doc_id] for r in remove_repeats(table).collect())


def test_shards_are_even_and_without_gaps(docs, spark):
    rows, table = docs
    many = table.select("doc_id", "text").join(spark.range(40).withColumnRenamed("id", "copy")).selectExpr(
        "doc_id * 40 + copy as doc_id", "text")
    shards: dict[int, list] = {}
    for r in shard_documents(many, 8).collect():
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(shards) == 8 and max(sizes) < 1.02 * min(sizes) + 5001
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_mixture_reaches_its_targets(docs):
    rows, table = docs
    made = mixture_sizes(table, weights=(3, 1, 2), total=1.5, most=2.0).collect()
    source = {r[0]: r[2] for r in rows}
    assert sorted(r.doc_id for r in made) == sorted(source)
    taken, target, size = Counter(), {}, {}
    for r in made:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == len(words_of(rows[r.doc_id][1]))
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    order = sorted(target, key=lambda s: (s is None, s))
    rate = {s: target[s] / (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    free = [rate[s] for s in order if target[s] < 2 * size[s] - 1e-6]
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in order)
    assert not free or max(free) - min(free) < 1e-6 * max(free) and max(rate.values()) <= max(free) + 1e-6
    assert all(abs(taken[s] - target[s]) <= 600 for s in order)


def test_sources_without_words_and_repeated_rows(spark):
    rows = [(1, None, "a"), (2, "  ", "a"), (3, "x y z", "b"), (3, "x y z", "b"), (None, "one two", None)]
    made = mixture_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"), total=2.0, most=2.0).collect()
    assert sorted((r.doc_id or 0, r["size"], r.taken, len(r.moments)) for r in made) == [
        (0, 2, 4, 2), (1, 0, 0, 0), (2, 0, 0, 0), (3, 3, 6, 2), (3, 3, 6, 2)]


def test_documents_come_when_their_source_is_due(spark):
    rows = [(k, "word " * (1 + k % 7), f"s{k % 3}") for k in range(900)]
    made = mixture_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                         weights=(1, 1, 1), total=1.0, most=2.0).collect()
    time = np.linspace(0, 1, 2001)
    for source, (start, end) in enumerate([(1.5, 0.5), (1.0, 1.0), (0.5, 1.5)]):
        due = np.cumsum(start + (end - start) * time) / 2001  # the schedule, integrated step by step
        own = sorted((moment, r["size"]) for r in made if r.doc_id % 3 == source for moment in r.moments)
        moments, sizes = np.array(own).T
        given = (np.cumsum(sizes) - sizes / 2) / next(r.target for r in made if r.doc_id % 3 == source)
        assert np.abs(np.interp(moments, time, due) - given).max() < 0.002


def test_stages_keep_any_column_and_the_training_order(spark):
    names = ["_row", "row", "_moment", "moment", "_id", "own_id", "chunk", "position", "c0"]
    rows = [(k, f"text{k} " * 40 if k % 9 else "same words " * 30, "s") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", *[f"doc_id as {n}" for n in names])
    for stage in (keep_distinct, mix_sources, remove_repeats):
        done = stage(docs)
        assert set(docs.columns) <= set(done.columns)
        assert all(r[n] == r.doc_id for r in done.collect() for n in names)
    moments = {r.doc_id: r.moments for r in mixture_sizes(docs).collect()}
    order = [r.doc_id for r in mix_sources(docs).collect()]
    assert order == [d for _, d in sorted((m, d) for d, all_ in moments.items() for m in all_)]


def test_mixed_documents_come_as_often_as_planned(docs):
    rows, table = docs
    plan = {r.doc_id: r.taken // r.size for r in mixture_sizes(table).collect() if r.size}
    got = Counter(r.doc_id for r in mix_sources(table).collect())
    assert all(got[d] == n for d, n in plan.items()) and got[0] == got[1] == 1


@pytest.mark.parametrize("operator", [near_duplicates, keep_distinct, remove_repeats, shard_documents, mixture_sizes, mix_sources])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
