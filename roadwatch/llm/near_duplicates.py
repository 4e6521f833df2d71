"""Near-duplicate documents by MinHash with odd sketches.

1. Every text becomes its set of distinct word shingles, and documents with equal
   sets fall into one class, so that copies cost nothing further.
2. The MinHash samples of a class form bands, and classes that agree in a band meet.
3. The samples are also folded into an odd sketch: a bitmap in which each sample
   flips one bit.  The bits in which two sketches differ tell how many samples do,
   with little error at high similarities, so most false meetings end here.
4. Families of classes that may be linked are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.components import connected_components
from roadwatch.llm.groups import by_tile, pairs, smallest_linked, tiles, whole_tiles
from roadwatch.llm.tables import free_names, stored, with_row_keys
from roadwatch.llm.words import (
    distinct, mixed, split_words, text_slices, window_hashes, word_hashes)

BANDS, ROWS = 21, 6
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 4
MOST_ROWS = 1500  # texts compared at a time, however short they are
MOST_SENT = 4_000_000  # ids that every executor may be sent, some hundred MB
SKETCH_BITS = 64 * SKETCH_WORDS

_RANDOM = np.random.default_rng(1_997)
_FACTORS = (_RANDOM.integers(1, 2**32, SAMPLES, dtype=np.uint32) | 1)[:, None]
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)[:, None]
_SALTS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column without nulls.

    Letters A to Z count as a to z.  A text with fewer words than ``width`` has
    its whole word sequence as its only shingle; one without words has none.
    """
    words = split_words(texts)
    hashes, first = word_hashes(words, fold_case=True), words.first
    windows = window_hashes(hashes, width)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            yield distinct(windows[start : end - width + 1])
        elif end > start:
            yield window_hashes(hashes[start:end], end - start)
        else:
            yield np.zeros(0, np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the random permutations over a non-empty set."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold rows of MinHash samples into bitmaps in which every sample flips one bit."""
    bits = (mixed(samples.astype(np.uint64) ^ _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = bits + SKETCH_BITS * np.arange(len(bits))[:, None]
    odd = np.bincount(flat.ravel(), minlength=SKETCH_BITS * len(bits)).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits that pairs of at least this similarity practically never exceed."""
    share = 1 - similarity
    differ = SAMPLES * share + 4 * np.sqrt(SAMPLES * share * similarity) + 1
    odd = (1 - (1 - 2 / SKETCH_BITS) ** (2 * differ)) / 2
    return int(np.ceil(SKETCH_BITS * odd + 2 * np.sqrt(SKETCH_BITS * odd * (1 - odd))))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sizes, sums, samples = [], [], []
                for s in shingle_sets(texts, width):
                    sizes.append(len(s))
                    sums.append((s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)))
                    samples.append(minhash(s) if len(s) else np.zeros(SAMPLES, np.uint32))
                samples = np.stack(samples)
                keys = np.zeros((len(samples), BANDS), np.uint64)
                for r in range(ROWS):
                    keys = mixed(keys + samples[:, r::ROWS].astype(np.uint64) + _SALTS[r::ROWS])
                sums = np.array(sums, np.uint64).view(np.int64)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(at, len(texts)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": sums[:, 0], "set_b": sums[:, 1],
                    "bands": pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel()),
                    "sketch": pa.array([x.tobytes() for x in odd_sketch(samples)], pa.binary()),
                })
    return run


def _sketch_links(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_tiles(batches, "band"):
            ids = rows.column("rep").to_numpy()
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64)
            sketches = sketches.reshape(-1, SKETCH_WORDS)
            kept = [(i[near], j[near]) for i, j in pairs(bounds) if (near := np.bitwise_count(
                sketches[i] ^ sketches[j]).sum(axis=1, dtype=np.int64) <= most).any()]
            yield _links(ids, kept)
    return run


def _links(ids: np.ndarray, kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    i, j = (np.concatenate(x) for x in zip(*kept)) if kept else (np.zeros(0, np.int64),) * 2
    label = smallest_linked(len(ids), i, j)
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.record_batch({"a": ids[moved], "b": ids[label[moved]]})


def shared_counts(sets: list[np.ndarray], most_cells: int = 4_000_000) -> np.ndarray:
    """How many elements each two of the sets have in common, as whole numbers in 32-bit floats."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else owner
    common = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, bool)
    column, owner = column[common], owner[common]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    shared, step = np.zeros((len(sets), len(sets)), np.float32), max(1, most_cells // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, [at, at + step])
        held = np.zeros((len(sets), step), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        shared += held @ held.T
    return shared


def _exact_links(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_tiles(batches, "family"):
            ids, kept = rows.column("rep").to_numpy(), []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                texts = rows.column("text").slice(lo, hi - lo)
                sets = [s for _, part in text_slices(texts) for s in shingle_sets(part, width)]
                shared, size = shared_counts(sets), np.array([len(s) for s in sets])
                for i in range(len(sets) - 1):  # by rows, as a square of 64-bit numbers takes much memory
                    both = shared[i, i + 1 :].astype(np.int64)
                    j = np.flatnonzero(100 * both >= percent * (size[i] + size[i + 1 :] - both))
                    kept.append((np.full(len(j), i + lo), j + i + 1 + lo))
            yield _links(ids, kept)
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 500,
                    block_shingles: int = 150_000) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` percent in common.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The similarity
    is that of Jaccard on sets of distinct ``width``-word shingles, A to Z read as
    a to z.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, its own included)
    and ``kept`` (doc_id = component_id).  Null, empty and blank texts have no
    shingles and are linked with nothing; rows that repeat a doc_id are each
    returned; an empty table gives an empty result.

    Every link returned holds on the full sets.  A pair at the threshold is missed
    with a probability below 0.001.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(docs.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
    ), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signatures.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("rep"))
    classes = stored(classes.where("rep is not null"), "classes")
    heads = signatures.join(classes.select("rep"), F.col("doc_id") == F.col("rep"))
    heads = stored(heads.dropDuplicates(["rep"]).select("rep", "n_shingles", "bands", "sketch"), "heads")

    met = tiles(heads.select("rep", "sketch", F.explode("bands").alias("band")), "band", "rep", block)
    maybe = by_tile(met.select("band", "tile", "rep", "sketch"), "band").mapInArrow(
        _sketch_links(most_differing_bits(percent / 100)), "a long, b long")
    families = connected_components(maybe).withColumnsRenamed({"id": "rep", "component": "family"})
    weight = F.greatest("n_shingles", F.lit(block_shingles // MOST_ROWS)).alias("weight")
    families = stored(families.join(heads.select("rep", weight), "rep"), "families")
    members = tiles(families, "family", "rep", block_shingles, "weight").select("family", "tile", "rep")
    texts = docs.withColumnRenamed("doc_id", "rep")
    if families.count() <= MOST_SENT:  # the others need not move to be left out
        texts = texts.join(F.broadcast(families.select("rep")), "rep", "left_semi")
    texts = members.join(texts, "rep").select("family", "tile", "rep", "text")
    links = by_tile(texts, "family").mapInArrow(_exact_links(width, percent), "a long, b long")
    linked = connected_components(links).withColumnRenamed("id", "rep")

    classes = classes.join(linked, "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id"))
    found = signatures.select("doc_id", *same_set).join(classes, same_set, "left")
    own = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))


def keep_distinct(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, with all its columns.

    It is the one with the smallest doc_id; documents without an id come last.  Rows that
    repeat an id are judged one by one, and documents without words stay.
    """
    row, own = free_names(docs, "row", "own_id")
    rows = with_row_keys(docs, row)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), **settings)
    groups = groups.withColumnsRenamed({"doc_id": row, "component_id": "component"}).select(row, "component")
    groups = stored(groups.join(rows.select(row, F.col("doc_id").cast("long").alias(own)), row), "groups")
    first = F.min(F.struct(F.col(own).isNull().alias("unnamed"), own, row))[row]
    chosen = groups.groupBy("component").agg(first.alias(row))
    gone = stored(groups.join(chosen, row, "left_anti").select(row), "gone")
    return rows.join(gone, row, "left_anti").select(*docs.columns)
