"""Near-duplicate vectors by a pivot-permutation index.

A sample of vectors serves as pivots.  Every vector is described by its nearest pivots in
order, and an inverted list for each pair of pivots holds the vectors that have both among
their nearest.  Vectors that share two or more pivots therefore meet, and only they are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.components import connected_components
from roadwatch.llm.groups import by_tile, pairs, smallest_linked, tiles, whole_tiles
from roadwatch.llm.tables import stored
from roadwatch.llm.vectors import each_length, matrix, norms, row_products, usable_vectors

MOST_PIVOTS = 4096
PROBES = 1000
FEWEST, MOST_NEAREST = 6, 24  # pivots that describe a vector
MEETING = 0.98  # the share of pairs at the threshold that is to meet


def spread_pivots(sample: np.ndarray, most: float = 0.6) -> np.ndarray:
    """Unit vectors of the sample, without those too close to one taken before.

    Else a crowded place would hold many pivots, and chance would order them.
    """
    unit = sample / norms(sample)[:, None]
    close, taken = unit @ unit.T > most, np.ones(len(unit), bool)
    for k in range(len(unit)):
        if taken[k]:
            taken[k + 1 :] &= ~close[k, k + 1 :]
    return unit[taken]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, few: int) -> np.ndarray:
    """The numbers of each vector's ``few`` nearest pivots, nearest first."""
    closeness = vectors.astype(np.float32) @ pivots.T.astype(np.float32)
    few = min(few, len(pivots))
    top = np.argpartition(-closeness, few - 1, axis=1)[:, :few]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(closeness, top, 1), axis=1, kind="stable"), 1)


def pivots_needed(probes: np.ndarray, pivots: np.ndarray, least: float) -> int:
    """How many nearest pivots must describe a vector so that pairs at the cosine ``least`` meet.

    The more pivots there are, the closer together the nearest ones lie, and the more
    easily they change.  Each probe is turned to that cosine, in directions in which the
    probes themselves differ, and it is counted how many pivots the two need to share two.
    """
    if len(probes) < 2:
        return FEWEST
    unit = probes / norms(probes)[:, None]
    aside = np.random.default_rng(4).normal(size=(len(unit), len(unit))) @ unit
    aside -= row_products(aside, unit)[:, None] * unit
    aside /= np.maximum(norms(aside), 1e-12)[:, None]
    turned = least * unit + np.sqrt(max(0.0, 1 - least * least)) * aside
    left, right = (nearest_pivots(x, pivots, MOST_NEAREST) for x in (unit, turned))
    rank = np.arange(1, left.shape[1] + 1)
    shared = np.where(left[:, :, None] == right[:, None, :], np.maximum(rank[:, None], rank), MOST_NEAREST)
    second = np.sort(shared.reshape(len(unit), -1), axis=1)[:, 1]
    return max(FEWEST, int(np.quantile(second, MEETING, method="higher")))


def _described(pivots: np.ndarray, few: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = nearest_pivots(matrix(batch.column(1)), pivots, few).astype(np.int32)
            starts = np.arange(0, order.size + 1, order.shape[1], dtype=np.int32)
            yield pa.record_batch({"rep": batch.column(0), "pivots": pa.ListArray.from_arrays(starts, order.ravel())})
    return run


def _first_shared(left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """The number of the first list in which two vectors meet, given their sorted pivots."""
    shared = np.where((left[:, :, None] == right[:, None, :]).any(axis=2), left, most)
    shared.sort(axis=1)
    return shared[:, 0].astype(np.int64) * most + shared[:, 1]


def _compared(least: float, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_tiles(batches, "list"):
            ids, lists, copies, part = (rows.column(c).to_numpy() for c in ("rep", "list", "copies", "part"))
            own, vectors = rows.column("own").to_numpy(), matrix(rows.column("vector"))
            pivots, length = np.sort(matrix(rows.column("pivots")), axis=1), norms(vectors)
            links, left, right = np.zeros(len(ids), np.int64), [], []
            for i, j in pairs(bounds, 100_000):
                fresh = own[i] | (part[i] != part[j])
                i, j = i[fresh], j[fresh]
                near = row_products(vectors[i], vectors[j]) / (length[i] * length[j]) >= least
                i, j = i[near], j[near]
                first = _first_shared(pivots[i], pivots[j], most) == lists[i]
                i, j = i[first], j[first]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                left.append(i)
                right.append(j)
            if not left:
                continue
            label = smallest_linked(len(ids), np.concatenate(left), np.concatenate(right))
            met = links > 0
            yield pa.record_batch({"a": ids[met], "b": ids[label[met]], "links": links[met]})
    return run


def link_similar(vectors: DataFrame, least: float = 0.9, block: int = 500) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group what links connect.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable, its own included) and ``kept``
    (vec_id = component_id).  Vectors without a direction (see :func:`usable_vectors`) are
    linked with nothing, and only equally long ones compare.  Equal vectors are compared
    once.  An empty table gives an empty result.

    Every link holds in double precision.  The pivots, about four times the root of the row
    count and ``MOST_PIVOTS`` at most, come from a sample, while every vector is indexed.
    Pairs whose nearest pivots hardly agree are missed: about one in fifty at the threshold,
    whatever the row count, and fewer above it.  Thresholds far below 0.9 would need more
    than ``MOST_NEAREST`` pivots a vector and miss more.
    """
    classes = usable_vectors(vectors).groupBy("vector", "length").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    groups = each_length(stored(classes, "classes"), lambda alike: _grouped(alike, least, block))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector")).join(groups, "vector", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _grouped(classes: DataFrame, least: float, block: int) -> DataFrame:
    """Links and components of distinct vectors of one length."""
    n = classes.count()
    many = max(16, min(MOST_PIVOTS, int(4 * n**0.5)))
    sample = classes.orderBy(F.xxhash64("rep", F.lit(9)), "rep").limit(many + PROBES)
    sample = np.array([r["vector"] for r in sample.select("vector").collect()])
    pivots = spread_pivots(sample[:many]) if len(sample) else np.zeros((1, 1))
    if len(pivots) == 1:  # a list needs two
        pivots = np.concatenate([pivots, -pivots])
    few = pivots_needed(sample[many:], pivots, least)
    described = stored(classes.select("rep", "vector").mapInArrow(_described(pivots, few), "rep long, pivots array<int>"), "pivots")
    many = len(pivots)
    both = F.expr(f"""flatten(transform(pivots, p -> transform(filter(pivots, q -> q > p),
                      q -> cast(p as long) * {many} + q)))""")
    met = tiles(described.select("rep", F.explode(both).alias("list")), "list", "rep", block)
    full = met.join(classes, "rep").join(described, "rep")
    found = stored(by_tile(full, "list").mapInArrow(_compared(least, many), "a long, b long, links long"), "links")
    linked = connected_components(found).withColumnRenamed("id", "rep")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    return (classes.join(counts, "rep", "left").join(linked, "rep", "left")
            .select("vector", F.coalesce("component", "rep").alias("component"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
