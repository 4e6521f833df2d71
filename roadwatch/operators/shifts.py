"""Segments whose normal speed has changed, found by cutting their history into steady spans.

Spark adds up reports by segment and minute.  The cheapest way to cut the minutes of a segment
is then found from its end backwards: the best cuts after a minute don't depend on those before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_div

_SAME = 1e-6  # costs closer than this are equal


def steady_spans(minute: np.ndarray, count: np.ndarray, total: np.ndarray, squares: np.ndarray,
                 span_cost: float, least_minutes: int) -> list[int]:
    """Where each span of the cheapest cut starts, as places in the sorted ``minute``.

    A minute has ``count`` speeds that add up to ``total``, and their squares to ``squares``.
    """
    size = len(minute)
    center = round(total.sum() / count.sum())  # small numbers keep the sums exact
    squares = squares - 2 * center * total + center**2 * count
    n, s, q = (np.concatenate([[0], np.cumsum(x)]) for x in (count, total - center * count, squares))
    cost, spans, following = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64), np.full(size, size)
    cost[size] = 0
    starts = np.append(minute, minute[-1] + 1)
    cuts, given_up = np.array([size]), np.full(size + 1, np.iinfo(np.int64).min)
    for i in range(size - 1, -1, -1):
        cuts = cuts[given_up[cuts] < minute[i]]
        open_ = cuts[starts[cuts] - minute[i] >= least_minutes]
        if i == 0:
            open_ = np.union1d(open_, [size])  # a history of any length may be one span
        if len(open_):
            spread = q[open_] - q[i] - (s[open_] - s[i]) ** 2 / (n[open_] - n[i])
            whole = spread + span_cost + cost[open_]
            best = open_[whole <= whole.min() + _SAME]
            best = best[spans[best] == spans[best].min()].min()
            cost[i], spans[i], following[i] = whole[open_ == best][0], spans[best] + 1, best
            # Where a cut at i beats a later one without paying for its span, it does so
            # for all minutes from which i can be reached.
            worse = open_[spread + cost[open_] > cost[i] + _SAME]
            given_up[worse] = np.maximum(given_up[worse], minute[i] - least_minutes)
        if np.isfinite(cost[i]):
            cuts = np.append(cuts, i)
    out, i = [], 0
    while i < size:
        out.append(i)
        i = following[i]
    return out


def speed_shifts(history: DataFrame, span_cost: float = 5000, least_minutes: int = 30) -> DataFrame:
    """Each change of a segment's mean speed: its first minute, and the mean before and after.

    A segment's history is cut into spans of at least ``least_minutes``, so that the squared
    distances of all speeds from their span's mean, plus ``span_cost`` for each span, are least.
    Ties go to fewer spans, then to earlier cuts.  Speeds that are null or outside 0 to 100 mph
    take no part, and repeated reports count each time.  A task holds one row for each minute of
    a segment, however many reports there are.
    """
    segment = ["xway", "dir", "seg"]
    speeds = history.where(F.col("spd").between(0, 100)).withColumn("spd", F.col("spd").cast("long"))
    minutes = speeds.groupBy(*segment, floor_div(F.col("time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("spd").alias("total"), F.sum(F.col("spd") * F.col("spd")).alias("squares"))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("minute")
        columns = [rows[c].to_numpy(np.int64) for c in ("minute", "reports", "total", "squares")]
        starts = steady_spans(*columns, span_cost, least_minutes)
        means = np.add.reduceat(columns[2], starts) / np.add.reduceat(columns[1], starts)
        found = rows.iloc[starts[1:]][[*segment, "minute"]]
        return found.assign(spd_before=means[:-1], spd_after=means[1:])

    return minutes.groupBy(*segment).applyInPandas(
        changes, "xway int, dir int, seg int, minute int, spd_before double, spd_after double")
