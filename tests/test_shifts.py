"""Changes of normal speed against a plain search over all ways to cut, and planted shifts."""

from __future__ import annotations

import numpy as np
import pytest

from roadwatch.operators.shifts import speed_shifts, steady_spans

from .rows import reports


def plain(minute, speeds, span_cost, least):
    """The cheapest cut of a short history, from every way to cut it."""
    def ways(i):
        if i == len(minute):
            yield []
        for j in range(i + 1, len(minute) + 1):
            yield from ([i, *rest] for rest in ways(j))

    best = []
    for starts in ways(0):
        ends = [*starts[1:], len(minute)]
        edges = [*minute, minute[-1] + 1]
        if len(starts) > 1 and any(edges[b] - edges[a] < least for a, b in zip(starts, ends)):
            continue
        spans = [np.concatenate(speeds[a:b]) for a, b in zip(starts, ends)]
        cost = sum(((x - x.mean()) ** 2).sum() + span_cost for x in spans)
        best.append((round(cost, 6), len(starts), starts))
    return min(best)[2]


@pytest.mark.parametrize("least", [1, 3, 8])
@pytest.mark.parametrize("seed", range(40))
def test_cheapest_cut(seed, least):
    random = np.random.default_rng(seed)
    minute = np.sort(random.choice(20, random.integers(1, 11), replace=False))
    speeds = [random.integers(0, 4, random.integers(1, 4)) * 10 for _ in minute]
    count, total, squares = (np.array([f(x) for x in speeds]) for f in (len, np.sum, lambda x: (x * x).sum()))
    for span_cost in (50, 200):
        assert steady_spans(minute, count, total, squares, span_cost, least) == plain(minute, speeds, span_cost, least)


def test_planted_shift(spark):
    def history(seg, speed):
        return [dict(time=60 * m + k, vid=k, seg=seg, spd=speed(m) + k % 3) for m in range(120) for k in range(6)]

    rows = history(1, lambda m: 60 if m < 70 else 30) + history(2, lambda m: 60)
    rows += [dict(time=0, seg=1, spd=None), dict(time=5000, seg=1, spd=255), dict(time=0, seg=3, spd=10)]
    got = speed_shifts(reports(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(0, 0, 1, 70, 61.0, 31.0)]
    assert speed_shifts(reports(spark, [])).isEmpty()
