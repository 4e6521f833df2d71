"""Sliding windows whose size is no multiple of their slide."""

from __future__ import annotations

from collections import Counter

import pytest

from roadwatch.operators.accidents import window_index


@pytest.mark.parametrize("size_s, slide_s", [(120, 30), (100, 30), (45, 30), (20, 30)])
def test_every_window_that_holds_a_report(spark, size_s, slide_s):
    times = [-31, -1, 0, 19, 20, 29, 44, 45, 1000]
    rows = spark.createDataFrame([(t,) for t in times], "time int")
    found = Counter(tuple(r) for r in rows.select("time", window_index("time", size_s, slide_s)).collect())
    assert found == Counter((t, k) for t in times for k in range(-10, 50) if k * slide_s <= t < k * slide_s + size_s)
