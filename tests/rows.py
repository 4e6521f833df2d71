"""Builders for small report frames used by the golden-case tests."""

from __future__ import annotations

from roadwatch.schema import CAR_REPORT_SCHEMA


def reports(spark, rows):
    """rows: dicts with any of the nine report columns (defaults fill the rest)."""
    base = dict(time=0, vid=1, spd=0, xway=0, lane=1, dir=0, seg=10, pos=53000, recv_time=None)
    full = []
    for r in rows:
        d = dict(base, **r)
        if d["recv_time"] is None:
            d["recv_time"] = d["time"]
        full.append(tuple(d[c] for c in CAR_REPORT_SCHEMA.names))
    return spark.createDataFrame(full, CAR_REPORT_SCHEMA)


def trip(vid, direction, p0, step, n, t0=0, shift_from=None, spd=60):
    """n reports 30 s apart moving ``step`` per report; seg = pos div 5280."""
    out = []
    for i in range(n):
        pos = p0 + step * i
        t = t0 + 30 * i + (1 if shift_from is not None and i >= shift_from else 0)
        out.append(dict(time=t, vid=vid, dir=direction, pos=pos, seg=pos // 5280, spd=spd))
    return out


def segment_walk(vid, steps):
    """One report per (dir, seg) entry, 30 s apart, pos = seg * 5280."""
    return [dict(time=30 * i, vid=vid, dir=d, seg=s, pos=s * 5280, spd=60)
            for i, (d, s) in enumerate(steps)]
