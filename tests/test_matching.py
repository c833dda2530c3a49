"""Matches by time equal a search through all pairs."""

import datetime as dt

import numpy as np

from sensorlake.operators.matching import join_as_of, join_intervals


def _times(draw, n, days=4):
    return [dt.datetime(2025, 3, 1) + dt.timedelta(minutes=int(m)) for m in draw.integers(0, days * 1440, n)]


def test_latest_earlier_row_equals_search(spark):
    draw = np.random.default_rng(1)
    keys = lambda n: [None if k == 3 else f"k{k}" for k in draw.integers(0, 4, n)]
    left = [*zip(keys(200), _times(draw, 200), range(200)), ("k0", None, 200), ("k9", dt.datetime(2025, 3, 2), 201)]
    right = [*zip(keys(60), _times(draw, 60, 3), draw.random(60).tolist()), ("k0", None, 5.0), ("k1", dt.datetime(2025, 2, 1), 6.0)]
    right += [(left[0][0], left[0][1], 7.0), (left[0][0], left[0][1], 8.0)]
    found = join_as_of(
        spark.createDataFrame(left, "k string, t timestamp_ntz, n int"), spark.createDataFrame(right, "k string, t timestamp_ntz, v double"),
        "k", "t", ["v"], "at",
    )
    expected = []
    for key, at, n in left:
        match = max(((t, v) for k, t, v in right if k is not None and k == key and t and at and t <= at), default=(None, None))
        expected.append((key, at, n, *match))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == expected
    assert sum(r[3] is None for r in expected) > 10 and found.columns == ["k", "t", "n", "at", "v"]


def test_intervals_that_hold_a_point(spark):
    draw = np.random.default_rng(2)
    points = [*zip(draw.integers(0, 3, 150).tolist(), _times(draw, 150), range(150)), (None, dt.datetime(2025, 3, 1), 150), (1, None, 151)]
    starts = _times(draw, 20)
    intervals = [(k % 3, s, s + dt.timedelta(hours=7 * k), k) for k, s in enumerate(starts)] + [(2, points[0][1], points[0][1], 20), (None, starts[0], starts[1], 21)]
    pairs = join_intervals(
        spark.createDataFrame(points, "k int, t timestamp_ntz, n int"), spark.createDataFrame(intervals, "k int, a timestamp_ntz, b timestamp_ntz, m int"),
        "k", "t", "a", "b",
    )
    expected = sorted((n, m) for k, t, n in points for j, a, b, m in intervals if k is not None and k == j and t and a <= t <= b)
    assert sorted((r.n, r.m) for r in pairs.collect()) == expected
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
