import math
import random

import pytest
from tests.rows import readings


def _frame(spark, values, battery=None):
    battery = battery or [50.0] * len(values)
    return readings(spark, [("s", None, "light", v, b) for v, b in zip(values, battery)])


def _rank_gap(values, pick):
    """Distance between the rank of ``pick`` and ``target`` rank, best case over ties."""
    s = sorted(values)
    lo = sum(1 for v in s if v < pick)
    hi = sum(1 for v in s if v <= pick) - 1
    return lo, hi


def test_approximate_quartiles_within_tolerance(spark):
    from sensorlake.operators import profile

    rnd = random.Random(12)
    vals = [float(rnd.randint(0, 1000)) for _ in range(20000)]
    df = _frame(spark, vals)
    d = {r.column_name: r for r in profile.describe(df.select("value", "battery_level"), approximate=True).collect()}
    n = len(vals)
    qs = [d["value"].p25, d["value"].p50, d["value"].p75]
    assert qs == sorted(qs)
    for q, x in zip((0.25, 0.5, 0.75), qs):
        lo, hi = _rank_gap(vals, x)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
