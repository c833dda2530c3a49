import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.hard_negatives import Block, mine_hard_negatives
from sensorlake.sources.tables import read_table


def _plain(rows, is_anchor, positives=5, negatives=5):
    """Every anchor against every row, in whole numbers."""
    usable = {}
    for key, label, vector in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[key] = min(usable.get(key, row), row)
    found = []
    for anchor in filter(is_anchor, usable):
        own, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, label) for k, (label, v) in usable.items() if k != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [(k, -s) for s, k, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p]
            found += [(anchor, positive, rank, k, -p, s) for rank, (k, s) in enumerate(fit[:negatives], 1)]
    return sorted(found)


def _mined(rows, step):
    return sorted(map(tuple, mine_hard_negatives(rows, F.col("vec_id") % step == 0).collect()))


def test_equals_comparison_of_all_rows(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").select("vec_id", "label", "embedding")
    expected = _plain([tuple(r) for r in rows.collect()], lambda k: k % 20 == 0)
    assert expected and _mined(rows, 20) == expected


def test_ties_repeats_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(3)), [float(x) for x in draw.integers(0, 3, 4) / 4]) for i in range(120)]
    nan, inf = float("nan"), float("inf")
    rows += [(0, 2, [9.0, 9.0, 9.0, 9.0]), (5, *rows[5][1:]), (200, None, [1.0] * 4), (201, 1, None), (202, 1, [1.0, None, 1.0, 1.0])]
    rows += [(203, 1, [nan, 1.0, 1.0, 1.0]), (204, 1, [inf, 1.0, 1.0, 1.0]), (None, 1, [1.0] * 4), (210, 1, [1.0, 0.5]), (220, 1, []), (230, 9, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("own column"))
    expected = _plain(rows, lambda k: k % 10 == 0)
    assert expected and _mined(table, 10) == expected
    assert _mined(table.limit(0), 10) == []


@pytest.mark.parametrize("count", [1, 5])
def test_bounds_lose_nothing(count):
    draw = np.random.default_rng(count)
    vectors = np.floor(256 * draw.normal(0, 0.3, (500, 40)))
    vectors[100:130] = vectors[99]
    block, rows = Block(vectors, np.zeros(500)), np.arange(500)[::3]
    for anchor in vectors[90:110]:
        scores = vectors @ anchor
        high = np.sort(scores[rows])[-3]
        for low, top in ((-np.inf, np.inf), (0.5 * high, high), (high, high), (high, 0)):
            best = [(0, int(r), scores[r]) for r in sorted(rows, key=lambda r: (-scores[r], r)) if low <= scores[r] <= top][:count]
            assert block.search(anchor, rows, [(low, top)], count) == best
