import math
import random

from pyspark.sql import functions as F

from sensorlake.operators import profile
from sensorlake.operators.ranking import global_row_number
from tests.rows import NAN, readings


def test_histogram_last_bin_closed(spark):
    df = readings(spark, [("s", None, "light", v, 1.0) for v in (0.0, 5.0, 10.0, NAN, None)])
    got = [(r.bin, r.n) for r in profile.histogram(df, "value", 2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_histogram_constant_range_widens(spark):
    df = readings(spark, [("s", None, "light", 3.0, 1.0)] * 4)
    rows = profile.histogram(df, "value", 10).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r.n for r in rows) == 4


def test_kde_matches_direct_sum(spark):
    rnd = random.Random(1)
    vals = [rnd.gauss(20, 5) for _ in range(300)]
    df = readings(spark, [("s", None, "light", v, 1.0) for v in vals])
    got = {r.point: r.density for r in profile.kde(df, "value", 15).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h, lo, hi = s * n ** -0.2, min(vals), max(vals)
    w = (hi - lo) / 15
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        want = w / h * sum(math.exp(-((x - v) / h) ** 2 / 2) / math.sqrt(2 * math.pi) for v in vals)
        assert math.isclose(got[k], want, rel_tol=1e-9)


def test_kde_needs_spread(spark):
    df = readings(spark, [("s", None, "light", 1.0, 1.0)] * 3)
    assert profile.kde(df, "value", 15).count() == 0


def test_global_row_number_matches_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 50), rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = global_row_number(df, ["g"], [F.col("t").asc(), F.col("v").asc()], partitions=6)
    for g in ("a", "b", None):
        part = sorted((t, v) for gg, t, v in rows if gg == g)
        cond = F.col("g").isNull() if g is None else F.col("g") == g
        mine = sorted((r.row_number, r.t, r.v) for r in got.where(cond).collect())
        assert [(t, v) for _, t, v in mine] == part and [n for n, _, _ in mine] == list(range(1, len(part) + 1))


def test_duplicate_count_and_describe(spark):
    df = readings(spark, [("s", None, "light", 1.0, 1.0)] * 3 + [("s", None, "light", NAN, None)] * 2)
    assert profile.duplicate_count(df).first().n_duplicates == 3
    d = {r.column_name: r for r in profile.describe(df).collect()}
    assert d["value"]["count"] == 3 and d["value"].std == 0.0 and d["value"].p50 == 1.0
    assert d["battery_level"]["count"] == 3


def test_correlation_needs_two_varying_pairs(spark):
    rows = [("s", None, "a", float(x), float(2 * x)) for x in range(5)] + [("s", None, "b", 1.0, 1.0), ("s", None, "b", NAN, 1.0)]
    got = {r.reading_type: r for r in profile.value_battery_corr(readings(spark, rows)).collect()}
    assert math.isclose(got["a"].corr, 1.0) and got["b"].n_pairs == 1 and got["b"].corr is None
