import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators import calibration, series
from tests.rows import readings, series as make_series


def _cal(df):
    return calibration.calibrate(df)


def test_rolling_seven_rows_example(spark):
    df = make_series(spark, range(1, 9), kind="light")
    out = series.add_series_windows(_cal(df), daily_output=None, date_output=None).orderBy("timestamp").collect()
    assert [r.rolling_7 for r in out] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_rolling_rows_cross_chunks_and_days(spark):
    # Sparse and dense stretches, ties on time, two series: compare with a whole-series window.
    rnd = random.Random(7)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for sensor in ("a", "b"):
        t = t0
        for _ in range(300):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 7, 61, 300, 1500]))
            rows.append((sensor, t, "light", float(rnd.randint(0, 50)), float(rnd.randint(0, 3))))
    df = _cal(readings(spark, rows)).dropDuplicates()
    got = series.add_series_windows(df, chunk_seconds=600)
    w = Window.partitionBy("sensor_id", "reading_type").orderBy("timestamp", "value", "battery_level")
    want = df.withColumn("want", F.avg("calibrated_value").over(w.rowsBetween(-6, 0))).withColumn(
        "want_daily", F.avg("calibrated_value").over(Window.partitionBy("sensor_id", "reading_type", F.to_date("timestamp")))
    )
    joined = got.join(want, ["sensor_id", "timestamp", "reading_type", "value", "battery_level"]).collect()
    assert len(joined) == df.count()
    for r in joined:
        assert math.isclose(r.rolling_7, r.want, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(r.daily_avg, r.want_daily, rel_tol=1e-12, abs_tol=1e-9)


def test_rolling_days_window_excludes_seven_days_back(spark):
    df = readings(spark, [("s", "2024-01-01 10:00:00", "light", 1.0, 1.0), ("s", "2024-01-08 10:00:00", "light", 3.0, 1.0)])
    out = series.add_rolling_days(_cal(df)).orderBy("timestamp").collect()
    assert [r.rolling_7d for r in out] == [1.0, 3.0]
    rows = series.add_series_windows(_cal(df), daily_output=None, date_output=None).orderBy("timestamp").collect()
    assert [r.rolling_7 for r in rows] == [1.0, 2.0]


def test_rolling_days_matches_brute_force(spark):
    rnd = random.Random(3)
    rows, t = [], dt.datetime(2024, 1, 1)
    for _ in range(400):
        t += dt.timedelta(minutes=rnd.choice([0, 10, 180, 1440, 4000]))
        rows.append(("s", t, "light", float(rnd.randint(0, 9)), float(rnd.randint(0, 9))))
    df = _cal(readings(spark, rows)).dropDuplicates()
    got = {(r.timestamp, r.value, r.battery_level): r.rolling_7d for r in series.add_rolling_days(df).collect()}
    pts = [(r.timestamp, r.calibrated_value) for r in df.collect()]
    for (t_i, v_i, b_i), value in got.items():
        window = [c for t_j, c in pts if t_i - dt.timedelta(days=7) < t_j <= t_i]
        assert math.isclose(value, sum(window) / len(window), rel_tol=1e-12, abs_tol=1e-9)


def test_local_time_and_iso_text(spark):
    df = readings(spark, [("s", "2024-01-01 20:00:00.900000", "light", 1.0, 1.0)])
    r = series.to_local_time(series.add_date(df)).first()
    assert r.date == dt.date(2024, 1, 1)
    assert r.local_timestamp == dt.datetime(2024, 1, 2, 1, 30, 0, 900000)
    assert r.timestamp_iso == "2024-01-02T01:30:00+0530"


def test_iso_text_negative_offset(spark):
    df = readings(spark, [("s", "2024-07-01 20:00:00", "light", 1.0, 1.0)])
    r = series.to_local_time(df, target_timezone="America/New_York").first()
    assert r.timestamp_iso == "2024-07-01T16:00:00-0400"


def test_row_windows_shuffle_the_rows_once(spark):
    out = series.add_series_windows(_cal(make_series(spark, range(50))))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The one on the chunk keys, used twice, and that of the small chunk table.
    assert plan.count("- Exchange hashpartitioning") == 2 and plan.count("ReusedExchange") == 1
