import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.series import add_rolling_days, to_local_time
from sensorlake.plans import monitoring
from sensorlake.sources.marks import load_since_mark, read_loaded, read_marks
from tests.oracle import close_rows, duck_rows, spark_rows
from tests.rows import readings


@pytest.mark.parametrize("name, sql", [
    ("column_type_drift", monitoring.COLUMN_TYPE_DRIFT_SQL), ("delivery_local_times", monitoring.DELIVERY_LOCAL_TIMES_SQL),
])
def test_equals_sql(spark, small_dir, name, sql):
    found = getattr(monitoring, name)(spark, small_dir)
    ok, message = close_rows(spark_rows(found), duck_rows(sql, small_dir, found.columns))
    assert ok, message


def test_delay_counts_every_row_once(spark, small_dir):
    rows = monitoring.file_arrival_delay(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/delivery_files.parquet")
    assert rows.count() == files.count() and rows.where("backfilled_rows > n_rows").count() == 0
    parquet = rows.join(files.where("file_format = 'parquet'").select("file_name"), "file_name")
    assert parquet.agg(F.sum("n_rows")).first()[0] == spark.read.parquet(f"{small_dir}/readings.parquet").count()


def test_drift_flags_a_jump(spark, small_dir):
    rows = monitoring.per_type_calibration_drift(spark, small_dir).collect()
    assert len({(r.sensor_id, r.reading_type, r.date) for r in rows}) == len(rows)
    assert all(r.change == pytest.approx(r.daily_mean - r.trailing_mean) for r in rows if r.trailing_mean is not None)
    assert any(r.drifting for r in rows) and not all(r.drifting for r in rows)


def test_local_time_ignores_the_session_zone(spark):
    rows = readings(spark, [("s", "2025-03-09 02:30:00.9", "light", 1.0, 1.0), ("s", "2025-11-02 05:30:00", "light", 1.0, 1.0)])
    instants = spark.sql("SELECT TIMESTAMP'2025-03-09 02:30:00.9Z' AS timestamp UNION ALL SELECT TIMESTAMP'2025-11-02 05:30:00Z'")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for frame in (rows, instants):
            found = to_local_time(frame, "timestamp").orderBy("local_timestamp").collect()
            assert [r.timestamp_iso for r in found] == ["2025-03-09T08:00:00+0530", "2025-11-02T11:00:00+0530"]
            assert found[0].local_timestamp == dt.datetime(2025, 3, 9, 8, 0, 0, 900000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rolling_days_forget_values_that_left(spark):
    for huge in (1e17, float("inf")):
        rows = readings(spark, [
            ("s", "2025-03-01 10:00:00", "light", huge, 1.0), ("s", "2025-03-01 12:00:00", "light", 2.0, 1.0),
            ("s", "2025-03-08 10:00:00", "light", 4.0, 1.0), ("s", "2025-03-08 12:00:00", "light", 5.0, 1.0),
        ])
        found = add_rolling_days(rows, value="value").orderBy("timestamp").collect()
        assert [r.rolling_7d for r in found[2:]] == [3.0, 4.5]


def test_marks_survive_idle_and_stopped_runs(spark, tmp_out):
    raw, stored = f"{tmp_out}/raw", f"{tmp_out}/marks"
    marks = spark.createDataFrame([("readings", None), ("other", None)], "stream string, mark_ts timestamp_ntz")
    rows = readings(spark, [("s", f"2025-03-0{d} 10:00:00", "light", float(d), 1.0) for d in (1, 2, 3)])
    early = rows.where("value <= 2")
    assert load_since_mark(early, marks, "readings", raw, stored).rows.count() == 2
    assert load_since_mark(early, read_marks(spark, stored), "readings", raw, stored).rows.count() == 0
    rows.write.parquet(f"{raw}/attempt=stopped")  # left by a run that never stored its mark
    assert load_since_mark(rows, read_marks(spark, stored), "readings", raw, stored).rows.count() == 1
    assert read_loaded(spark, raw, stored).count() == 3
    assert read_marks(spark, stored).count() == 2
