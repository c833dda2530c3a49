"""Enrichment jobs: daily and rolling means, local time, and the full transform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import calibration as cal_ops
from sensorlake.operators import clean, series
from sensorlake.plans import transform
from sensorlake.schema import SENSOR_ID, TIMESTAMP
from sensorlake.sources.tables import read_readings


def _complete_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_missing(clean.drop_duplicates(read_readings(spark, data_dir)))


def daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their sensor/type/UTC-day mean calibrated value."""
    df = cal_ops.calibrate(_complete_distinct(spark, data_dir))
    return series.add_daily_average(df)


def rolling_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with the mean calibrated value of their last seven readings."""
    df = cal_ops.calibrate(_complete_distinct(spark, data_dir))
    return series.add_series_windows(df, daily_output=None, date_output=None)


def rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with the mean calibrated value of their series over the last 7 days."""
    df = cal_ops.calibrate(_complete_distinct(spark, data_dir))
    return series.add_rolling_days(df)


def local_time_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with UTC date, India Standard Time wall clock and ISO text with offset."""
    df = read_readings(spark, data_dir).where(F.col(TIMESTAMP).isNotNull())
    return series.to_local_time(series.add_date(df))


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-column processed readings; the fitted scaler is stored in the work folder."""
    return transform.transform_readings(read_readings(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings in series order: sensor, type, time (a range-partitioned global sort)."""
    return series.sort_series(_complete_distinct(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed at each cleaning stage of the transform."""
    return transform.stage_counts(read_readings(spark, data_dir))


def anomaly_counts_by_sensor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed readings and flagged readings per sensor and UTC day."""
    rows = transform.transform_readings(read_readings(spark, data_dir))
    return rows.groupBy(SENSOR_ID, "date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("anomalous_reading")).alias("n_anomalous")
    )


_CAL = """CASE reading_type WHEN 'temperature' THEN value * 1.02e0 - 0.3e0
                        WHEN 'humidity' THEN value * 0.99e0 + 0.5e0 ELSE value END"""
_CLEAN = f"""
WITH c AS (
  SELECT *, {_CAL} AS calibrated_value FROM (
    SELECT DISTINCT sensor_id, "timestamp", reading_type, value, battery_level FROM readings) d
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level))
"""

# DuckDB SQL over a view `readings`, stating what each job returns; tests compare them.
DAILY_AVERAGE_SQL = _CLEAN + """
SELECT *, CAST("timestamp" AS DATE) AS date,
  avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type, CAST("timestamp" AS DATE)) AS daily_avg
FROM c
"""

ROLLING_SEVEN_ROWS_SQL = _CLEAN + """
SELECT *, avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type
  ORDER BY "timestamp", value, battery_level ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7
FROM c
"""

ROLLING_SEVEN_DAYS_SQL = _CLEAN + """
SELECT *, avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL '6 days 23:59:59.999999' PRECEDING AND CURRENT ROW) AS rolling_7d
FROM c
"""

SORTED_SERIES_SQL = """
SELECT * FROM (SELECT DISTINCT sensor_id, "timestamp", reading_type, value, battery_level FROM readings)
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)
ORDER BY sensor_id, reading_type, "timestamp", value, battery_level
"""

LOCAL_TIME_SQL = """
SELECT sensor_id, "timestamp", reading_type, value, battery_level, CAST("timestamp" AS DATE) AS date,
  "timestamp" + INTERVAL 330 MINUTE AS local_timestamp,
  strftime("timestamp" + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp_iso
FROM readings WHERE "timestamp" IS NOT NULL
"""

STAGE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, "timestamp", reading_type, value, battery_level FROM readings),
c AS (SELECT * FROM d WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)),
s AS (SELECT avg(value) AS m, stddev_samp(value) AS sd FROM c),
k AS (SELECT c.* FROM c, s WHERE s.sd IS NULL OR s.sd = 0 OR abs(value - s.m) / s.sd <= 3),
n AS (SELECT (SELECT count(*) FROM readings) AS n0, (SELECT count(*) FROM d) AS n1,
             (SELECT count(*) FROM c) AS n2, (SELECT count(*) FROM k) AS n3)
SELECT 'input' AS stage, n0 AS rows, 0 AS removed FROM n
UNION ALL SELECT 'drop_duplicates', n1, n0 - n1 FROM n
UNION ALL SELECT 'drop_missing', n2, n1 - n2 FROM n
UNION ALL SELECT 'filter_outliers', n3, n2 - n3 FROM n
UNION ALL SELECT 'output', n3, 0 FROM n
"""
