"""Cleaning, calibration and scaling jobs over the ``readings`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import calibration as cal_ops
from sensorlake.operators import clean, scaling, split
from sensorlake.schema import BATTERY, INGESTED_AT, READING_COLUMNS, READING_TYPE, VALUE
from sensorlake.session import work_path
from sensorlake.sources.tables import read_readings, read_table

# Loads before this instant fit the scaler; later loads are scaled with the stored fit.
SCALER_FIT_CUTOFF = "2025-05-01 00:00:00+00:00"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct reading (all five columns), repeats removed."""
    return clean.drop_duplicates(read_readings(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with every field present (no null, no NaN value or battery)."""
    return clean.drop_missing(read_readings(spark, data_dir))


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings within three sample deviations of the mean of all values."""
    return clean.filter_outliers(read_readings(spark, data_dir))


def filter_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings within three sample deviations of the mean of their own reading type."""
    return clean.filter_outliers(read_readings(spark, data_dir), by=[READING_TYPE])


def correct_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with outlying values clipped to mean ± 3 sample deviations."""
    return clean.correct_outliers(read_readings(spark, data_dir))


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the built-in calibration applied."""
    return cal_ops.calibrate(read_readings(spark, data_dir))


def calibrate_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings calibrated by the farm's own ``calibration_params`` table."""
    return cal_ops.calibrate_with_table(read_readings(spark, data_dir), read_table(spark, data_dir, "calibration_params"))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated readings with the out-of-range flag."""
    return cal_ops.flag_anomalies(cal_ops.calibrate(read_readings(spark, data_dir)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and battery levels filled with each column's exact median."""
    return scaling.impute_median(read_readings(spark, data_dir))


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and battery levels filled with an approximate median (one sketch pass)."""
    return scaling.impute_median(read_readings(spark, data_dir), approximate=True)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings with value and battery level standardized."""
    df = clean.drop_missing(read_readings(spark, data_dir), columns=(VALUE, BATTERY))
    return scaling.standard_scale(df, (VALUE, BATTERY))


def scaler_fit_apply(spark: SparkSession, data_dir: str, cutoff: str = SCALER_FIT_CUTOFF) -> DataFrame:
    """Fit the scaler on loads before ``cutoff``, store it, and scale later loads with it."""
    rows = read_readings(spark, data_dir, READING_COLUMNS + (INGESTED_AT,))
    before = F.col(INGESTED_AT) < F.lit(cutoff).cast("timestamp")
    fit_load = rows.where(before).select(*READING_COLUMNS)
    apply_load = rows.where(~before | F.col(INGESTED_AT).isNull()).select(*READING_COLUMNS)
    path = work_path(spark, "scaler")
    scaling.save_scaler(scaling.fit_scaler(fit_load, (VALUE, BATTERY)), path)
    return scaling.apply_scaler(apply_load, scaling.load_scaler(spark, path))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readings row labelled train or test by the seeded exact 80/20 split."""
    return split.split_train_test(read_table(spark, data_dir, "readings"))


_CAL = """CASE reading_type WHEN 'temperature' THEN value * 1.02e0 - 0.3e0
                        WHEN 'humidity' THEN value * 0.99e0 + 0.5e0 ELSE value END"""
_FLAG = """CASE WHEN calibrated_value IS NULL OR isnan(calibrated_value) THEN true
         WHEN reading_type = 'temperature' THEN NOT (calibrated_value BETWEEN -40 AND 85)
         WHEN reading_type = 'humidity' THEN NOT (calibrated_value BETWEEN 0 AND 100)
         WHEN reading_type = 'soil_moisture' THEN NOT (calibrated_value BETWEEN 0 AND 100)
         WHEN reading_type = 'light' THEN NOT (calibrated_value BETWEEN 0 AND 200000)
         ELSE false END"""
_COLS = 'sensor_id, "timestamp", reading_type, value, battery_level'

# DuckDB SQL over a view `readings`, stating what each job returns; tests compare them.
DISTINCT_READINGS_SQL = f"SELECT DISTINCT {_COLS} FROM readings"

COMPLETE_READINGS_SQL = f"""
SELECT {_COLS} FROM readings
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)
"""

WITHIN_THREE_SD_SQL = f"""
WITH s AS (SELECT avg(value) FILTER (WHERE NOT isnan(value)) AS m,
                  stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS sd FROM readings)
SELECT {_COLS} FROM readings, s
WHERE s.sd IS NULL OR s.sd = 0 OR (value IS NOT NULL AND NOT isnan(value) AND abs(value - s.m) / s.sd <= 3)
"""

WITHIN_THREE_SD_OF_TYPE_SQL = f"""
WITH s AS (SELECT reading_type AS t, avg(value) FILTER (WHERE NOT isnan(value)) AS m,
                  stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS sd FROM readings GROUP BY reading_type)
SELECT {_COLS} FROM readings r JOIN s ON r.reading_type IS NOT DISTINCT FROM s.t
WHERE s.sd IS NULL OR s.sd = 0 OR (value IS NOT NULL AND NOT isnan(value) AND abs(value - s.m) / s.sd <= 3)
"""

CLIPPED_VALUES_SQL = """
WITH s AS (SELECT avg(value) FILTER (WHERE NOT isnan(value)) AS m,
                  stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS sd FROM readings)
SELECT sensor_id, "timestamp", reading_type,
  CASE WHEN value IS NULL OR isnan(value) THEN NULL
       WHEN s.sd IS NULL OR s.sd = 0 THEN value
       WHEN value < s.m - 3 * s.sd THEN s.m - 3 * s.sd
       WHEN value > s.m + 3 * s.sd THEN s.m + 3 * s.sd
       ELSE value END AS value,
  battery_level
FROM readings, s
"""

CALIBRATED_SQL = f"SELECT {_COLS}, {_CAL} AS calibrated_value FROM readings"

CALIBRATED_BY_TABLE_SQL = f"""
SELECT r.sensor_id, r."timestamp", r.reading_type, r.value, r.battery_level,
  CASE WHEN p.reading_type IS NOT NULL THEN r.value * p.multiplier + p."offset" ELSE r.value END AS calibrated_value
FROM readings r LEFT JOIN calibration_params p ON r.reading_type = p.reading_type
"""

FLAGGED_SQL = f"""
SELECT *, {_FLAG} AS anomalous_reading
FROM (SELECT {_COLS}, {_CAL} AS calibrated_value FROM readings)
"""

MEDIAN_FILLED_SQL = """
WITH m AS (SELECT quantile_cont(value, 0.5) FILTER (WHERE NOT isnan(value)) AS mv,
                  quantile_cont(battery_level, 0.5) FILTER (WHERE NOT isnan(battery_level)) AS mb FROM readings)
SELECT sensor_id, "timestamp", reading_type,
  CASE WHEN value IS NULL OR isnan(value) THEN m.mv ELSE value END AS value,
  CASE WHEN battery_level IS NULL OR isnan(battery_level) THEN m.mb ELSE battery_level END AS battery_level
FROM readings, m
"""

STANDARD_SCALED_SQL = f"""
WITH c AS (SELECT {_COLS} FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
             AND battery_level IS NOT NULL AND NOT isnan(battery_level)),
s AS (SELECT avg(value) AS mv, stddev_pop(value) AS sv, avg(battery_level) AS mb, stddev_pop(battery_level) AS sb FROM c)
SELECT c.*, CASE WHEN sv = 0 THEN 0 ELSE (value - mv) / sv END AS value_scaled,
  CASE WHEN sb = 0 THEN 0 ELSE (battery_level - mb) / sb END AS battery_level_scaled
FROM c, s
"""

SCALED_WITH_EARLIER_FIT_SQL = f"""
WITH f AS (SELECT * FROM readings WHERE ingested_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
s AS (SELECT quantile_cont(value, 0.5) FILTER (WHERE NOT isnan(value)) AS medv,
             avg(value) FILTER (WHERE NOT isnan(value)) AS mv,
             stddev_pop(value) FILTER (WHERE NOT isnan(value)) AS sv,
             quantile_cont(battery_level, 0.5) FILTER (WHERE NOT isnan(battery_level)) AS medb,
             avg(battery_level) FILTER (WHERE NOT isnan(battery_level)) AS mb,
             stddev_pop(battery_level) FILTER (WHERE NOT isnan(battery_level)) AS sb FROM f)
SELECT {_COLS},
  ((CASE WHEN value IS NULL OR isnan(value) THEN medv ELSE value END) - mv)
    / (CASE WHEN sv = 0 OR sv IS NULL THEN 1 ELSE sv END) AS value_scaled,
  ((CASE WHEN battery_level IS NULL OR isnan(battery_level) THEN medb ELSE battery_level END) - mb)
    / (CASE WHEN sb = 0 OR sb IS NULL THEN 1 ELSE sb END) AS battery_level_scaled
FROM readings, s
WHERE NOT (ingested_at < TIMESTAMPTZ '2025-05-01 00:00:00+00') OR ingested_at IS NULL
"""
