"""The transform: clean, calibrate, enrich, localize and scale readings.

Order of steps: drop exact repeats, drop rows with a missing field, drop z-score
outliers (global mean and sample deviation), calibrate, add the UTC date, daily mean
and 7-row rolling mean, flag out-of-range values, convert the timestamp to local time
with ISO text, and standardize four columns. The enriched rows are written once to
the work folder before the scaling statistics are fitted, so the shuffles upstream
run only once; the fitted statistics are stored as a table for later loads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.config import INPUT_TIMEZONE, LOCAL_TIMEZONE, ROLLING_ROWS, SCALED_COLUMNS, Z_THRESHOLD
from sensorlake.operators.calibration import calibrate, flag_anomalies
from sensorlake.operators.clean import drop_duplicates, drop_missing, filter_outliers
from sensorlake.operators.scaling import apply_scaler, fit_scaler, save_scaler
from sensorlake.operators.series import add_series_windows
from sensorlake.functions import iso_text
from sensorlake.schema import PROCESSED_COLUMNS, READING_COLUMNS, TIMESTAMP, VALUE
from sensorlake.session import materialize, work_path


def clean_readings(df: DataFrame, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Repeats, missing fields and global z-score outliers removed, five reading columns."""
    return filter_outliers(drop_missing(drop_duplicates(df.select(*READING_COLUMNS))), VALUE, z_threshold)


def enrich_readings(
    df: DataFrame,
    calibration: Mapping[str, tuple[float, float]] | None = None,
    ranges: Mapping[str, tuple[float, float]] | None = None,
    rolling_rows: int = ROLLING_ROWS,
    input_timezone: str = INPUT_TIMEZONE,
    local_timezone: str = LOCAL_TIMEZONE,
    chunk_seconds: int = 21600,
) -> DataFrame:
    """Calibrated, windowed, flagged and localized rows: the first 11 processed columns."""
    cal = calibrate(df, calibration)
    windows = add_series_windows(cal, "calibrated_value", rolling_rows, chunk_seconds=chunk_seconds)
    flagged = flag_anomalies(windows, ranges)
    ts = F.col(TIMESTAMP)
    local = F.convert_timezone(F.lit(input_timezone), F.lit(local_timezone), ts)
    utc = F.convert_timezone(F.lit(input_timezone), F.lit("UTC"), ts)
    return flagged.withColumn("timestamp_iso", iso_text(local, utc)).withColumn(TIMESTAMP, local).select(
        *PROCESSED_COLUMNS[:11]
    )


def transform_readings(
    df: DataFrame,
    calibration: Mapping[str, tuple[float, float]] | None = None,
    ranges: Mapping[str, tuple[float, float]] | None = None,
    z_threshold: float = Z_THRESHOLD,
    rolling_rows: int = ROLLING_ROWS,
    input_timezone: str = INPUT_TIMEZONE,
    local_timezone: str = LOCAL_TIMEZONE,
    chunk_seconds: int = 21600,
    scaler_path: str | None = None,
) -> DataFrame:
    """The 15-column processed readings. Stores the fitted scaler at ``scaler_path``
    (a new work folder when not given)."""
    enriched = enrich_readings(
        clean_readings(df, z_threshold), calibration, ranges, rolling_rows, input_timezone, local_timezone,
        chunk_seconds,
    )
    staged = materialize(enriched, "transform")
    stats = fit_scaler(staged, SCALED_COLUMNS)
    save_scaler(stats, scaler_path or work_path(df.sparkSession, "scaler"))
    return apply_scaler(staged, stats).select(*PROCESSED_COLUMNS)


STAGE_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("removed", T.LongType())]
)


def stage_counts(df: DataFrame, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Rows after each cleaning stage of the transform and rows each stage removed."""
    base = df.select(*READING_COLUMNS)
    deduped = drop_duplicates(base)
    complete = drop_missing(deduped)
    staged = materialize(complete, "stages")
    kept = filter_outliers(staged, VALUE, z_threshold)
    counts = [
        ("input", base.count()),
        ("drop_duplicates", deduped.count()),
        ("drop_missing", staged.count()),
        ("filter_outliers", kept.count()),
    ]
    counts.append(("output", enrich_readings(kept).count()))
    rows = [(name, n, 0 if i == 0 else counts[i - 1][1] - n) for i, (name, n) in enumerate(counts)]
    return df.sparkSession.createDataFrame(rows, STAGE_SCHEMA)


# DuckDB SQL of the processed readings over a view `readings`; tests compare the
# transform with it. Windows here run over whole series, which is fine at test sizes.
def processed_sql(source: str) -> str:
    """DuckDB SQL of the processed form of the readings in relation ``source``."""
    return PROCESSED_TEMPLATE.replace("{source}", source)


PROCESSED_TEMPLATE = """
WITH base AS (
  SELECT DISTINCT sensor_id, "timestamp", reading_type, value, battery_level FROM {source}
), complete AS (
  SELECT * FROM base
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)
), stats AS (
  SELECT avg(value) AS m, stddev_samp(value) AS s FROM complete
), kept AS (
  SELECT c.* FROM complete c, stats
  WHERE stats.s IS NULL OR isnan(stats.s) OR stats.s = 0 OR abs(c.value - stats.m) / stats.s <= 3
), cal AS (
  SELECT *,
    CASE reading_type WHEN 'temperature' THEN value * 1.02e0 - 0.3e0
                      WHEN 'humidity' THEN value * 0.99e0 + 0.5e0
                      ELSE value END AS calibrated_value,
    CAST("timestamp" AS DATE) AS date
  FROM kept
), win AS (
  SELECT *,
    avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type, date) AS daily_avg,
    avg(calibrated_value) OVER (PARTITION BY sensor_id, reading_type
        ORDER BY "timestamp", value, battery_level ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7
  FROM cal
), flagged AS (
  SELECT *,
    CASE WHEN calibrated_value IS NULL OR isnan(calibrated_value) THEN true
         WHEN reading_type = 'temperature' THEN NOT (calibrated_value BETWEEN -40 AND 85)
         WHEN reading_type = 'humidity' THEN NOT (calibrated_value BETWEEN 0 AND 100)
         WHEN reading_type = 'soil_moisture' THEN NOT (calibrated_value BETWEEN 0 AND 100)
         WHEN reading_type = 'light' THEN NOT (calibrated_value BETWEEN 0 AND 200000)
         ELSE false END AS anomalous_reading
  FROM win
), loc AS (
  SELECT sensor_id, "timestamp" + INTERVAL 330 MINUTE AS "timestamp", reading_type, value, battery_level,
    calibrated_value, date, daily_avg, rolling_7, anomalous_reading,
    strftime("timestamp" + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp_iso
  FROM flagged
), st AS (
  SELECT avg(calibrated_value) AS m1, stddev_pop(calibrated_value) AS s1,
         avg(battery_level) AS m2, stddev_pop(battery_level) AS s2,
         avg(daily_avg) AS m3, stddev_pop(daily_avg) AS s3,
         avg(rolling_7) AS m4, stddev_pop(rolling_7) AS s4
  FROM loc
)
SELECT loc.*,
  CASE WHEN s1 = 0 THEN 0 ELSE (calibrated_value - m1) / s1 END AS calibrated_value_scaled,
  CASE WHEN s2 = 0 THEN 0 ELSE (battery_level - m2) / s2 END AS battery_level_scaled,
  CASE WHEN s3 = 0 THEN 0 ELSE (daily_avg - m3) / s3 END AS daily_avg_scaled,
  CASE WHEN s4 = 0 THEN 0 ELSE (rolling_7 - m4) / s4 END AS rolling_7_scaled
FROM loc, st
"""

PROCESSED_READINGS_SQL = processed_sql("readings")
