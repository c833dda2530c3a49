"""Profiling jobs over the ``readings`` table: schema, shape, summaries and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import clean, profile
from sensorlake.schema import BATTERY, FILE_NAME, INGESTED_AT, READING_COLUMNS, READING_TYPE, VALUE
from sensorlake.sources.tables import read_readings, read_table

# Delivery order used to preview rows.
DELIVERY_ORDER = (INGESTED_AT, FILE_NAME) + READING_COLUMNS


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name, type and count of present values."""
    return profile.schema_profile(_all(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of readings."""
    return profile.table_shape(_all(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing entries per column of readings."""
    return profile.null_counts(_all(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row exactly, all seven columns compared."""
    return profile.duplicate_count(_all(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of value and battery level with exact quartiles."""
    return profile.describe(_all(spark, data_dir).select(VALUE, BATTERY))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of value and battery level with sketch quartiles."""
    return profile.describe(_all(spark, data_dir).select(VALUE, BATTERY), approximate=True)


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, impossible battery levels and the value extremes."""
    return profile.invalid_values(_all(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per reading type as spelled."""
    return profile.count_by_type(_all(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-bin histogram of value."""
    return profile.histogram(_all(spark, data_dir), VALUE, 15)


def battery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histogram of battery level."""
    return profile.histogram(_all(spark, data_dir), BATTERY, 10)


def value_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curve of value, in counts per 15-bin histogram bin."""
    return profile.kde(_all(spark, data_dir), VALUE, 15)


def battery_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curve of battery level, in counts per 10-bin histogram bin."""
    return profile.kde(_all(spark, data_dir), BATTERY, 10)


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor statistics of value and battery level, types mixed."""
    return profile.sensor_stats(_all(spark, data_dir))


def value_battery_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of battery level and value within each reading type."""
    return profile.value_battery_corr(_all(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five readings in delivery order."""
    return profile.preview_rows(_all(spark, data_dir), DELIVERY_ORDER)


def series_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered points of each reading type."""
    return profile.series_by_type(_all(spark, data_dir))


def linear_fit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of value against battery level per reading type, with R²."""
    from sensorlake.operators.models import linear_fit

    return linear_fit(clean.drop_missing(read_readings(spark, data_dir)), x=BATTERY, y=VALUE, by=[READING_TYPE])


# DuckDB SQL over a view `readings`, stating what each job returns.
SCHEMA_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'sensor_id', 'string', (SELECT count(sensor_id) FROM readings)),
  (2, 'timestamp', 'timestamp_ntz', (SELECT count("timestamp") FROM readings)),
  (3, 'reading_type', 'string', (SELECT count(reading_type) FROM readings)),
  (4, 'value', 'double', (SELECT count(*) FILTER (WHERE NOT isnan(value)) FROM readings)),
  (5, 'battery_level', 'double', (SELECT count(*) FILTER (WHERE NOT isnan(battery_level)) FROM readings)),
  (6, 'file_name', 'string', (SELECT count(file_name) FROM readings)),
  (7, 'ingested_at', 'timestamp', (SELECT count(ingested_at) FROM readings))
) AS t(position, column_name, data_type, non_null)
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 7 AS n_columns FROM readings"

NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('sensor_id', (SELECT count(*) FILTER (WHERE sensor_id IS NULL) FROM readings)),
  ('timestamp', (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) FROM readings)),
  ('reading_type', (SELECT count(*) FILTER (WHERE reading_type IS NULL) FROM readings)),
  ('value', (SELECT count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM readings)),
  ('battery_level', (SELECT count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level)) FROM readings)),
  ('file_name', (SELECT count(*) FILTER (WHERE file_name IS NULL) FROM readings)),
  ('ingested_at', (SELECT count(*) FILTER (WHERE ingested_at IS NULL) FROM readings))
) AS t(column_name, n_missing)
"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS n_duplicates
"""


def _describe_sql(col: str) -> str:
    v = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
    return f"""SELECT '{col}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
  min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50,
  quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM readings"""


DESCRIBE_SQL = _describe_sql("value") + "\nUNION ALL\n" + _describe_sql("battery_level")

INVALID_VALUES_SQL = """
SELECT count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_values,
  count(*) FILTER (WHERE NOT isnan(battery_level) AND (battery_level < 0 OR battery_level > 100)) AS invalid_battery,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value, max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM readings
"""

COUNT_BY_TYPE_SQL = "SELECT reading_type, count(*) AS n_rows FROM readings WHERE reading_type IS NOT NULL GROUP BY 1"


def _histogram_sql(col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT {col} AS x FROM readings WHERE {col} IS NOT NULL AND NOT isnan({col})),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT i + 1 AS bin, lo + i * ((hi - lo) / {bins}) AS lower,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS upper
      FROM r, range({bins}) t(i))
SELECT CAST(b.bin AS INT) AS bin, b.lower, b.upper,
  (SELECT count(*) FROM v WHERE v.x >= b.lower AND (v.x < b.upper OR (b.bin = {bins} AND v.x <= b.upper))) AS n
FROM b
"""


VALUE_HISTOGRAM_SQL = _histogram_sql("value", 15)
BATTERY_HISTOGRAM_SQL = _histogram_sql("battery_level", 10)


def _kde_sql(col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT {col} AS x FROM readings WHERE {col} IS NOT NULL AND NOT isnan({col})),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT CAST(k AS INT) AS point, lo + k * (hi - lo) / 199e0 AS x, sd * pow(n, -0.2) AS h,
             (hi - lo) / {bins}e0 AS w FROM s, range(200) t(k) WHERE n >= 2 AND sd > 0)
SELECT p.point, p.x, p.w / p.h * sum(exp(-0.5 * ((p.x - v.x) / p.h) * ((p.x - v.x) / p.h)) / sqrt(2 * pi())) AS density
FROM p, v GROUP BY p.point, p.x, p.w, p.h
"""


VALUE_KDE_SQL = _kde_sql("value", 15)
BATTERY_KDE_SQL = _kde_sql("battery_level", 10)


def _stats(col: str) -> str:
    v = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
    return (f"avg({v}) AS {col}_mean, min({v}) AS {col}_min, max({v}) AS {col}_max, "
            f"stddev_samp({v}) AS {col}_std")


SENSOR_STATS_SQL = f"""
SELECT sensor_id, {_stats('value')}, {_stats('battery_level')}
FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

VALUE_BATTERY_CORR_SQL = """
WITH p AS (SELECT reading_type, battery_level AS x, value AS y FROM readings
           WHERE reading_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
             AND battery_level IS NOT NULL AND NOT isnan(battery_level)),
t AS (SELECT DISTINCT reading_type FROM readings WHERE reading_type IS NOT NULL),
g AS (SELECT reading_type, count(*) AS n, corr(y, x) AS r, var_samp(x) AS vx, var_samp(y) AS vy FROM p GROUP BY 1)
SELECT t.reading_type, coalesce(g.n, 0) AS n_pairs,
  CASE WHEN g.n >= 2 AND g.vx > 0 AND g.vy > 0 THEN g.r END AS corr
FROM t LEFT JOIN g USING (reading_type)
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM readings
ORDER BY ingested_at NULLS FIRST, file_name NULLS FIRST, sensor_id NULLS FIRST, "timestamp" NULLS FIRST,
  reading_type NULLS FIRST, value NULLS FIRST, battery_level NULLS FIRST
LIMIT 5
"""

SERIES_BY_TYPE_SQL = """
SELECT reading_type,
  row_number() OVER (PARTITION BY reading_type ORDER BY "timestamp", value NULLS LAST) AS point,
  "timestamp", value
FROM readings WHERE reading_type IS NOT NULL AND "timestamp" IS NOT NULL
"""

LINEAR_FIT_BY_TYPE_SQL = """
WITH c AS (SELECT * FROM readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)),
g AS (SELECT reading_type, count(*) AS n, regr_slope(value, battery_level) AS b,
             regr_intercept(value, battery_level) AS a, var_pop(battery_level) AS vx, var_pop(value) AS vy,
             corr(value, battery_level) AS r FROM c GROUP BY 1)
SELECT reading_type, n,
  CASE WHEN n >= 2 AND vx > 0 THEN b END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN a END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM g
"""
