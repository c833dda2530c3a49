"""Quality and coverage jobs over the ``readings`` (and ``reading_lines``) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import coverage, quality
from sensorlake.plans import ingestion
from sensorlake.schema import FILE_NAME
from sensorlake.sources.tables import read_readings, read_table


def ingest_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fields, invalid batteries and rows per delivered Parquet file."""
    return quality.ingest_audit(read_table(spark, data_dir, "readings"), by=[FILE_NAME])


def type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value type and timestamp parse check on the CSV delivery lines."""
    return quality.type_check(read_table(spark, data_dir, "reading_lines"))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values out of range per reading type."""
    return quality.range_check(read_readings(spark, data_dir))


def missing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sensor ids, timestamps and values."""
    return quality.missing_check(read_readings(spark, data_dir))


def anomaly_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gross anomalies among raw readings."""
    return quality.anomaly_pct(read_readings(spark, data_dir))


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor-hour of the coverage grid without a reading."""
    return coverage.missing_slots(read_readings(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing grid hours per sensor, grid ending at 00:00 of the last date."""
    return coverage.coverage_gaps(read_readings(spark, data_dir))


def coverage_gaps_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing grid hours per sensor, grid ending at 23:00 of the last date."""
    return coverage.coverage_gaps(read_readings(spark, data_dir), end="day_end")


def coverage_gaps_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing grid hours per sensor, grid ending at the hour of the latest reading."""
    return coverage.coverage_gaps(read_readings(spark, data_dir), end="last_reading")


def hourly_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed hours per sensor and day, zeros included."""
    return coverage.hourly_coverage_by_day(read_readings(spark, data_dir))


def missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing entries per column of readings."""
    return quality.missing_pct(read_table(spark, data_dir, "readings"))


def missing_pct_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing fields per sensor."""
    return quality.missing_pct_by_sensor(read_table(spark, data_dir, "readings"))


# DuckDB SQL over views named as the tables, stating what each job returns.
AUDIT_BY_FILE_SQL = """
SELECT file_name,
  count(*) FILTER (WHERE sensor_id IS NULL) AS missing_sensor_id,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS missing_timestamp,
  count(*) FILTER (WHERE reading_type IS NULL) AS missing_reading_type,
  count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_value,
  count(*) FILTER (WHERE NOT isnan(battery_level) AND (battery_level < 0 OR battery_level > 100)) AS invalid_battery,
  count(*) AS total_records
FROM readings GROUP BY file_name
"""

LINE_TYPE_CHECK_SQL = ingestion.LINE_TYPE_CHECK_SQL

RANGE_CHECK_SQL = """
SELECT reading_type,
  count(*) FILTER (WHERE NOT isnan(value) AND ((reading_type = 'temperature' AND (value < -40 OR value > 85))
                     OR (reading_type = 'humidity' AND (value < 0 OR value > 100)))) AS out_of_range
FROM readings GROUP BY reading_type
"""

MISSING_CHECK_SQL = """
SELECT count(*) FILTER (WHERE sensor_id IS NULL) AS missing_sensor_id,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS missing_timestamp,
  count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_value
FROM readings
"""

ANOMALY_PCT_SQL = """
SELECT count(*) AS total,
  count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value < -1000 OR value > 1000) AS anomalies,
  CASE WHEN count(*) = 0 THEN 0e0 ELSE 100e0 * count(*) FILTER (
    WHERE value IS NULL OR isnan(value) OR value < -1000 OR value > 1000) / count(*) END AS anomaly_pct
FROM readings
"""


def _grid_sql(end_expr: str) -> str:
    return f"""
WITH b AS (SELECT CAST(CAST(min("timestamp") AS DATE) AS TIMESTAMP) AS lo, {end_expr} AS hi FROM readings),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS slot FROM b WHERE lo IS NOT NULL),
sensors AS (SELECT DISTINCT sensor_id FROM readings),
seen AS (SELECT DISTINCT sensor_id, date_trunc('hour', "timestamp") AS slot FROM readings
         WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL),
missing AS (
  SELECT s.sensor_id, g.slot FROM sensors s, grid g
  WHERE NOT EXISTS (SELECT 1 FROM seen o WHERE o.sensor_id = s.sensor_id AND o.slot = g.slot))
"""


_MIDNIGHT = 'CAST(CAST(max("timestamp") AS DATE) AS TIMESTAMP)'
_DAY_END = 'CAST(CAST(max("timestamp") AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR'
_LAST = 'date_trunc(\'hour\', max("timestamp"))'

MISSING_SLOTS_SQL = _grid_sql(_MIDNIGHT) + "SELECT sensor_id, slot FROM missing"
COVERAGE_GAPS_SQL = _grid_sql(_MIDNIGHT) + "SELECT sensor_id, count(*) AS missing_hours FROM missing GROUP BY sensor_id"
COVERAGE_GAPS_DAY_END_SQL = (
    _grid_sql(_DAY_END) + "SELECT sensor_id, count(*) AS missing_hours FROM missing GROUP BY sensor_id"
)
COVERAGE_GAPS_LAST_READING_SQL = (
    _grid_sql(_LAST) + "SELECT sensor_id, count(*) AS missing_hours FROM missing GROUP BY sensor_id"
)

HOURLY_COVERAGE_BY_DAY_SQL = """
WITH b AS (SELECT min(CAST("timestamp" AS DATE)) AS lo, max(CAST("timestamp" AS DATE)) AS hi FROM readings),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL),
sensors AS (SELECT DISTINCT sensor_id FROM readings WHERE sensor_id IS NOT NULL),
seen AS (SELECT sensor_id, CAST("timestamp" AS DATE) AS date, count(DISTINCT hour("timestamp")) AS n
         FROM readings WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT s.sensor_id, d.date, coalesce(o.n, 0) AS observed_hours
FROM sensors s CROSS JOIN days d LEFT JOIN seen o ON o.sensor_id = s.sensor_id AND o.date = d.date
"""

MISSING_PCT_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE sensor_id IS NULL) AS a, count(*) FILTER (WHERE "timestamp" IS NULL) AS b,
  count(*) FILTER (WHERE reading_type IS NULL) AS c, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS d,
  count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level)) AS e,
  count(*) FILTER (WHERE file_name IS NULL) AS f, count(*) FILTER (WHERE ingested_at IS NULL) AS g FROM readings),
x AS (
  SELECT 'sensor_id' AS column_name, a AS m, n FROM c UNION ALL SELECT 'timestamp', b, n FROM c
  UNION ALL SELECT 'reading_type', c, n FROM c UNION ALL SELECT 'value', d, n FROM c
  UNION ALL SELECT 'battery_level', e, n FROM c UNION ALL SELECT 'file_name', f, n FROM c
  UNION ALL SELECT 'ingested_at', g, n FROM c)
SELECT column_name, CASE WHEN n = 0 THEN 0e0 ELSE 100e0 * m / n END AS missing_pct FROM x
"""

MISSING_PCT_BY_SENSOR_SQL = """
SELECT sensor_id, count(*) AS n_rows,
  100e0 * count(*) FILTER (WHERE "timestamp" IS NULL) / count(*) AS pct_missing_timestamp,
  100e0 * count(*) FILTER (WHERE reading_type IS NULL) / count(*) AS pct_missing_reading_type,
  100e0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS pct_missing_value,
  100e0 * count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level)) / count(*) AS pct_missing_battery_level
FROM readings GROUP BY sensor_id
"""
