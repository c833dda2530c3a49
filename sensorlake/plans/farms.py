"""Farms as a whole: which sensors and gateways report, and what grows under which conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import farms
from sensorlake.plans.ingestion import CONFORMED_LINES_SQL
from sensorlake.plans.transform import PROCESSED_READINGS_SQL, transform_readings
from sensorlake.session import materialize
from sensorlake.sources.raw_lines import conform_lines
from sensorlake.sources.tables import read_readings, read_table


def _reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a report of both delivery forms, written once since several steps read them."""
    columns = ["file_name", "sensor_id", "timestamp"]
    rows = read_readings(spark, data_dir, columns).unionByName(
        conform_lines(read_table(spark, data_dir, "reading_lines")).select(*columns)
    )
    return materialize(farms.reported_hours(rows, read_table(spark, data_dir, "delivery_files")), "reported-hours")


def coverage_by_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed and reporting sensors per farm and hour, to tell dead sensors from dead gateways."""
    registry = read_table(spark, data_dir, "sensor_registry")
    ids = read_table(spark, data_dir, "delivery_files", ["farm_id"]).union(registry.select("farm_id")).distinct()
    return farms.farm_coverage(_reported(spark, data_dir), registry, ids)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of installed sensors, with the hours in which their gateway was silent too."""
    return farms.outages(_reported(spark, data_dir), read_table(spark, data_dir, "sensor_registry"))


def farm_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each farm's growing conditions per local day, from the processed readings."""
    return farms.daily_conditions(
        transform_readings(read_readings(spark, data_dir)), read_table(spark, data_dir, "sensor_registry")
    )


# DuckDB SQL over views named as the tables, stating what each query returns.
_SERVICE_SQL = f"""
WITH sent AS (SELECT file_name, sensor_id, "timestamp" AS t FROM readings WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT file_name, sensor_id, "timestamp" FROM ({CONFORMED_LINES_SQL})),
reported AS (SELECT DISTINCT farm_id, trim(sensor_id, ' ') AS sensor_id, date_trunc('hour', t) AS hour
  FROM sent JOIN delivery_files USING (file_name)),
grid AS (SELECT unnest(generate_series(CAST(date_trunc('day', min(hour)) AS TIMESTAMP),
  CAST(date_trunc('day', max(hour)) AS TIMESTAMP), INTERVAL 1 HOUR)) AS hour FROM reported),
service AS (SELECT s.sensor_id, s.farm_id, g.hour, r.hour IS NOT NULL AS reporting
  FROM sensor_registry s JOIN grid g ON s.installed_at AT TIME ZONE 'UTC' <= g.hour
    AND (s.retired_at IS NULL OR s.retired_at AT TIME ZONE 'UTC' >= g.hour + INTERVAL 1 HOUR)
  LEFT JOIN reported r ON r.farm_id = s.farm_id AND r.sensor_id = s.sensor_id AND r.hour = g.hour),
heard AS (SELECT DISTINCT farm_id, hour FROM reported)
"""

COVERAGE_BY_FARM_SQL = _SERVICE_SQL + """
SELECT f.farm_id, g.hour, count(s.sensor_id) AS installed_sensors,
  count(*) FILTER (WHERE s.reporting) AS reporting_sensors, any_value(h.hour) IS NULL AS gateway_silent
FROM (SELECT farm_id FROM delivery_files UNION SELECT farm_id FROM sensor_registry) f CROSS JOIN grid g
LEFT JOIN service s ON s.farm_id = f.farm_id AND s.hour = g.hour
LEFT JOIN heard h ON h.farm_id = f.farm_id AND h.hour = g.hour
GROUP BY f.farm_id, g.hour
"""

SENSOR_OUTAGES_SQL = _SERVICE_SQL + """
, silent AS (SELECT s.*, h.hour IS NULL AS gateway_silent,
  s.hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY s.sensor_id ORDER BY s.hour) AS run
  FROM service s LEFT JOIN heard h ON h.farm_id = s.farm_id AND h.hour = s.hour WHERE NOT s.reporting)
SELECT sensor_id, farm_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
  count(*) FILTER (WHERE gateway_silent) AS gateway_hours
FROM silent GROUP BY sensor_id, farm_id, run
"""

FARM_DAILY_CONDITIONS_SQL = f"""
SELECT r.farm_id, CAST(p."timestamp" AS DATE) AS date, count(DISTINCT p.sensor_id) AS sensors,
  min(calibrated_value) FILTER (WHERE reading_type = 'temperature') AS min_temperature,
  max(calibrated_value) FILTER (WHERE reading_type = 'temperature') AS max_temperature,
  avg(calibrated_value) FILTER (WHERE reading_type = 'temperature') AS avg_temperature,
  avg(calibrated_value) FILTER (WHERE reading_type = 'humidity') AS avg_humidity,
  avg(calibrated_value) FILTER (WHERE reading_type = 'soil_moisture') AS avg_soil_moisture,
  avg(calibrated_value) FILTER (WHERE reading_type = 'light') AS avg_light
FROM ({PROCESSED_READINGS_SQL}) p LEFT JOIN sensor_registry r ON r.sensor_id = p.sensor_id
WHERE NOT anomalous_reading GROUP BY ALL
"""
