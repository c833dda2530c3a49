"""Reports that combine sensors, farms and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import farms, service
from sensorlake.operators.calibration import calibrate, flag_anomalies
from sensorlake.operators.clean import drop_duplicates, drop_missing
from sensorlake.operators.hourly import hourly_series
from sensorlake.operators.matching import join_as_of, join_intervals
from sensorlake.operators.summaries import subtotals, summarize_days, trailing_profile
from sensorlake.plans.enrichment import DAILY_AVERAGE_SQL
from sensorlake.plans.farms import SENSOR_OUTAGES_SQL, sensor_outages
from sensorlake.plans.ingestion import CONFORMED_LINES_SQL
from sensorlake.plans.monitoring import per_type_calibration_drift
from sensorlake.plans.transform import PROCESSED_READINGS_SQL, transform_readings
from sensorlake.schema import READING_COLUMNS, READING_TYPE, SENSOR_ID, TIMESTAMP
from sensorlake.session import materialize
from sensorlake.sources.raw_lines import conform_lines
from sensorlake.sources.tables import read_readings, read_table


def _usable(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct complete readings, calibrated and within their physical range, with the farm of registered sensors."""
    flagged = flag_anomalies(calibrate(drop_missing(drop_duplicates(readings)))).where(~F.col("anomalous_reading"))
    return flagged.drop("anomalous_reading").join(registry.select(SENSOR_ID, farms.FARM_ID), SENSOR_ID, "left")


def vapour_pressure_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the air dries the plants at each humidity reading, by the farm's latest temperature.

    The deficit is what the air could still take up: the saturation pressure of water at that
    temperature (Tetens' formula, in kPa) times the share that is missing to full humidity.
    """
    rows = materialize(_usable(read_readings(spark, data_dir), read_table(spark, data_dir, "sensor_registry")), "usable-readings")
    temperature = rows.where(F.col(READING_TYPE) == "temperature").groupBy(farms.FARM_ID, TIMESTAMP).agg(
        F.avg("calibrated_value").alias("temperature")
    )
    humidity = rows.where(F.col(READING_TYPE) == "humidity").select(
        SENSOR_ID, TIMESTAMP, "value", "battery_level", farms.FARM_ID, F.col("calibrated_value").alias("humidity")
    )
    found = join_as_of(humidity, temperature, farms.FARM_ID, TIMESTAMP, ["temperature"], "temperature_at")
    saturation = 0.6108 * F.exp(17.27 * F.col("temperature") / (F.col("temperature") + 237.3))
    return found.withColumn("vpd_kpa", saturation * (1 - F.col("humidity") / 100))


def fill_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly series of usable readings for charts and models, with hours without readings bridged."""
    flagged = flag_anomalies(calibrate(drop_missing(drop_duplicates(read_readings(spark, data_dir)))))
    return hourly_series(flagged.where(~F.col("anomalous_reading")), "calibrated_value")


def sensors_to_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed sensors that need a technician: silent, nearly out of battery, or drifting."""
    lines = conform_lines(read_table(spark, data_dir, "reading_lines")).select(*READING_COLUMNS)
    rows = materialize(drop_duplicates(read_readings(spark, data_dir).unionByName(lines)), "readings-of-both-forms")
    return service.sensors_to_service(
        rows, read_table(spark, data_dir, "sensor_registry"), per_type_calibration_drift(spark, data_dir)
    )


def outage_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor outage: what the farm's other sensors measured meanwhile, by reading type."""
    registry = read_table(spark, data_dir, "sensor_registry")
    lines = conform_lines(read_table(spark, data_dir, "reading_lines")).select(*READING_COLUMNS)
    rows = _usable(read_readings(spark, data_dir).unionByName(lines), registry).where(F.col(farms.FARM_ID).isNotNull())
    # Outages consist of whole hours, so sums of hours are matched instead of single readings.
    value = F.col("calibrated_value")
    hour = F.date_trunc("hour", TIMESTAMP).cast("timestamp_ntz").alias("_hour")
    hours = rows.groupBy(farms.FARM_ID, F.col(SENSOR_ID).alias("_other"), READING_TYPE, hour).agg(
        F.count(value).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"), F.sum(value).alias("_sum")
    )
    outages = materialize(sensor_outages(spark, data_dir).select(SENSOR_ID, farms.FARM_ID, "first_hour", "last_hour"), "outages")
    meanwhile = join_intervals(hours, outages, farms.FARM_ID, "_hour", "first_hour", "last_hour")
    measured = meanwhile.where(F.col("_other") != F.col(SENSOR_ID)).groupBy(SENSOR_ID, "first_hour", READING_TYPE).agg(
        F.sum("_n").alias("n_readings"), F.min("_min").alias("min_value"), F.max("_max").alias("max_value"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_value"),
    )
    return outages.join(measured, [SENSOR_ID, "first_hour"], "left").select(
        SENSOR_ID, farms.FARM_ID, "first_hour", "last_hour", READING_TYPE,
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "min_value", "max_value", "avg_value",
    )


def farm_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of the processed readings by farm, sensor and local day, with all subtotals."""
    rows = transform_readings(read_readings(spark, data_dir)).withColumn("date", F.to_date(TIMESTAMP))
    rows = rows.join(read_table(spark, data_dir, "sensor_registry").select(SENSOR_ID, farms.FARM_ID), SENSOR_ID, "left")
    return subtotals(rows, [READING_TYPE], [farms.FARM_ID, SENSOR_ID, "date"], "calibrated_value", "anomalous_reading")


def trailing_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each type and day: reporting sensors and spread of values over the last 30 days, from stored daily summaries."""
    return trailing_profile(materialize(summarize_days(read_readings(spark, data_dir)), "daily-summaries"))


# DuckDB SQL over views named as the tables, stating what each query returns.
_IN_RANGE_SQL = """NOT (isnan(calibrated_value)
  OR reading_type = 'temperature' AND calibrated_value NOT BETWEEN -40 AND 85
  OR reading_type IN ('humidity', 'soil_moisture') AND calibrated_value NOT BETWEEN 0 AND 100
  OR reading_type = 'light' AND calibrated_value NOT BETWEEN 0 AND 200000)"""

VAPOUR_PRESSURE_DEFICIT_SQL = f"""
WITH u AS (SELECT d.*, r.farm_id FROM ({DAILY_AVERAGE_SQL}) d LEFT JOIN sensor_registry r USING (sensor_id) WHERE {_IN_RANGE_SQL}),
t AS (SELECT farm_id, "timestamp" AS temperature_at, avg(calibrated_value) AS temperature
  FROM u WHERE reading_type = 'temperature' AND farm_id IS NOT NULL GROUP BY ALL)
SELECT u.sensor_id, u."timestamp", u.value, u.battery_level, u.farm_id, calibrated_value AS humidity, temperature_at, temperature,
  0.6108 * exp(17.27 * temperature / (temperature + 237.3)) * (1 - calibrated_value / 100) AS vpd_kpa
FROM u ASOF LEFT JOIN t ON u.farm_id = t.farm_id AND u."timestamp" >= t.temperature_at WHERE reading_type = 'humidity'
"""

_STACKED = f"""(SELECT sensor_id, "timestamp", reading_type, value, battery_level FROM readings
  UNION ALL SELECT sensor_id, "timestamp", reading_type, value, battery_level FROM ({CONFORMED_LINES_SQL}))"""

OUTAGE_CONDITIONS_SQL = f"""
WITH o AS ({SENSOR_OUTAGES_SQL}),
u AS (SELECT d.*, r.farm_id FROM ({DAILY_AVERAGE_SQL.replace("FROM readings", f"FROM {_STACKED}")}) d JOIN sensor_registry r USING (sensor_id)
  WHERE {_IN_RANGE_SQL})
SELECT o.sensor_id, o.farm_id, first_hour, last_hour, reading_type, count(calibrated_value) AS n_readings,
  min(calibrated_value) AS min_value, max(calibrated_value) AS max_value, avg(calibrated_value) AS avg_value
FROM o LEFT JOIN u ON u.farm_id = o.farm_id AND u.sensor_id <> o.sensor_id AND u."timestamp" >= first_hour
  AND u."timestamp" < last_hour + INTERVAL 1 HOUR GROUP BY ALL
"""

FARM_REPORT_TOTALS_SQL = f"""
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(farm_id) = 0 THEN 'farm_id' END,
    CASE WHEN grouping(p.sensor_id) = 0 THEN 'sensor_id' END, CASE WHEN grouping(p.date) = 0 THEN 'date' END), ''), 'total') AS level,
  reading_type, farm_id, p.sensor_id, p.date, count(*) AS n_readings,
  count(*) FILTER (WHERE anomalous_reading) AS n_anomalous, avg(calibrated_value) AS avg_value
FROM (SELECT * REPLACE (CAST("timestamp" AS DATE) AS date) FROM ({PROCESSED_READINGS_SQL})) p LEFT JOIN sensor_registry r ON r.sensor_id = p.sensor_id
GROUP BY reading_type, CUBE (farm_id, p.sensor_id, p.date)
"""

HOURLY_SERIES_SQL = f"""
WITH u AS ({DAILY_AVERAGE_SQL}),
h AS (SELECT sensor_id, reading_type, date_trunc('hour', "timestamp") AS hour, avg(calibrated_value) AS v, count(*) AS n
  FROM u WHERE NOT coalesce(CASE reading_type WHEN 'temperature' THEN calibrated_value NOT BETWEEN -40 AND 85
    WHEN 'humidity' THEN calibrated_value NOT BETWEEN 0 AND 100 WHEN 'soil_moisture' THEN calibrated_value NOT BETWEEN 0 AND 100
    WHEN 'light' THEN calibrated_value NOT BETWEEN 0 AND 200000 END, false) GROUP BY ALL),
span AS (SELECT sensor_id, reading_type, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY 1, 2),
b AS (SELECT s.*, e.hour AS h0, e.v AS v0, e.n AS n0 FROM span s ASOF JOIN h e
  ON s.sensor_id = e.sensor_id AND s.reading_type = e.reading_type AND s.hour >= e.hour),
a AS (SELECT b.*, l.hour AS h1, l.v AS v1 FROM b ASOF JOIN h l
  ON b.sensor_id = l.sensor_id AND b.reading_type = l.reading_type AND b.hour <= l.hour)
SELECT sensor_id, reading_type, hour,
  CASE WHEN h0 = hour THEN v0 ELSE v0 + (v1 - v0) * epoch(hour - h0) / epoch(h1 - h0) END AS hourly_value,
  CASE WHEN h0 = hour THEN n0 ELSE 0 END AS n_readings,
  CASE WHEN h0 = hour THEN 0 ELSE epoch(h1 - h0) / 3600 - 1 END AS gap_hours
FROM a
"""

SENSORS_TO_SERVICE_SQL = f"""
WITH u AS (SELECT trim(sensor_id, ' ') AS sensor_id, t, battery_level FROM (
  SELECT sensor_id, "timestamp" AS t, reading_type, value, battery_level FROM readings
  UNION SELECT sensor_id, "timestamp", reading_type, value, battery_level FROM ({CONFORMED_LINES_SQL})) WHERE t IS NOT NULL),
n AS (SELECT max(t) AS now FROM u),
seen AS (SELECT sensor_id, max(t) AS last_seen FROM u GROUP BY 1),
fit AS (SELECT sensor_id, regr_slope(battery_level, x) AS b, regr_intercept(battery_level, x) AS a
  FROM (SELECT *, epoch(t - now) / 86400 AS x FROM u, n WHERE battery_level BETWEEN 0 AND 100)
  GROUP BY 1 HAVING count(DISTINCT x) > 1),
battery AS (SELECT sensor_id, -a / b AS days FROM fit WHERE b <= -0.001),
typed AS (SELECT *, avg(value) OVER (PARTITION BY reading_type) AS mu, stddev_samp(value) OVER (PARTITION BY reading_type) AS sd
  FROM ({DAILY_AVERAGE_SQL})),
daily AS (SELECT sensor_id, reading_type, date, avg(calibrated_value) AS m FROM typed
  WHERE sd IS NULL OR sd = 0 OR abs(value - mu) / sd <= 3 GROUP BY ALL),
week AS (SELECT *, avg(m) OVER w AS mean, stddev_samp(m) OVER w AS spread, count(*) OVER w AS days FROM daily
  WINDOW w AS (PARTITION BY sensor_id, reading_type ORDER BY date
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
last_day AS (SELECT sensor_id, bool_or(days >= 2 AND abs(m - mean) > greatest(0.000001, 3 * spread)) AS drifting
  FROM (SELECT *, max(date) OVER (PARTITION BY sensor_id) AS latest FROM week) WHERE date = latest GROUP BY 1)
SELECT * FROM (
  SELECT s.sensor_id, s.farm_id, last_seen, last_seen IS NULL OR last_seen < now - INTERVAL 48 HOUR AS silent,
    days AS battery_days_left, coalesce(days < 30, false) AS battery_low, coalesce(drifting, false) AS drifting
  FROM sensor_registry s CROSS JOIN n LEFT JOIN seen USING (sensor_id) LEFT JOIN battery USING (sensor_id)
    LEFT JOIN last_day USING (sensor_id)
  WHERE installed_at AT TIME ZONE 'UTC' <= now - INTERVAL 48 HOUR
    AND (retired_at IS NULL OR retired_at AT TIME ZONE 'UTC' > now))
WHERE silent OR battery_low OR drifting
"""
