"""Watching the deliveries: types that drift, files that come late, sensors that wander off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators import restatement
from sensorlake.operators.calibration import calibrate
from sensorlake.operators.clean import drop_duplicates, drop_missing, filter_outliers
from sensorlake.operators.series import to_local_time
from sensorlake.plans.cleaning import CALIBRATED_SQL
from sensorlake.schema import READING_SCHEMA
from sensorlake.session import work_path
from sensorlake.sources.raw_lines import conform_lines
from sensorlake.sources.tables import read_readings, read_table

DRIFT_DEVIATIONS = 3.0
DRIFT_LEAST = 0.000001


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery files that declare a reading column with another type than expected; the first of equal names counts."""
    expected = F.array(*[
        F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in READING_SCHEMA
    ])
    files = read_table(spark, data_dir, "file_schemas").select("file_name", "fields", F.explode(expected).alias("e"))
    found = F.get(F.filter("fields", lambda f: f["name"] == F.col("e.name")), F.lit(0))
    return files.withColumn("found", found).where(
        F.col("found").isNotNull() & ~F.lower("found.type").eqNullSafe(F.col("e.type"))
    ).select(
        "file_name",
        F.col("e.name").alias("column_name"),
        F.col("e.type").alias("expected_type"),
        F.col("found.type").alias("found_type"),
    )


def delivery_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each delivery arrived, in India Standard Time and as ISO 8601 text."""
    files = read_table(spark, data_dir, "delivery_files", ["file_name", "arrived_at"])
    return to_local_time(files, "arrived_at", output="local_arrival", iso_output="arrival_iso")


def file_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: hours from the end of its day to its arrival, its rows, and those measured on earlier days."""
    files = read_table(spark, data_dir, "delivery_files", ["file_name", "farm_id", "delivery_date", "arrived_at"])
    rows = read_readings(spark, data_dir, ["file_name", "timestamp"]).unionByName(
        conform_lines(read_table(spark, data_dir, "reading_lines")).select("file_name", "timestamp")
    )
    # Rows are counted per file and day first, so no file's rows ever meet in one task.
    days = rows.groupBy("file_name", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    joined = files.join(days, "file_name", "left")
    end = F.unix_date(F.date_add("delivery_date", 1)).cast("long") * 86_400_000_000
    return joined.groupBy("file_name", "farm_id", "delivery_date", "arrived_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("day") < F.col("delivery_date"), F.col("n"))), F.lit(0)).alias("backfilled_rows"),
    ).select(
        "file_name",
        "farm_id",
        "delivery_date",
        ((F.unix_micros("arrived_at") - end) / 3_600_000_000).alias("delay_hours"),
        "n_rows",
        "backfilled_rows",
    )


def per_type_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day: the mean calibrated value against the seven days before, flagged where it moved too far."""
    clean = filter_outliers(drop_missing(drop_duplicates(read_readings(spark, data_dir))), by=["reading_type"])
    series = ["sensor_id", "reading_type"]
    daily = calibrate(clean).groupBy(*series, F.to_date("timestamp").alias("date")).agg(
        F.avg("calibrated_value").alias("daily_mean")
    )
    week = Window.partitionBy(*series).orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    change = F.col("daily_mean") - F.col("trailing_mean")
    far = (F.abs("change") > DRIFT_LEAST) & (F.abs("change") > DRIFT_DEVIATIONS * F.col("deviation"))
    return (
        daily.withColumn("trailing_mean", F.avg("daily_mean").over(week))
        .withColumn("deviation", F.stddev_samp("daily_mean").over(week))
        .withColumn("days", F.count("daily_mean").over(week))
        .withColumn("change", change)
        .withColumn("drifting", F.coalesce((F.col("days") >= 2) & far, F.lit(False)))
        .select(*series, "date", "daily_mean", "trailing_mean", "change", "drifting")
    )


def restate_daily_averages(spark: SparkSession, data_dir: str, since: str = "2025-05-01 00:00:00Z") -> DataFrame:
    """Store the daily averages of what was loaded before ``since``, correct them by the rest, and list what changed."""
    rows = read_table(spark, data_dir, "readings")
    early = F.col("ingested_at") < F.lit(since).cast("timestamp")
    path = work_path(spark, "daily-averages")
    restatement.store_daily_averages(rows.where(early), path)
    return restatement.restate_daily_averages(spark, path, rows.where(early), rows.where(~early))


# DuckDB SQL over views named as the tables, stating what each query returns.
COLUMN_TYPE_DRIFT_SQL = """
WITH expected(column_name, expected_type) AS (VALUES ('sensor_id', 'string'), ('timestamp', 'timestamp_ntz'),
  ('reading_type', 'string'), ('value', 'double'), ('battery_level', 'double')),
found AS (SELECT file_name, column_name, expected_type,
  list_filter(fields, lambda f: f.name = column_name) AS same FROM file_schemas, expected)
SELECT file_name, column_name, expected_type, same[1].type AS found_type FROM found
WHERE len(same) > 0 AND lower(same[1].type) IS DISTINCT FROM expected_type
"""

DELIVERY_LOCAL_TIMES_SQL = """
SELECT file_name, arrived_at, (arrived_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS local_arrival,
  strftime((arrived_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS arrival_iso
FROM delivery_files
"""

RESTATED_AVERAGES_SQL = f"""
WITH first_sent AS (SELECT sensor_id, "timestamp", reading_type, value, battery_level, min(ingested_at) AS sent
  FROM readings WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value) AND battery_level IS NOT NULL AND NOT isnan(battery_level)
  GROUP BY ALL),
calibrated AS (SELECT c.*, f.sent < TIMESTAMPTZ '2025-05-01 00:00:00+00' AS early
  FROM ({CALIBRATED_SQL}) c JOIN first_sent f USING (sensor_id, "timestamp", reading_type, value, battery_level)),
once AS (SELECT DISTINCT sensor_id, reading_type, "timestamp", value, battery_level, calibrated_value, early FROM calibrated)
SELECT sensor_id, reading_type, CAST("timestamp" AS DATE) AS date,
  count(*) FILTER (WHERE early) AS n_before, avg(calibrated_value) FILTER (WHERE early) AS avg_before,
  count(*) AS n_after, avg(calibrated_value) AS avg_after
FROM once GROUP BY ALL HAVING count(*) FILTER (WHERE early) BETWEEN 1 AND count(*) - 1
"""
