"""Column names and schemas of the sensor tables."""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_ID = "sensor_id"
TIMESTAMP = "timestamp"
READING_TYPE = "reading_type"
VALUE = "value"
BATTERY = "battery_level"
FILE_NAME = "file_name"
INGESTED_AT = "ingested_at"

# The five columns of one reading, in order.
READING_COLUMNS = (SENSOR_ID, TIMESTAMP, READING_TYPE, VALUE, BATTERY)
SERIES_KEY = (SENSOR_ID, READING_TYPE)

READING_SCHEMA = T.StructType(
    [
        T.StructField(SENSOR_ID, T.StringType()),
        T.StructField(TIMESTAMP, T.TimestampNTZType()),
        T.StructField(READING_TYPE, T.StringType()),
        T.StructField(VALUE, T.DoubleType()),
        T.StructField(BATTERY, T.DoubleType()),
    ]
)

# A delivered Parquet row: the reading plus where it came from.
DELIVERED_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField(FILE_NAME, T.StringType()),
        T.StructField(INGESTED_AT, T.TimestampType()),
    ]
)

# One line of a CSV delivery, every field as text.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField(FILE_NAME, T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField(SENSOR_ID, T.StringType()),
        T.StructField(TIMESTAMP, T.StringType()),
        T.StructField(READING_TYPE, T.StringType()),
        T.StructField(VALUE, T.StringType()),
        T.StructField(BATTERY, T.StringType()),
    ]
)

# The processed form written by the transform, in order.
PROCESSED_COLUMNS = READING_COLUMNS + (
    "calibrated_value",
    "date",
    "daily_avg",
    "rolling_7",
    "anomalous_reading",
    "timestamp_iso",
    "calibrated_value_scaled",
    "battery_level_scaled",
    "daily_avg_scaled",
    "rolling_7_scaled",
)

PROCESSED_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField("calibrated_value", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_avg", T.DoubleType()),
        T.StructField("rolling_7", T.DoubleType()),
        T.StructField("anomalous_reading", T.BooleanType()),
        T.StructField("timestamp_iso", T.StringType()),
        T.StructField("calibrated_value_scaled", T.DoubleType()),
        T.StructField("battery_level_scaled", T.DoubleType()),
        T.StructField("daily_avg_scaled", T.DoubleType()),
        T.StructField("rolling_7_scaled", T.DoubleType()),
    ]
)
