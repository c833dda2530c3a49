"""Typing the text fields of CSV deliveries into the reading schema.

Each line is typed once: the timestamp by the strict rules of
``parse_timestamp_text``, the numbers by ``parse_decimal_text``. Repeated header lines
(``sensor_id`` exactly ``'sensor_id'``) vanish. A line whose timestamp parses and whose
non-empty numbers parse is a reading; every other line goes to the quarantine with
the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import parse_decimal_text, parse_timestamp_text
from sensorlake.schema import BATTERY, FILE_NAME, READING_TYPE, SENSOR_ID, TIMESTAMP, VALUE

QUARANTINE_REASONS = ("missing_timestamp", "bad_timestamp", "bad_value", "bad_battery_level")


def is_header(sensor_id: str | Column = SENSOR_ID) -> Column:
    c = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    return F.coalesce(c == F.lit("sensor_id"), F.lit(False))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with typed ``_ts``, ``_value``, ``_battery`` and the quarantine ``_reason``."""
    ts = parse_timestamp_text(TIMESTAMP)
    value, value_ok = parse_decimal_text(VALUE)
    battery, battery_ok = parse_decimal_text(BATTERY)
    text = F.trim(F.col(TIMESTAMP))
    reason = (
        F.when(text.isNull() | (text == ""), F.lit("missing_timestamp"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(~value_ok, F.lit("bad_value"))
        .when(~battery_ok, F.lit("bad_battery_level"))
    )
    return lines.where(~is_header()).select(
        "*", ts.alias("_ts"), value.alias("_value"), battery.alias("_battery"), reason.alias("_reason")
    )


def conform_lines(lines: DataFrame) -> DataFrame:
    """Lines typed as readings: file_name, line_no and the five typed reading columns."""
    return typed_lines(lines).where(F.col("_reason").isNull()).select(
        FILE_NAME,
        "line_no",
        SENSOR_ID,
        F.col("_ts").alias(TIMESTAMP),
        READING_TYPE,
        F.col("_value").alias(VALUE),
        F.col("_battery").alias(BATTERY),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with the reason and their raw text fields."""
    return typed_lines(lines).where(F.col("_reason").isNotNull()).select(
        FILE_NAME, "line_no", F.col("_reason").alias("reason"), SENSOR_ID, TIMESTAMP, READING_TYPE, VALUE, BATTERY
    )


def parse_line_timestamps(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, timestamp) of the lines whose timestamp text parses."""
    ts = parse_timestamp_text(TIMESTAMP)
    return lines.select(FILE_NAME, "line_no", ts.alias(TIMESTAMP)).where(F.col(TIMESTAMP).isNotNull())
