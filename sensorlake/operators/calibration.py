"""Calibration of raw values and flags for physically impossible readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import anomaly_flag, calibrated_value
from sensorlake.schema import READING_TYPE, VALUE


def calibrate(
    df: DataFrame,
    calibration: Mapping[str, tuple[float, float]] | None = None,
    output: str = "calibrated_value",
) -> DataFrame:
    """Add ``calibrated_value = value * multiplier + offset`` from a (type -> params) mapping.

    The mapping replaces the defaults entirely; unknown and null types pass unchanged.
    """
    return df.withColumn(output, calibrated_value(VALUE, READING_TYPE, calibration))


def calibrate_with_table(df: DataFrame, params: DataFrame, output: str = "calibrated_value") -> DataFrame:
    """Calibrate with a table ``(reading_type, multiplier, offset)``, one row per type.

    The table replaces the built-in defaults: types it does not list, and null types,
    pass unchanged. Types match exactly.
    """
    p = params.select(
        F.col("reading_type").alias("_cal_type"),
        F.col("multiplier").cast("double").alias("_cal_m"),
        F.col("offset").cast("double").alias("_cal_o"),
    )
    joined = df.join(p, df[READING_TYPE] == p["_cal_type"], "left")
    value = F.col(VALUE)
    cal = F.when(F.col("_cal_type").isNotNull(), value * F.col("_cal_m") + F.col("_cal_o")).otherwise(value)
    return joined.withColumn(output, cal).drop("_cal_type", "_cal_m", "_cal_o")


def flag_anomalies(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]] | None = None,
    calibrated: str = "calibrated_value",
    output: str = "anomalous_reading",
) -> DataFrame:
    """Add ``anomalous_reading``: the calibrated value is missing or outside its type's range."""
    return df.withColumn(output, anomaly_flag(calibrated, READING_TYPE, ranges))


def select_anomalies(df: DataFrame, flag: str = "anomalous_reading") -> DataFrame:
    """Rows flagged as anomalous."""
    return df.where(F.col(flag))
