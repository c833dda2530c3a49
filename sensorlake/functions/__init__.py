"""Column expressions shared by the operators."""

from sensorlake.functions.expressions import (
    anomaly_flag,
    calibrated_value,
    epoch_seconds,
    hour_start,
    is_missing,
    iso_text,
    parse_decimal_text,
    parse_timestamp_text,
    present,
)

__all__ = [
    "anomaly_flag",
    "calibrated_value",
    "epoch_seconds",
    "hour_start",
    "is_missing",
    "iso_text",
    "parse_decimal_text",
    "parse_timestamp_text",
    "present",
]
