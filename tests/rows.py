"""Small reading frames built inside tests."""

from __future__ import annotations

import datetime as dt

from sensorlake.schema import READING_SCHEMA

NAN = float("nan")


def ts(text: str) -> dt.datetime:
    """A naive (UTC wall time) timestamp from ISO text."""
    return dt.datetime.fromisoformat(text)


def readings(spark, rows):
    """Rows of (sensor_id, timestamp text or None, reading_type, value, battery_level)."""
    data = [(s, ts(t) if isinstance(t, str) else t, r, v, b) for s, t, r, v, b in rows]
    return spark.createDataFrame(data, READING_SCHEMA)


def series(spark, values, sensor="s1", kind="humidity", start="2024-01-01 00:00:00", step_minutes=5, battery=50.0):
    """One series with readings every ``step_minutes``."""
    t0 = ts(start)
    return readings(
        spark,
        [(sensor, t0 + dt.timedelta(minutes=step_minutes * i), kind, float(v), battery) for i, v in enumerate(values)],
    )
