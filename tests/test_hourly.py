"""Hourly series: gaps lie on a straight line, and each series keeps to its own span."""

import datetime as dt

from sensorlake.operators.hourly import hourly_series


def test_gap_is_bridged(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 4, 1, hour, minute)
    rows = [("a", "light", at(3, 59), 8.0), ("a", "light", at(3), 12.0), ("a", "light", at(6, 30), 16.0), ("b", "light", at(5), 1.0)]
    found = hourly_series(spark.createDataFrame(rows, "sensor_id string, reading_type string, timestamp timestamp_ntz, v double"), "v")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "light", at(3), 10.0, 2, 0),
        ("a", "light", at(4), 12.0, 0, 2),
        ("a", "light", at(5), 14.0, 0, 2),
        ("a", "light", at(6), 16.0, 1, 0),
        ("b", "light", at(5), 1.0, 1, 0),
    ]
    assert dict(found.dtypes)["n_readings"] == dict(found.dtypes)["gap_hours"] == "bigint"
    assert hourly_series(found.selectExpr("sensor_id", "reading_type", "hour AS timestamp", "hourly_value AS v").limit(0), "v").count() == 0
