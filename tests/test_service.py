"""Sensors that need a technician, each for one reason."""

import datetime as dt

import pytest

from sensorlake.operators.service import sensors_to_service


def test_reasons_for_service(spark):
    day = lambda n: dt.datetime(2025, 4, 1) + dt.timedelta(days=n)
    # Made up for the test: "empty" loses 5 percent a day, "slow" 1, and "quiet" was last heard on day 7.
    rows = [(" empty ", day(n), 60.0 - 5 * n) for n in range(11)] + [("slow", day(n), 90.0 - n) for n in range(11)]
    rows += [("quiet", day(7), 80.0), ("drifts", day(10), 140.0), ("edge", day(8), None), (None, None, 5.0), ("retired", day(1), 9.0)]
    readings = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz, battery_level double")
    names = ["empty", "slow", "quiet", "drifts", "edge", "never"]
    registry = [(n, "farm", day(-30), None) for n in names] + [("retired", "farm", day(-30), day(5)), ("new", "farm", day(9), None)]
    registry = spark.createDataFrame(registry, "sensor_id string, farm_id string, installed_at timestamp, retired_at timestamp")
    drift = [("drifts", day(9), False), ("drifts", day(10), False), ("drifts", day(10), True), ("slow", day(9), True), ("slow", day(10), False)]
    drift = spark.createDataFrame([(s, d.date(), x) for s, d, x in drift], "sensor_id string, date date, drifting boolean")
    found = {r.sensor_id: (r.silent, r.battery_low, r.drifting, r.battery_days_left) for r in sensors_to_service(readings, registry, drift).collect()}
    assert found == {
        "empty": (False, True, False, pytest.approx(2.0)),
        "quiet": (True, False, False, None),
        "never": (True, False, False, None),
        "drifts": (False, False, True, None),
    }
    assert sensors_to_service(readings.limit(0), registry, drift).count() == 0
