import datetime as dt
import math

from sensorlake.schema import RAW_LINE_SCHEMA
from sensorlake.sources import raw_lines


def _lines(spark, rows):
    return spark.createDataFrame([("f.csv", i + 2, *r) for i, r in enumerate(rows)], RAW_LINE_SCHEMA)


def test_typing_and_quarantine(spark):
    rows = [
        ("sensor_id", "timestamp", "reading_type", "value", "battery_level"),  # a repeated header
        ("a", "2025-03-05 11:23:48", "light", "1.5", "90"),
        ("a", " 2025-03-05T11:23:48.123456+05:30 ", "light", " 2e3", ""),
        ("a", "2025-03-05T11:23:48Z", "light", "NaN", None),
        ("a", "05/03/2025 11:23", "light", "1", "1"),
        ("a", "1740794732", "light", "1", "1"),
        ("a", "2025-02-30 00:00:00", "light", "1", "1"),
        ("a", "2025-03-05 11:23:60", "light", "1", "1"),
        ("a", None, "light", "1", "1"),
        ("a", "   ", "light", "1", "1"),
        ("a", "2025-03-05 11:23:48", "light", "1,5", "1"),
        ("a", "2025-03-05 11:23:48", "light", "1", "n/a"),
        ("x" * 300, None, None, None, None),  # made-up radio noise line
    ]
    lines = _lines(spark, rows)
    good = {r.line_no: r for r in raw_lines.conform_lines(lines).collect()}
    assert sorted(good) == [3, 4, 5]
    assert good[3].timestamp == dt.datetime(2025, 3, 5, 11, 23, 48) and good[3].value == 1.5
    assert good[4].timestamp == dt.datetime(2025, 3, 5, 5, 53, 48, 123456)
    assert good[4].value == 2000.0 and good[4].battery_level is None
    assert math.isnan(good[5].value)
    bad = {r.line_no: r.reason for r in raw_lines.quarantine_lines(lines).collect()}
    assert bad == {6: "bad_timestamp", 7: "bad_timestamp", 8: "bad_timestamp", 9: "bad_timestamp",
                   10: "missing_timestamp", 11: "missing_timestamp", 12: "bad_value", 13: "bad_battery_level",
                   14: "missing_timestamp"}
    assert len(good) + len(bad) + 1 == len(rows)
    parsed = {r.line_no for r in raw_lines.parse_line_timestamps(lines).collect()}
    assert parsed == {3, 4, 5, 12, 13}
