"""Daily summaries answer for ranges of days within their stated error."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.summaries import summarize_days, trailing_profile
from sensorlake.sources.tables import read_readings
from tests.rows import NAN, readings


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_trailing_month_is_close_to_exact(spark, request, tables):
    rows = read_readings(spark, request.getfixturevalue(tables)).where("timestamp IS NOT NULL")
    found = trailing_profile(summarize_days(rows)).collect()
    exact = {}
    for r in rows.select("reading_type", F.to_date("timestamp").alias("date"), "sensor_id", "value").collect():
        exact.setdefault((r.reading_type, r.date), []).append((r.sensor_id, r.value))
    assert {(r.reading_type, r.date) for r in found} == exact.keys()
    for row in found:
        own = [x for (kind, day), some in exact.items() if kind == row.reading_type and 0 <= (row.date - day).days < 30 for x in some]
        values = [v for _, v in own if v is not None and v == v]
        sensors = len({s for s, _ in own if s is not None})
        assert row.n_readings == len(own) and abs(row.sensors - sensors) <= max(1, 0.05 * sensors)
        for q, p in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            if not values:
                assert p is None
                continue
            assert p in values
            assert sum(v < p for v in values) <= (q + 0.01) * len(values) and sum(v <= p for v in values) >= (q - 0.01) * len(values)


def test_days_without_values_and_empty_tables(spark):
    rows = readings(spark, [("a", "2025-03-01 00:00:00", None, None, 1.0), (None, "2025-03-02 00:00:00", None, NAN, 1.0), ("a", None, "light", 1.0, 1.0)])
    found = trailing_profile(summarize_days(rows), days=1).orderBy("date").collect()
    assert [(r.reading_type, r.n_readings, r.sensors, r.p50) for r in found] == [(None, 1, 1, None), (None, 1, 0, None)]
    assert trailing_profile(summarize_days(rows.limit(0))).count() == 0
