import math

from sensorlake.operators import calibration, clean
from tests.rows import NAN, readings


def test_drop_duplicates_keeps_rows_differing_in_one_column(spark):
    df = readings(spark, [
        ("s1", "2024-01-01 00:00:00", "temperature", 20.0, 50.0),
        ("s1", "2024-01-01 00:00:00", "temperature", 20.0, 50.0),
        ("s1", "2024-01-01 00:00:00", "temperature", 20.0, 51.0),
    ])
    assert clean.drop_duplicates(df).count() == 2


def test_drop_duplicates_treats_nulls_and_nan_as_equal(spark):
    df = readings(spark, [(None, None, None, NAN, None), (None, None, None, NAN, None)])
    assert clean.drop_duplicates(df).count() == 1


def test_drop_missing_keeps_empty_strings_only(spark):
    df = readings(spark, [
        ("s1", "2024-01-01 00:00:00", "light", NAN, 50.0),
        ("s1", "2024-01-01 00:00:00", "light", 1.0, None),
        ("", "2024-01-01 00:00:00", "light", 1.0, 50.0),
    ])
    out = clean.drop_missing(df).collect()
    assert [r.sensor_id for r in out] == [""]


def _values(spark, values):
    return readings(spark, [("s1", "2024-01-01 00:00:00", "light", v, 50.0) for v in values])


def test_outlier_dropped_with_ten_zeros(spark):
    out = clean.filter_outliers(_values(spark, [0.0] * 10 + [100.0]))
    assert sorted(r.value for r in out.collect()) == [0.0] * 10


def test_outlier_kept_with_nine_zeros(spark):
    assert clean.filter_outliers(_values(spark, [0.0] * 9 + [100.0])).count() == 10


def test_constant_or_single_value_keeps_everything_even_nulls(spark):
    assert clean.filter_outliers(_values(spark, [5.0, 5.0, None])).count() == 3
    assert clean.filter_outliers(_values(spark, [5.0])).count() == 1


def test_null_value_dropped_when_values_vary(spark):
    assert clean.filter_outliers(_values(spark, [1.0, 2.0, None])).count() == 2


def test_outliers_by_type_use_their_own_statistics(spark):
    rows = [("s", "2024-01-01 00:00:00", "a", 0.0, 1.0)] * 10 + [("s", "2024-01-01 00:00:00", "a", 100.0, 1.0)]
    rows += [("s", "2024-01-01 00:00:00", "b", 1000.0 + i, 1.0) for i in range(5)]
    out = clean.filter_outliers(readings(spark, rows), by=["reading_type"])
    assert out.where("reading_type = 'a'").count() == 10
    assert out.where("reading_type = 'b'").count() == 5


def test_correct_outliers_clips_and_nulls_nan(spark):
    out = clean.correct_outliers(_values(spark, [0.0] * 10 + [100.0, NAN])).collect()
    vals = [r.value for r in out]
    assert vals.count(None) == 1
    clipped = max(v for v in vals if v is not None)
    present = [0.0] * 10 + [100.0]
    mean = sum(present) / 11
    sd = math.sqrt(sum((x - mean) ** 2 for x in present) / 10)
    assert math.isclose(clipped, mean + 3 * sd)


def test_calibration_defaults(spark):
    df = readings(spark, [
        ("s", "2024-01-01 00:00:00", "temperature", 10.0, 1.0),
        ("s", "2024-01-01 00:00:00", "humidity", 10.0, 1.0),
        ("s", "2024-01-01 00:00:00", "pressure", 10.0, 1.0),
        ("s", "2024-01-01 00:00:00", "Temperature", 10.0, 1.0),
    ])
    got = {r.reading_type: r.calibrated_value for r in calibration.calibrate(df).collect()}
    assert math.isclose(got["temperature"], 9.9) and math.isclose(got["humidity"], 10.4)
    assert got["pressure"] == 10.0 and got["Temperature"] == 10.0


def test_calibration_table_replaces_defaults(spark):
    params = spark.createDataFrame([("light", 2.0, 1.0)], "reading_type string, multiplier double, offset double")
    df = readings(spark, [("s", None, "light", 3.0, 1.0), ("s", None, "temperature", 3.0, 1.0), ("s", None, None, NAN, 1.0)])
    got = [(r.reading_type, r.calibrated_value) for r in calibration.calibrate_with_table(df, params).collect()]
    assert ("light", 7.0) in got and ("temperature", 3.0) in got
    assert any(t is None and math.isnan(v) for t, v in got)


def test_flags_follow_calibrated_ranges(spark):
    df = readings(spark, [
        ("s", None, "temperature", 84.0, 1.0),
        ("s", None, "soil_moisture", 100.0, 1.0),
        ("s", None, "soil_moisture", 101.0, 1.0),
        ("s", None, "light", 50000.0, 1.0),
        ("s", None, "pressure", NAN, 1.0),
        ("s", None, "pressure", None, 1.0),
    ])
    out = calibration.flag_anomalies(calibration.calibrate(df)).collect()
    flags = [(r.reading_type, r.value, r.anomalous_reading) for r in out]
    assert ("temperature", 84.0, True) in flags
    assert ("soil_moisture", 100.0, False) in flags and ("soil_moisture", 101.0, True) in flags
    assert ("light", 50000.0, False) in flags
    assert all(f is True for t, v, f in flags if t == "pressure")
