import os

import pyarrow as pa
import pyarrow.parquet as pq
import datetime as dt
from sensorlake.sources.manifest import schema_drift


def _file(root, name, with_battery=True, n=3):
    cols = {
        "sensor_id": pa.array(["s"] * n),
        "timestamp": pa.array([dt.datetime(2025, 3, 1, 1) + dt.timedelta(minutes=i) for i in range(n)], pa.timestamp("us")),
        "reading_type": pa.array(["light"] * n),
        "value": pa.array([float(i) for i in range(n)]),
    }
    if with_battery:
        cols["battery_level"] = pa.array([50.0] * n)
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(cols), path)


def _junk(root, name):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"\x00made-up truncated upload")


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_schema_drift(spark):
    manifest = spark.createDataFrame([
        ("a", "parquet", ["sensor_id", "timestamp", "reading_type", "value", "battery_level"]),
        ("b", "parquet", ["sensor_id", "timestamp", "reading_type", "value"]),
        ("c", "csv", ["battery_level", "value", "reading_type", "timestamp", "sensor_id"]),
        ("d", "csv", ["sensor_id", "timestamp", "reading_type", "value", "battery_level", "rssi", "rssi"]),
    ], "file_name string, file_format string, columns array<string>")
    got = {r.file_name: (r.missing_columns, r.extra_columns) for r in
           schema_drift(manifest, ["sensor_id", "timestamp", "reading_type", "value", "battery_level"]).collect()}
    assert got == {"b": (["battery_level"], []), "d": ([], ["rssi"])}
