import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.sources.drifted_files import incomplete_files, read_drifted_files


def test_every_declared_type_is_read(spark, tmp_out):
    time = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    # Made-up deliveries: value as text, time as an instant, no battery level.
    tables = {
        "a/text.parquet": {"sensor_id": ["s"], "timestamp": [time], "reading_type": ["light"],
                           "value": ["NaN"], "battery_level": [1.5]},
        "a/zoned.parquet": {"sensor_id": ["s"], "timestamp": [time.replace(tzinfo=dt.timezone.utc)], "value": [2.0]},
        "b/usual.parquet": {"sensor_id": ["s"], "timestamp": [time], "reading_type": ["light"],
                            "value": [3.0], "battery_level": [None]},
    }
    for name, columns in tables.items():
        os.makedirs(os.path.dirname(os.path.join(tmp_out, name)), exist_ok=True)
        table = pa.table(columns)
        if name == "b/usual.parquet":
            table = table.set_column(4, "battery_level", pa.array([None], pa.float64()))
        pq.write_table(table, os.path.join(tmp_out, name))
    files = spark.createDataFrame([(n,) for n in tables], "file_name string")
    kinds = {"sensor_id": "string", "timestamp": "timestamp_ntz", "reading_type": "string", "value": "double",
             "battery_level": "double"}
    schemas = spark.createDataFrame([
        ("a/text.parquet", list((kinds | {"value": "string"}).items())),
        ("a/zoned.parquet", [("timestamp", "timestamp"), ("sensor_id", "string"), ("value", "double")]),
    ], "file_name string, fields array<struct<name: string, type: string>>")
    rows = sorted((tuple(r) for r in read_drifted_files(spark, tmp_out, files, schemas).collect()), key=lambda r: r[-1])
    assert str(rows) == str([
        ("s", time, "light", float("nan"), 1.5, "a/text.parquet"),
        ("s", time, None, 2.0, None, "a/zoned.parquet"),
        ("s", time, "light", 3.0, None, "b/usual.parquet"),
    ])


def test_no_row_is_lost_unreported(spark, tmp_out):
    # Made-up deliveries: one of text that no table declares, one damaged in the middle, one cut off.
    n = 40_000
    columns = {"sensor_id": ["s"] * n, "timestamp": [dt.datetime(2025, 3, 9)] * n, "reading_type": ["light"] * n, "battery_level": [1.0] * n}
    values = [i * 0.37 for i in range(n)]
    for name, own in (("text", [str(v) for v in values]), ("damaged", values), ("cut", values), ("whole", values)):
        pq.write_table(pa.table(columns | {"value": own}), f"{tmp_out}/{name}.parquet", row_group_size=n // 8, compression="gzip")
    size = os.path.getsize(f"{tmp_out}/damaged.parquet")
    with open(f"{tmp_out}/damaged.parquet", "r+b") as file:
        file.seek(size // 2)
        file.write(b"\xff" * (size // 6))
    os.truncate(f"{tmp_out}/cut.parquet", size // 2)
    files = spark.createDataFrame([(f"{f}.parquet",) for f in ("text", "damaged", "cut", "whole", "absent")], "file_name string")
    schemas = spark.createDataFrame([], "file_name string, fields array<struct<name: string, type: string>>")
    rows = read_drifted_files(spark, tmp_out, files, schemas)
    loaded = {r.file_name: (r.n, r.total) for r in rows.groupBy("file_name").agg(F.count("value").alias("n"), F.sum("value").alias("total")).collect()}
    assert loaded["text.parquet"] == loaded["whole.parquet"] == (n, pytest.approx(sum(values)))
    short = {r.file_name: (r.n_rows, r.n_loaded) for r in incomplete_files(spark, tmp_out, files, rows).collect()}
    assert short.keys() == {"damaged.parquet", "cut.parquet", "absent.parquet"}
    assert short["damaged.parquet"][0] == n > short["damaged.parquet"][1]
    assert short["cut.parquet"] == short["absent.parquet"] == (None, 0)
