"""Streams that keep state between batches: the result is the same however they are cut, and after restarts."""

import datetime as dt
import os
import time
import zlib

import duckdb
import pytest
from sensorlake.streaming.missing_deliveries import read_missing_deliveries
from sensorlake.streaming.online_periods import read_online_periods
from sensorlake.streaming.silence_alarms import read_silence_alarms
from tests.oracle import close_rows, duck_rows, spark_rows


@pytest.fixture(scope="module")
def gappy_dir(small_dir, tmp_path_factory):
    """The smallest tables without some files' readings, and with sensors silent in some weeks (left out for the test)."""
    root = str(tmp_path_factory.mktemp("gappy"))
    kept = """WHERE crc(file_name) % 20 <> 0 AND crc(sensor_id || week("timestamp")) % 4 <> 0 OR "timestamp" IS NULL"""
    con = duckdb.connect()
    con.create_function("crc", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT")
    for table, where in {"readings": kept, "sensor_registry": "", "delivery_files": ""}.items():
        con.execute(f"COPY (FROM '{small_dir}/{table}.parquet' {where}) TO '{root}/{table}.parquet'")
    return root


def _deliver(rows, order, folder, cuts):
    """Files of the rows in the given order, cut at shares of their number, so that equal times may be parted."""
    os.makedirs(folder, exist_ok=True)
    table = rows.toPandas().sort_values(order, kind="stable")
    borders = [0, *(int(c * len(table)) for c in cuts), len(table)]
    for number, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
        table.iloc[a:b].to_parquet(f"{folder}/{number:03}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        time.sleep(0.02)


def _same(found, sql, data_dir):
    ok, msg = close_rows(spark_rows(found), duck_rows(sql, data_dir, found.columns))
    assert ok, msg
    assert found.count() > 0


CUTS = [[], [0.2, 0.21, 0.5, 0.83]]


def test_nothing_read_yet(spark, tmp_out):
    for read in (read_online_periods, read_silence_alarms, read_missing_deliveries):
        assert read(spark, f"{tmp_out}/none").count() == 0
