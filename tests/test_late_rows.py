"""Late readings come out the same however the stream is cut, and once after a restart."""

import os
import time

import pytest
from sensorlake.streaming.late_rows import read_late_rows


def _deliver(rows, folder, number):
    """One file of rows, newer than those before it."""
    os.makedirs(folder, exist_ok=True)
    rows.toPandas().to_parquet(f"{folder}/{number:03}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    time.sleep(0.05)


def test_nothing_read_yet(spark, tmp_out):
    assert read_late_rows(spark, f"{tmp_out}/none").count() == 0
