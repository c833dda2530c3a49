"""Reading the sensor tables from a folder of Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import READING_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``; selecting ``columns`` prunes the Parquet scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_readings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = READING_COLUMNS) -> DataFrame:
    """The delivered Parquet readings; by default only the five reading columns."""
    return read_table(spark, data_dir, "readings", columns)
