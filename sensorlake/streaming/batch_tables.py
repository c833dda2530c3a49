"""Tables that micro-batches leave in a folder, for later batches and for readers.

A batch writes its tables first and one small record last. Tables without a record belong to
a batch that was stopped and are passed over. A batch that runs again after a stop may leave a
second record; readers take one record per batch, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.session import latest_version, version_name

_RECORD = "batch long, name string, whole boolean"


class BatchTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, batch: int, whole: bool = True, **tables: DataFrame) -> None:
        """Write the tables of a batch. ``whole``: they replace those of earlier batches for its successors."""
        name = f"{batch:012}-{version_name()}"
        for label, rows in tables.items():
            rows.write.parquet(f"{self.root}/{label}/{name}")
        record = self.spark.createDataFrame([(batch, name, whole)], _RECORD)
        record.coalesce(1).write.parquet(f"{self.root}/records/version={name}")

    def finished(self, before: int | None = None) -> list[Row]:
        """The record of each finished batch (of those before ``before``, if given), oldest first."""
        if latest_version(self.spark, f"{self.root}/records") is None:
            return []
        records = self.spark.read.schema(_RECORD).option("recursiveFileLookup", "true").parquet(f"{self.root}/records")
        if before is not None:
            records = records.where(F.col("batch") < before)
        newest = records.groupBy("batch").agg(F.max_by(F.struct("*"), "name").alias("newest"))
        return [r["newest"] for r in newest.orderBy("batch").collect()]

    def current(self, before: int | None = None) -> list[Row]:
        """The records that are not yet replaced: the last whole one and those after it."""
        records = self.finished(before)
        last = max((i for i, r in enumerate(records) if r["whole"]), default=0)
        return records[last:]

    def read(self, label: str, schema: T.StructType | str, records: list[Row]) -> DataFrame:
        """One table of the given batches; empty if there are none."""
        if not records:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{label}/{r['name']}" for r in records])
