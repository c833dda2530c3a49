"""List announced deliveries whose readings never arrive, from a stream of each.

Both streams come in the order of their own times, but either may run ahead of the other.
Between micro-batches only three things are kept: announced files that are neither received nor
due yet, receipts that a file still to be announced could need, and how far each stream has come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schema import FILE_NAME, INGESTED_AT
from sensorlake.session import materialize
from sensorlake.streaming.batch_tables import BatchTables

DELIVERY_SCHEMA = f"{FILE_NAME} string, farm_id string, delivery_date date, arrived_at timestamp, n_bytes long"
_RECEIPT = f"{FILE_NAME} string, {INGESTED_AT} timestamp"
#: The latest time in each stream, in microseconds since 1970.
_PROGRESS = "announced long, ingested long"


def list_missing_deliveries(
    deliveries: DataFrame, readings: DataFrame, sink: str, checkpoint: str, wait_hours: float = 24
) -> None:
    """Write each Parquet delivery without readings once ``wait_hours`` have passed since it arrived.

    A file is received if a reading with its name was loaded at most ``wait_hours`` before or
    after it arrived. Time passes with the load time of the readings: a file is listed when
    readings of any file have come that were loaded more than ``wait_hours`` after its
    arrival. ``deliveries`` must come in the order of ``arrived_at`` and ``readings`` in that of
    ``ingested_at``. Files without an arrival time are never listed.
    """
    wait = dt.timedelta(hours=wait_hours)
    announced = deliveries.select(FILE_NAME, "farm_id", "delivery_date", "file_format", "arrived_at", "n_bytes")
    both = announced.unionByName(readings.select(FILE_NAME, INGESTED_AT), allowMissingColumns=True)

    def write(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, sink)
        last = tables.finished(number)[-1:]
        # Rows of one file all carry the same load time, so little is left of the readings.
        new = materialize(batch.distinct(), "deliveries-and-receipts")
        progress = tables.read("progress", _PROGRESS, last).union(new.agg(*(F.unix_micros(F.max(c)) for c in ("arrived_at", INGESTED_AT))))
        latest = progress.agg(F.max("announced"), F.max("ingested")).first()
        last_announced, last_ingested = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in latest)
        files = new.where((F.col("file_format") == "parquet") & F.col("arrived_at").isNotNull()).drop("file_format", INGESTED_AT)
        files = files.union(tables.read("waiting", DELIVERY_SCHEMA, last)).alias("files")
        receipts = new.where(F.col(INGESTED_AT).isNotNull()).select(FILE_NAME, INGESTED_AT)
        receipts = receipts.union(tables.read("receipts", _RECEIPT, last)).alias("receipts")
        in_time = F.col(INGESTED_AT).between(F.col("arrived_at") - F.lit(wait), F.col("arrived_at") + F.lit(wait))
        same_file = F.col(f"files.{FILE_NAME}") == F.col(f"receipts.{FILE_NAME}")
        due = F.coalesce(F.col("arrived_at") + F.lit(wait) < last_ingested, F.lit(False))
        missing = materialize(files.join(receipts, same_file & in_time, "left_anti").withColumn("due", due), "not-received")
        # Files still to be announced arrive at or after the last one announced.
        needed = F.coalesce(F.col(INGESTED_AT) + F.lit(wait) >= last_announced, F.lit(True))
        tables.add(
            number,
            missing=missing.where("due").drop("due"),
            waiting=missing.where("NOT due").drop("due"),
            receipts=receipts.where(needed).distinct(),
            progress=batch.sparkSession.createDataFrame([tuple(latest)], _PROGRESS),
        )

    query = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_missing_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The missing deliveries listed so far."""
    tables = BatchTables(spark, sink)
    return tables.read("missing", DELIVERY_SCHEMA, tables.finished())
