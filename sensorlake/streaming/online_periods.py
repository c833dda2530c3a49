"""Keep each sensor's unbroken periods of reporting up to date while readings stream in.

Periods can be merged: two that lie no further apart than the longest gap allowed are parts of one.
So each micro-batch only adds the periods of its own rows, in whatever order they come, and
readers merge them. From time to time a batch also merges what earlier ones left, which keeps
the log short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import epoch_seconds
from sensorlake.schema import SENSOR_ID, TIMESTAMP
from sensorlake.streaming.batch_tables import BatchTables

PERIOD_SCHEMA = f"{SENSOR_ID} string, started_at timestamp_ntz, ended_at timestamp_ntz, n_readings long"
#: Batches after which one merges all periods so far.
MERGE_EVERY = 32


def periods_of(readings: DataFrame, gap_hours: float = 2) -> DataFrame:
    """Periods of each sensor in which no reading is more than ``gap_hours`` after the one before.

    Readings without a sensor or a time are left out. Those of one sensor within one slot of
    ``gap_hours`` always belong together, so they are counted before any row is ordered: what
    is left for each sensor depends on the time that it covers, not on its number of readings.
    """
    slot = F.floor(epoch_seconds(TIMESTAMP) / (gap_hours * 3600))
    slots = (
        readings.where(F.col(SENSOR_ID).isNotNull() & F.col(TIMESTAMP).isNotNull())
        .groupBy(SENSOR_ID, slot.alias("_slot"))
        .agg(F.min(TIMESTAMP).alias("started_at"), F.max(TIMESTAMP).alias("ended_at"), F.count(F.lit(1)).alias("n_readings"))
    )
    return merge_periods(slots.drop("_slot"), gap_hours)


def merge_periods(periods: DataFrame, gap_hours: float = 2) -> DataFrame:
    """Merge the periods of each sensor that overlap or lie at most ``gap_hours`` apart."""
    in_order = Window.partitionBy(SENSOR_ID).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = F.col("started_at") <= before + F.make_dt_interval(secs=F.lit(gap_hours * 3600).cast("decimal(18,6)"))
    return (
        periods.withColumn("_starts", F.when(joined, 0).otherwise(1))
        .withColumn("_period", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(SENSOR_ID, "_period")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_readings").alias("n_readings"))
        .drop("_period")
    )


def track_online_periods(
    stream: DataFrame, sink: str, checkpoint: str, gap_hours: float = 2, merge_every: int = MERGE_EVERY
) -> None:
    """Add the periods of all new readings to ``sink``. Late readings count however late they are."""

    def write(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, sink)
        found, earlier = periods_of(batch, gap_hours), tables.current(number)
        whole = len(earlier) >= merge_every
        if whole:
            found = merge_periods(found.union(tables.read("periods", PERIOD_SCHEMA, earlier)), gap_hours)
        tables.add(number, whole=whole, periods=found)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_online_periods(spark: SparkSession, sink: str, gap_hours: float = 2) -> DataFrame:
    """All periods so far. ``gap_hours`` must be that of the stream."""
    tables = BatchTables(spark, sink)
    return merge_periods(tables.read("periods", PERIOD_SCHEMA, tables.current()), gap_hours)
