"""Raise an alarm for each sensor that falls silent while its farm still delivers.

A farm's clock is the latest time that any of its sensors has reported. It moves with each
delivery, so an alarm needs no further row of the silent sensor, and a farm that delivers
late raises none. Between micro-batches only the latest time of each sensor is kept. The last
delivery of a batch may go on in the next one, so its alarms stay open until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import epoch_seconds
from sensorlake.schema import INGESTED_AT, SENSOR_ID, TIMESTAMP
from sensorlake.session import materialize
from sensorlake.streaming.batch_tables import BatchTables

ALARM_SCHEMA = f"{SENSOR_ID} string, farm_id string, last_seen timestamp_ntz, raised_at timestamp, silent_hours double"
#: The latest time of a sensor in one delivery, or in all earlier ones if ``ingested_at`` is null.
_SEEN = f"{SENSOR_ID} string, {INGESTED_AT} timestamp, seen timestamp_ntz"


def alarms_of(seen: DataFrame, silent_hours: float = 48) -> DataFrame:
    """The alarms that the deliveries in ``seen`` raise.

    ``seen`` holds the latest time (``seen``) of each sensor of a farm in each delivery
    (``ingested_at``). Rows without ``ingested_at`` sum up earlier deliveries, whose alarms are
    not raised again.
    """
    of_sensor = Window.partitionBy("farm_id", SENSOR_ID).orderBy(INGESTED_AT)
    of_farm = Window.partitionBy("farm_id")
    before = F.max("seen").over(of_sensor.rowsBetween(Window.unboundedPreceding, -1))
    later_news = F.min(F.when(F.col("news"), F.col(INGESTED_AT))).over(of_sensor.rowsBetween(1, Window.unboundedFollowing))
    deliveries = (
        seen.withColumn("clock", F.max("seen").over(of_farm.orderBy(INGESTED_AT).rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("news", before.isNull() | (F.col("seen") > before))
        .withColumn("seen_again", later_news)
    )
    # Each time last seen meets the first delivery at which the clock is far enough past it: the
    # clock never goes back, so that is the earliest of all with a late enough clock.
    clocks = deliveries.select("farm_id", F.col("clock").alias("at"), F.struct(INGESTED_AT, "clock").alias("delivery")).distinct()
    limits = deliveries.where("news").withColumn("at", F.col("seen") + F.lit(dt.timedelta(hours=silent_hours)))
    first = F.min("delivery").over(of_farm.orderBy("at").rangeBetween(0, Window.unboundedFollowing))
    met = limits.unionByName(clocks, allowMissingColumns=True).withColumn("first", first).where("news AND first IS NOT NULL")
    raised_at = F.greatest(INGESTED_AT, f"first.{INGESTED_AT}")
    clock = F.when(F.col("raised_at") == F.col(INGESTED_AT), F.col("clock")).otherwise(F.col("first.clock"))
    return (
        met.withColumn("raised_at", raised_at)
        .where(F.col("raised_at").isNotNull() & F.coalesce(F.col("raised_at") < F.col("seen_again"), F.lit(True)))
        .select(
            SENSOR_ID,
            "farm_id",
            F.col("seen").alias("last_seen"),
            "raised_at",
            ((epoch_seconds(clock) - epoch_seconds("seen")) / 3600).alias("silent_hours"),
        )
    )


def raise_silence_alarms(stream: DataFrame, sensors: DataFrame, sink: str, checkpoint: str, silent_hours: float = 48) -> None:
    """Write one alarm for each time after which a sensor stays silent for ``silent_hours`` of its farm's clock.

    ``sensors`` names the farm of each sensor (``sensor_id``, unique, and ``farm_id``). Readings
    of other sensors, and those without a time, are left out. Deliveries must come in the order
    of ``ingested_at``; rows with the same one are one delivery, also across batches. Alarms
    stay even if late readings disprove them.
    """
    farms = sensors.where(F.col("farm_id").isNotNull()).select(SENSOR_ID, "farm_id")

    def write(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, sink)
        kept = tables.read("seen", _SEEN, tables.finished(number)[-1:])
        timed = batch.where(F.col(TIMESTAMP).isNotNull() & F.col(INGESTED_AT).isNotNull())
        new = timed.groupBy(SENSOR_ID, INGESTED_AT).agg(F.max(TIMESTAMP).alias("seen"))
        seen = kept.union(new).groupBy(SENSOR_ID, INGESTED_AT).agg(F.max("seen").alias("seen"))
        seen = materialize(seen.join(farms, SENSOR_ID), "seen")
        last = F.timestamp_micros(F.lit(seen.agg(F.unix_micros(F.max(INGESTED_AT))).first()[0]).cast("long"))
        alarms = materialize(alarms_of(seen, silent_hours), "alarms")
        delivery = F.when(F.col(INGESTED_AT) == last, F.col(INGESTED_AT))
        tables.add(
            number,
            alarms=alarms.where(F.col("raised_at") < last),
            open_alarms=alarms.where(F.col("raised_at") == last),
            seen=seen.groupBy(SENSOR_ID, delivery.alias(INGESTED_AT)).agg(F.max("seen").alias("seen")),
        )

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_silence_alarms(spark: SparkSession, sink: str) -> DataFrame:
    """All alarms so far, those of the last delivery included."""
    tables = BatchTables(spark, sink)
    finished = tables.finished()
    return tables.read("alarms", ALARM_SCHEMA, finished).union(tables.read("open_alarms", ALARM_SCHEMA, finished[-1:]))
