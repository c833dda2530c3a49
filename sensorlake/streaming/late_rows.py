"""List readings that come too late for counts by the hour, while the stream goes on.

Whether a reading is late depends on the latest time that any earlier delivery held. Each
micro-batch works that out for its own deliveries and leaves the latest time for the next one.
A batch's rows and what it leaves are named by one small record, which is written last. If a
batch runs again after a stop, readers take the rows of one of its records only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import epoch_seconds
from sensorlake.schema import DELIVERED_SCHEMA, INGESTED_AT, TIMESTAMP
from sensorlake.session import latest_version, materialize, version_name

#: After a batch: its number and rows, the last arrival, and the latest time in that one and in all before it.
_RECORD = "batch long, rows string, arrival timestamp, own timestamp_ntz, before timestamp_ntz"
LATE_SCHEMA = T.StructType(
    [*DELIVERED_SCHEMA.fields, T.StructField("max_seen", T.TimestampNTZType()), T.StructField("lateness_hours", T.DoubleType())]
)


def _seen_before(arrivals: DataFrame, last: dict | None) -> DataFrame:
    """For each arrival of a batch, the latest time in all earlier ones.

    Arrivals are ordered within their day. What earlier days held comes from one row with an
    entry a day, so no task has to order all arrivals.
    """
    day = F.to_date(INGESTED_AT)
    days = arrivals.groupBy(day.alias("day")).agg(F.max("top").alias("top")).agg(F.collect_list(F.struct("day", "top")).alias("_days"))
    today = Window.partitionBy(day).orderBy(INGESTED_AT).rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = F.array_max(F.transform(F.filter("_days", lambda d: d["day"] < day), lambda d: d["top"]))

    def carried() -> Column:
        if last is None:
            return F.lit(None).cast("timestamp_ntz")
        own, before = (F.lit(last[c]).cast("timestamp_ntz") for c in ("own", "before"))
        return F.when(F.col(INGESTED_AT) > F.lit(last["arrival"]), F.greatest(own, before)).otherwise(before)

    return (
        arrivals.withColumn("_today", F.max("top").over(today))
        .crossJoin(F.broadcast(days))
        .select(INGESTED_AT, F.greatest("_today", earlier_days, carried()).alias("max_seen"))
    )


def _after(arrivals: DataFrame, last: dict | None) -> tuple:
    """The last arrival so far, the latest time in it, and in all before it."""
    arrival = max(filter(None, [arrivals.agg(F.max(INGESTED_AT)).first()[0], last and last["arrival"]]), default=None)
    in_last = F.col(INGESTED_AT) == F.lit(arrival)
    own, before = arrivals.agg(F.max(F.when(in_last, F.col("top"))), F.max(F.when(~in_last, F.col("top")))).first()
    latest = lambda *times: max(filter(None, times), default=None)
    if last is None:
        return arrival, own, before
    if last["arrival"] == arrival:
        return arrival, latest(own, last["own"]), latest(before, last["before"])
    return arrival, own, latest(before, last["own"], last["before"])


def list_late_rows(stream: DataFrame, sink: str, checkpoint: str, lateness_hours: float = 24) -> None:
    """Write the readings whose clock hour had ended ``lateness_hours`` before the latest time seen by then.

    Deliveries must come in the order of ``ingested_at``; rows with the same one count as one
    delivery, also across batches. ``lateness_hours`` of a late row tells from the end of its
    hour to the latest time seen: any larger bound would have kept it. Readings without a
    timestamp are never late.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        last = _last_record(spark, sink, number)
        arrived = batch.where(F.col(INGESTED_AT).isNotNull())
        arrivals = materialize(arrived.groupBy(INGESTED_AT).agg(F.max(TIMESTAMP).alias("top")), "arrivals")
        hour_end = F.date_trunc("hour", TIMESTAMP).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
        behind = (epoch_seconds(F.col("max_seen")) - epoch_seconds(hour_end)) / 3600
        late = batch.join(_seen_before(arrivals, last), INGESTED_AT).withColumn("lateness_hours", behind)
        name = f"{number:012}-{version_name()}"
        late.where(F.col("lateness_hours") >= lateness_hours).select(*LATE_SCHEMA.names).write.parquet(f"{sink}/rows/{name}")
        record = spark.createDataFrame([(number, name, *_after(arrivals, last))], _RECORD)
        record.coalesce(1).write.parquet(f"{sink}/records/version={name}")

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _records(spark: SparkSession, sink: str) -> DataFrame | None:
    if latest_version(spark, f"{sink}/records") is None:
        return None
    return spark.read.schema(_RECORD).option("recursiveFileLookup", "true").parquet(f"{sink}/records")


def _last_record(spark: SparkSession, sink: str, number: int) -> dict | None:
    """What the batches before ``number`` left."""
    records = _records(spark, sink)
    last = records and records.where(F.col("batch") < number).orderBy(F.desc("batch"), "rows").first()
    return last.asDict() if last else None


def read_late_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The late readings of all finished batches."""
    records = _records(spark, sink)
    folders = [r[0] for r in records.groupBy("batch").agg(F.min("rows")).select("min(rows)").collect()] if records else []
    if not folders:
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(*[f"{sink}/rows/{f}" for f in folders])
