"""Regular hourly series from irregular readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import epoch_seconds
from sensorlake.schema import SERIES_KEY, TIMESTAMP


def hourly_series(df: DataFrame, value: str, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row for each hour of each series, from its first reading to its last.

    ``hourly_value`` is the mean of the hour's ``n_readings`` readings. Hours without readings lie
    on the straight line between their neighbours with readings; ``gap_hours`` is the length of
    the gap that they belong to, so that long gaps can be left out, and 0 elsewhere. Readings need
    a key, a time and a value.

    Readings are averaged by the hour before a series is put in order, so what one task orders
    depends on the time that a series covers, not on its number of readings.
    """
    hours = df.groupBy(*key, F.date_trunc("hour", TIMESTAMP).cast("timestamp_ntz").alias("hour")).agg(
        F.avg(value).alias("_value"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.partitionBy(*key).orderBy("hour")
    steps = F.round((epoch_seconds(F.lead("hour").over(in_order)) - epoch_seconds("hour")) / 3600).cast("long")
    following = hours.withColumn("_next", F.lead("_value").over(in_order)).withColumn("_steps", F.coalesce(steps, F.lit(1)))
    filled = following.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
    measured = F.col("_step") == 0
    between = F.col("_value") + (F.col("_next") - F.col("_value")) * F.col("_step") / F.col("_steps")
    return filled.select(
        *key,
        (F.col("hour") + F.make_dt_interval(hours=F.col("_step").cast("int"))).alias("hour"),
        F.when(measured, F.col("_value")).otherwise(between).alias("hourly_value"),
        F.when(measured, F.col("_n")).otherwise(0).alias("n_readings"),
        F.when(measured, 0).otherwise(F.col("_steps") - 1).alias("gap_hours"),
    )
