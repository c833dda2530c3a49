"""Which installed sensors need a technician."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import epoch_seconds
from sensorlake.operators.models import linear_fit
from sensorlake.schema import BATTERY, SENSOR_ID, TIMESTAMP

DAY = 86400.0
#: Battery levels that fall by less than this a day are taken as steady.
LEAST_FALL = 0.001


def sensors_to_service(
    readings: DataFrame, registry: DataFrame, drift: DataFrame, silent_hours: float = 48, battery_days: float = 30
) -> DataFrame:
    """Sensors in service that are silent, nearly out of battery or drifting.

    Time is that of the latest reading. A sensor is in service if it was installed at least
    ``silent_hours`` ago and is not retired; it is silent if it has not reported for longer than
    that. Its battery is low if the straight line through its levels (0 to 100) reaches 0 in less
    than ``battery_days``. It drifts if any of its series does on the last day that ``drift``
    (``sensor_id``, ``date``, ``drifting``) has of it. Spaces around the ids in ``readings`` and
    ``drift`` are dropped. Without any reading there is no time, and no sensor is listed.
    """
    own = F.trim(SENSOR_ID).alias(SENSOR_ID)
    # One row, so the product with it only adds a column.
    now = F.broadcast(readings.agg(epoch_seconds(F.max(TIMESTAMP)).alias("_now")))
    timed = readings.where(F.col(TIMESTAMP).isNotNull()).select(own, TIMESTAMP, BATTERY).crossJoin(now)
    seen = timed.groupBy(SENSOR_ID).agg(F.max(TIMESTAMP).alias("last_seen"))
    levels = timed.where(F.col(BATTERY).between(0, 100)).withColumn("_day", (epoch_seconds(TIMESTAMP) - F.col("_now")) / DAY)
    left = F.when(F.col("slope") <= -LEAST_FALL, -F.col("intercept") / F.col("slope"))
    battery = linear_fit(levels, "_day", BATTERY, [SENSOR_ID]).select(SENSOR_ID, left.alias("battery_days_left"))
    days = drift.groupBy(own, "date").agg(F.bool_or("drifting").alias("drifting"))
    drifting = days.groupBy(SENSOR_ID).agg(F.max_by("drifting", "date").alias("drifting"))

    seconds = lambda c: F.unix_micros(c) / 1e6
    in_service = (seconds("installed_at") <= F.col("_now") - silent_hours * 3600) & (
        F.col("retired_at").isNull() | (seconds("retired_at") > F.col("_now"))
    )
    silent = F.col("last_seen").isNull() | (epoch_seconds("last_seen") < F.col("_now") - silent_hours * 3600)
    sensors = registry.crossJoin(now).where(in_service)
    for found in (seen, battery, drifting):
        sensors = sensors.join(found, SENSOR_ID, "left")
    return sensors.select(
        SENSOR_ID,
        "farm_id",
        "last_seen",
        silent.alias("silent"),
        "battery_days_left",
        F.coalesce(F.col("battery_days_left") < battery_days, F.lit(False)).alias("battery_low"),
        F.coalesce("drifting", F.lit(False)).alias("drifting"),
    ).where("silent OR battery_low OR drifting")
