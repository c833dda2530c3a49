"""Hourly reporting of a farm's sensors and of its gateway, against the register of installed sensors.

Hours are counted from 1970 as whole numbers while they are compared and summed, and become
timestamps in the results. No step builds the product of sensors and hours: sensors in service are
counted from the hours at which that number changes, and outages are the gaps between reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.schema import FILE_NAME, SENSOR_ID, TIMESTAMP

FARM_ID = "farm_id"
HOUR = "hour"
HOUR_MICROS = 3_600_000_000


def _hour_number(ts: str) -> Column:
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def _hour_start(hour: str) -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.col(hour).cast("int"))


def reported_hours(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (farm_id, sensor_id, hour) of rows with a timestamp; the farm is that of the row's file.

    Spaces around a sensor's id are dropped. A null id stays, since it shows that the gateway works.
    """
    timed = rows.where(F.col(TIMESTAMP).isNotNull()).select(
        FILE_NAME, F.trim(SENSOR_ID).alias(SENSOR_ID), _hour_number(TIMESTAMP).alias(HOUR)
    )
    # Repeats within a file go first, so that the join moves few rows.
    return timed.distinct().join(files.select(FILE_NAME, FARM_ID), FILE_NAME).select(FARM_ID, SENSOR_ID, HOUR).distinct()


def grid_bounds(reported: DataFrame) -> tuple[int, int] | None:
    """Midnight of the first and of the last day with a report, as hour numbers."""
    row = reported.agg(F.min(HOUR).alias("first"), F.max(HOUR).alias("last")).first()
    return None if row["first"] is None else (row["first"] // 24 * 24, row["last"] // 24 * 24)


def _in_service(registry: DataFrame, grid: tuple[int, int]) -> DataFrame:
    """The first and last grid hour that each sensor was installed throughout; others have no row."""
    begun = F.ceil(F.unix_micros("installed_at") / HOUR_MICROS)
    ended = F.floor(F.unix_micros("retired_at") / HOUR_MICROS) - 1
    return registry.select(
        SENSOR_ID, FARM_ID, F.greatest(begun, F.lit(grid[0])).alias("_from"), F.least(ended, F.lit(grid[1])).alias("_to")
    ).where(F.col("_from") <= F.col("_to"))


def _farm_hours(reported: DataFrame, registry: DataFrame, farms: DataFrame, grid: tuple[int, int]) -> DataFrame:
    service = _in_service(registry, grid)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    hours = farms.select(FARM_ID, F.explode(F.sequence(*[F.lit(h).cast("long") for h in grid])).alias(HOUR),
                         zero.alias("change"), zero.alias("reporting"), zero.alias("heard"))
    installed = service.select(FARM_ID, F.col("_from").alias(HOUR), one.alias("change"), zero.alias("reporting"),
                               zero.alias("heard"))
    removed = service.select(FARM_ID, (F.col("_to") + 1).alias(HOUR), (-one).alias("change"), zero.alias("reporting"),
                             zero.alias("heard"))
    known = F.col(HOUR).between(F.col("_from"), F.col("_to"))
    reports = reported.join(service, [FARM_ID, SENSOR_ID], "left").select(
        FARM_ID, HOUR, zero.alias("change"), F.when(known, one).otherwise(zero).alias("reporting"), one.alias("heard")
    )
    totals = hours.unionByName(installed).unionByName(removed).unionByName(reports).groupBy(FARM_ID, HOUR).agg(
        F.sum("change").alias("change"), F.sum("reporting").alias("reporting_sensors"), F.max("heard").alias("heard")
    )
    so_far = Window.partitionBy(FARM_ID).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0)
    return totals.where(F.col(HOUR) <= grid[1]).select(
        FARM_ID, HOUR, F.sum("change").over(so_far).alias("installed_sensors"), "reporting_sensors",
        (F.col("heard") == 0).alias("gateway_silent"),
    )


def farm_coverage(reported: DataFrame, registry: DataFrame, farms: DataFrame) -> DataFrame:
    """Per farm and hour: sensors installed for the whole hour, those that reported, and whether nothing came at all.

    The hours run from midnight of the first day with a report to midnight of the last one. Without
    any report there is no row.
    """
    grid = grid_bounds(reported)
    rows = _farm_hours(reported, registry, farms, grid or (0, 0)).withColumn(HOUR, _hour_start(HOUR))
    return rows if grid else rows.limit(0)


def outages(reported: DataFrame, registry: DataFrame) -> DataFrame:
    """Each unbroken run of hours in which an installed sensor was silent, and how many of them its gateway was too."""
    grid = grid_bounds(reported)
    service = _in_service(registry, grid or (0, 0))
    reports = reported.join(service, [FARM_ID, SENSOR_ID]).where(F.col(HOUR).between(F.col("_from"), F.col("_to")))
    # Marks just outside the time in service close the first and the last gap.
    marks = reports.select(SENSOR_ID, FARM_ID, HOUR).unionByName(
        service.select(SENSOR_ID, FARM_ID, F.explode(F.array(F.col("_from") - 1, F.col("_to") + 1)).alias(HOUR))
    )
    before = F.lag(HOUR).over(Window.partitionBy(SENSOR_ID, FARM_ID).orderBy(HOUR))
    gaps = marks.withColumn("_before", before).where(F.col(HOUR) > F.col("_before") + 1).select(
        SENSOR_ID, FARM_ID, "_before", (F.col(HOUR) - 1).alias("_last")
    )
    # Silent hours of the gateway up to each hour; their difference is the number within a gap.
    so_far = Window.partitionBy(FARM_ID).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0)
    farms = registry.select(FARM_ID).distinct()
    silent = _farm_hours(reported, registry, farms, grid or (0, 0)).select(
        FARM_ID, HOUR, F.sum(F.col("gateway_silent").cast("long")).over(so_far).alias("_silent")
    )
    until = silent.select(FARM_ID, F.col(HOUR).alias("_last"), F.col("_silent").alias("_until"))
    earlier = silent.select(FARM_ID, F.col(HOUR).alias("_before"), F.col("_silent").alias("_earlier"))
    found = gaps.join(until, [FARM_ID, "_last"], "left").join(earlier, [FARM_ID, "_before"], "left").select(
        SENSOR_ID,
        FARM_ID,
        (_hour_start("_before") + F.expr("INTERVAL 1 HOUR")).alias("first_hour"),
        _hour_start("_last").alias("last_hour"),
        (F.col("_last") - F.col("_before")).alias("hours"),
        (F.col("_until") - F.coalesce("_earlier", F.lit(0))).alias("gateway_hours"),
    )
    return found if grid else found.limit(0)


def daily_conditions(processed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per farm and local day: reporting sensors and the temperatures, humidity, soil moisture and light they measured.

    Anomalous readings are left out. Sensors that nobody registered form a farm without an id.
    """

    def of(kind: str) -> Column:
        return F.when(F.col("reading_type") == kind, F.col("calibrated_value"))

    usable = processed.where(~F.col("anomalous_reading"))
    return usable.join(registry.select(SENSOR_ID, FARM_ID), SENSOR_ID, "left").groupBy(
        FARM_ID, F.to_date(TIMESTAMP).alias("date")
    ).agg(
        F.count_distinct(SENSOR_ID).alias("sensors"),
        F.min(of("temperature")).alias("min_temperature"),
        F.max(of("temperature")).alias("max_temperature"),
        *[F.avg(of(kind)).alias(f"avg_{kind}") for kind in ("temperature", "humidity", "soil_moisture", "light")],
    )
