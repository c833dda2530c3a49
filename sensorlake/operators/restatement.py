"""Stored daily averages that later deliveries correct.

The store keeps the sum and the number of readings of each series and day. A later load adds its
new readings to them, so days are never averaged again from the start. Readings sent again are
recognised by comparing the load with the readings that are already in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.calibration import calibrate
from sensorlake.operators.clean import drop_duplicates, drop_missing
from sensorlake.schema import READING_COLUMNS, SERIES_KEY, TIMESTAMP
from sensorlake.session import latest_version, version_name

DAY = (*SERIES_KEY, "date")


def _complete(rows: DataFrame) -> DataFrame:
    return drop_missing(drop_duplicates(rows.select(*READING_COLUMNS)))


def _daily_sums(rows: DataFrame) -> DataFrame:
    return calibrate(rows).groupBy(*SERIES_KEY, F.to_date(TIMESTAMP).alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("calibrated_value").alias("total")
    )


def store_daily_averages(rows: DataFrame, path: str) -> None:
    """Store the sums and counts behind the daily averages of a first load; incomplete readings don't count."""
    _daily_sums(_complete(rows)).write.parquet(f"{path}/version={version_name()}")


def restate_daily_averages(spark: SparkSession, path: str, loaded: DataFrame, load: DataFrame) -> DataFrame:
    """Bring the stored averages up to date with ``load``; returns the stored days that got new readings.

    ``loaded`` holds the readings already in. The updated averages become a new version, which
    readers see once it is complete, so a run that dies leaves the old ones in place. Days that only
    the new load has are stored, but not returned.
    """
    stored = latest_version(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no daily averages under {path}")
    new = _complete(load).join(loaded.select(*READING_COLUMNS), list(READING_COLUMNS), "left_anti")
    before = spark.read.parquet(stored).select(*DAY, F.col("n").alias("n_before"), F.col("total").alias("total_before"))
    added = _daily_sums(new).withColumnsRenamed({"n": "n_added", "total": "total_added"})
    both = before.join(added, list(DAY), "full")

    def total(kind: str):
        return F.coalesce(f"{kind}_before", F.lit(0)) + F.coalesce(f"{kind}_added", F.lit(0))

    target = f"{path}/version={version_name()}"
    both.select(*DAY, total("n").alias("n"), total("total").alias("total"), "n_before", "total_before", "n_added").write.parquet(target)
    return spark.read.parquet(target).where("n_before IS NOT NULL AND n_added IS NOT NULL").select(
        *DAY,
        "n_before",
        (F.col("total_before") / F.col("n_before")).alias("avg_before"),
        F.col("n").alias("n_after"),
        (F.col("total") / F.col("n")).alias("avg_after"),
    )


def read_daily_averages(spark: SparkSession, path: str) -> DataFrame:
    """The current daily averages, with the number of readings behind each."""
    stored = latest_version(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no daily averages under {path}")
    return spark.read.parquet(stored).select(*DAY, (F.col("total") / F.col("n")).alias("daily_avg"), "n")
