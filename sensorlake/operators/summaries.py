"""Small daily summaries that answer for any range of days, and totals at several levels at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import present
from sensorlake.schema import READING_TYPE, SENSOR_ID, TIMESTAMP, VALUE

DATE = "date"
#: Size of the sketches. Distinct counts are off by 0.8% as a rule, and quantiles by 0.3% of the ranks.
DISTINCT_LOG2_SIZE = 14
QUANTILE_SIZE = 1000


def summarize_days(df: DataFrame) -> DataFrame:
    """One row per reading type and day: number of readings and values, and sketches of sensors and values.

    Rows without a timestamp don't count. Null is one more type. The rows can be stored and
    those of new days added; a day whose readings changed is summarized again.
    """
    return (
        df.where(F.col(TIMESTAMP).isNotNull())
        .groupBy(READING_TYPE, F.to_date(TIMESTAMP).alias(DATE))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(present(VALUE)).alias("n_values"),
            F.hll_sketch_agg(SENSOR_ID, DISTINCT_LOG2_SIZE).alias("sensors"),
            F.kll_sketch_agg_double(present(VALUE), QUANTILE_SIZE).alias("values"),
        )
    )


def trailing_profile(summaries: DataFrame, days: int = 30, quantiles: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """For each type and day with readings: its last ``days`` days together, from their summaries alone.

    ``n_readings`` is exact, ``sensors`` the approximate number of distinct sensors, and
    ``p05`` and so on are approximate quantiles, null without a value.
    """
    # Each summary goes to its own day and those after it that still look back on it.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead")
    spread = summaries.select("*", ahead).withColumn(DATE, F.date_add(DATE, F.col("_ahead")))
    merged = spread.groupBy(READING_TYPE, DATE).agg(
        F.min("_ahead").alias("_nearest"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_values").alias("_n"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors"),
        F.kll_merge_agg_double("values", QUANTILE_SIZE).alias("_values"),
    )
    at = [
        F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(q))).alias(f"p{round(100 * q):02}")
        for q in quantiles
    ]
    return merged.where(F.col("_nearest") == 0).select(READING_TYPE, DATE, "n_readings", "sensors", *at)


def subtotals(df: DataFrame, always: Sequence[str], levels: Sequence[str], value: str, flag: str) -> DataFrame:
    """Rows, flagged rows and the mean of ``value`` for every subset of ``levels``, each by ``always`` too.

    ``level`` names the columns of the subset, joined by ``+``, or ``total``; columns outside
    it are null. A null inside it is a group of its own. All levels come from one pass over
    the rows, which are added up at the finest level first.
    """
    finest = df.groupBy(*always, *levels).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce(flag, F.lit(False))).alias("_flagged"),
        F.sum(value).alias("_sum"), F.count(value).alias("_values"),
    )
    sets = [[*always, *some] for size in range(len(levels) + 1) for some in combinations(levels, size)]
    name = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    return (
        finest.groupingSets([[F.col(c) for c in s] for s in sets], *always, *levels)
        .agg(
            F.when(name == "", "total").otherwise(name).alias("level"),
            F.sum("_n").alias("n_readings"),
            F.sum("_flagged").alias("n_anomalous"),
            F.try_divide(F.sum("_sum"), F.sum("_values")).alias("avg_value"),
        )
        .select("level", *always, *levels, "n_readings", "n_anomalous", "avg_value")
    )
