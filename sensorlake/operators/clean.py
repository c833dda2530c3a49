"""Cleaning: duplicates, missing fields and outliers.

Global statistics (mean and deviation) come from one partial aggregation that yields a
single row; that row is cross-joined by broadcast, so its size is fixed at one row
whatever the input size, and no window without partitioning is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.config import Z_THRESHOLD
from sensorlake.functions import is_missing, present
from sensorlake.schema import BATTERY, READING_COLUMNS, VALUE


def drop_duplicates(df: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Keep one row per distinct combination of ``columns``; nulls equal nulls, NaN equals NaN.

    A hash aggregation with a map-side partial step, so large groups of copies are
    collapsed before the shuffle.
    """
    return df.select(*columns).dropDuplicates()


def drop_missing(
    df: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    numeric: Sequence[str] = (VALUE, BATTERY),
) -> DataFrame:
    """Drop rows with a null in ``columns`` or a NaN in the ``numeric`` ones.

    Empty strings and out-of-range numbers are not missing.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c, numeric=c in numeric)
    return df.where(cond)


def _attach_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add ``_mean`` and ``_sd`` (sample) of the present values of ``column``, per ``by`` group."""
    v = present(column)
    stats = df.groupBy(*by).agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
    if not by:
        # One row: broadcasting it is bounded by construction.
        return df.crossJoin(F.broadcast(stats))
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in by], "_mean", "_sd")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in by])
    return df.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in by])


def _degenerate(sd: Column) -> Column:
    return sd.isNull() | F.isnan(sd) | (sd == 0)


def filter_outliers(
    df: DataFrame,
    column: str = VALUE,
    z_threshold: float = Z_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with ``|x - mean| / sd <= z_threshold``.

    mean and the sample deviation are taken over non-null, non-NaN values of ``column``,
    over the whole input or within each ``by`` group (nulls forming one group). When the
    deviation is 0 or undefined every row is kept; otherwise rows whose value is null or
    NaN are dropped.
    """
    cols = df.columns
    joined = _attach_stats(df, column, list(by))
    x = present(column)
    keep = _degenerate(F.col("_sd")) | (F.abs(x - F.col("_mean")) / F.col("_sd") <= F.lit(float(z_threshold)))
    return joined.where(F.coalesce(keep, F.lit(False))).select(*cols)


def correct_outliers(
    df: DataFrame,
    column: str = VALUE,
    z_threshold: float = Z_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clip ``column`` to ``mean ± z_threshold · sd`` instead of dropping rows.

    Null and NaN become null. With a deviation of 0 or undefined values stay as they are
    (NaN still becoming null). Other columns are unchanged.
    """
    cols = df.columns
    joined = _attach_stats(df, column, list(by))
    x = present(column)
    lo = F.col("_mean") - F.lit(float(z_threshold)) * F.col("_sd")
    hi = F.col("_mean") + F.lit(float(z_threshold)) * F.col("_sd")
    clipped = F.when(_degenerate(F.col("_sd")), x).otherwise(
        F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    )
    return joined.withColumn(column, clipped).select(*cols)
