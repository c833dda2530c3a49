"""Profiling: schema, shape, missing entries, duplicates, summaries, histograms, densities.

Whole-table summaries are single aggregations; results with one row per column are
unpivoted from that one row with ``inline``. Quantiles use the exact selection of
``sensorlake.operators.quantiles`` or a one-pass sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import is_missing, present
from sensorlake.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from sensorlake.operators.ranking import global_row_number
from sensorlake.schema import BATTERY, READING_TYPE, SENSOR_ID, TIMESTAMP, VALUE


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type name and present-value count."""
    cols = df.columns
    counts = df.agg(
        *[F.count_if(~is_missing(c, numeric=_is_double(df, c))).alias(f"_c{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def null_counts(df: DataFrame) -> DataFrame:
    """Null (or NaN, for doubles) entries per column, in table order."""
    cols = df.columns
    counts = df.agg(
        *[F.count_if(is_missing(c, numeric=_is_double(df, c))).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(rows))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows over all columns (nulls equal, NaN equals NaN)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


DESCRIBE_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]
)


def _moments(df: DataFrame, columns: Sequence[str]):
    return df.agg(
        *[
            agg(present(c)).alias(f"{name}{i}")
            for i, c in enumerate(columns)
            for name, agg in (
                ("n", F.count),
                ("mean", F.avg),
                ("std", F.stddev_samp),
                ("min", F.min),
                ("max", F.max),
            )
        ]
    ).first()


def describe(
    df: DataFrame,
    columns: Sequence[str] = (VALUE, BATTERY),
    approximate: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column's present values.

    Exact quartiles interpolate linearly at position ``q * (count - 1)``; with
    ``approximate=True`` they are present values from one sketch pass.
    """
    m = _moments(df, columns)
    counts = {c: int(m[f"n{i}"]) for i, c in enumerate(columns)}
    qs = [0.25, 0.5, 0.75]
    quart = approx_quantiles(df, columns, qs, accuracy) if approximate else exact_quantiles(df, columns, qs, counts)
    rows = []
    for i, c in enumerate(columns):
        q = quart[c] if counts[c] else [None, None, None]
        rows.append((c, counts[c], m[f"mean{i}"], m[f"std{i}"], m[f"min{i}"], q[0], q[1], q[2], m[f"max{i}"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def invalid_values(df: DataFrame) -> DataFrame:
    """One row: missing values, impossible battery levels, smallest and largest value."""
    b = present(BATTERY)
    return df.agg(
        F.count_if(is_missing(VALUE, numeric=True)).alias("missing_values"),
        F.count_if(F.coalesce((b < 0) | (b > 100), F.lit(False))).alias("invalid_battery"),
        F.min(present(VALUE)).alias("min_value"),
        F.max(present(VALUE)).alias("max_value"),
    )


def count_by_type(df: DataFrame) -> DataFrame:
    """Rows per non-null reading type, as spelled."""
    return df.where(F.col(READING_TYPE).isNotNull()).groupBy(READING_TYPE).agg(F.count(F.lit(1)).alias("n_rows"))


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def histogram_edges(lo: float, hi: float, bins: int) -> list[tuple[float, float]]:
    """Equal-width bin edges over [lo, hi]; a zero-width range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    return [(lo + i * width, hi if i == bins - 1 else lo + (i + 1) * width) for i in range(bins)]


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest present value.

    A bin holds values at or above its lower edge and below its upper edge; the last bin
    also holds its upper edge. Every bin is listed, empty ones with 0.
    """
    row = df.agg(F.min(present(column)).alias("lo"), F.max(present(column)).alias("hi")).first()
    spark = df.sparkSession
    if row["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    edges = histogram_edges(float(row["lo"]), float(row["hi"]), bins)
    lo, width = edges[0][0], edges[0][1] - edges[0][0]
    v = present(column)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.element_at(F.array(*[F.lit(e[0]) for e in edges]), guess)
    upper = F.element_at(F.array(*[F.lit(e[1]) for e in edges]), guess)
    # Correct the arithmetic guess against the exact edges.
    b = (
        F.when(v < lower, guess - 1)
        .when((v >= upper) & (guess < F.lit(bins)), guess + 1)
        .otherwise(guess)
    )
    counts = df.where(v.isNotNull()).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    all_bins = spark.createDataFrame(
        [(i + 1, e[0], e[1]) for i, e in enumerate(edges)], "bin int, lower double, upper double"
    )
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n")
    )


KDE_SCHEMA = T.StructType(
    [T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())]
)
KDE_CUTOFF = 39.0  # bandwidths; the normal density beyond it is exactly 0 in a double


def kde(df: DataFrame, column: str, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the present values on ``points`` evenly spaced points.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, sample deviation ``s``); density at
    ``x`` is ``w / h * sum(phi((x - v) / h))`` with ``w`` the width of one of ``bins``
    histogram bins, so the curve is in counts per bin. Equal values are summed once
    with their count, and each value only feeds the points within ``KDE_CUTOFF``
    bandwidths, so the work grows with the data, not with data x points.
    """
    v = present(column)
    row = df.agg(
        F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")
    ).first()
    spark = df.sparkSession
    n, s = int(row["n"]), row["s"]
    if n < 2 or s is None or s == 0:
        return spark.createDataFrame([], KDE_SCHEMA)
    lo, hi = float(row["lo"]), float(row["hi"])
    h = float(s) * n ** (-1.0 / 5.0)
    w = (hi - lo) / bins
    span = hi - lo
    step = span / (points - 1)
    values = df.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    k_lo = F.greatest(F.ceil((F.col("_v") - F.lit(KDE_CUTOFF * h) - F.lit(lo)) / F.lit(step)), F.lit(0)).cast("int")
    k_hi = F.least(F.floor((F.col("_v") + F.lit(KDE_CUTOFF * h) - F.lit(lo)) / F.lit(step)),
                   F.lit(points - 1)).cast("int")
    k = F.col("_k")
    x = F.lit(lo) + k * F.lit(span) / F.lit(float(points - 1))
    z = (x - F.col("_v")) / F.lit(h)
    phi = F.exp(-(z * z) / 2.0) / F.lit(math.sqrt(2 * math.pi))
    sums = (
        values.withColumn("_k", F.explode(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))))
        .groupBy("_k")
        .agg(F.sum(F.col("_c") * phi).alias("_s"))
    )
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    gx = F.lit(lo) + F.col("point") * F.lit(span) / F.lit(float(points - 1))
    return grid.join(F.broadcast(sums), grid["point"] == sums["_k"], "left").select(
        "point", gx.alias("x"), (F.lit(w / h) * F.coalesce(F.col("_s"), F.lit(0.0))).alias("density")
    )


def sensor_stats(df: DataFrame) -> DataFrame:
    """Per non-null sensor: mean, min, max and sample deviation of value and battery level."""
    aggs = []
    for c in (VALUE, BATTERY):
        v = present(c)
        aggs += [F.avg(v).alias(f"{c}_mean"), F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max"),
                 F.stddev_samp(v).alias(f"{c}_std")]
    return df.where(F.col(SENSOR_ID).isNotNull()).groupBy(SENSOR_ID).agg(*aggs)


def value_battery_corr(df: DataFrame) -> DataFrame:
    """Per non-null reading type: pairs with both values present and their Pearson correlation."""
    x, y = present(BATTERY), present(VALUE)
    pairs = df.where(F.col(READING_TYPE).isNotNull()).select(
        READING_TYPE, F.when(y.isNotNull(), x).alias("_x"), F.when(x.isNotNull(), y).alias("_y")
    )
    g = pairs.groupBy(READING_TYPE).agg(
        F.count("_x").alias("n_pairs"),
        F.covar_samp("_x", "_y").alias("_cov"),
        F.var_samp("_x").alias("_vx"),
        F.var_samp("_y").alias("_vy"),
    )
    corr = F.when(
        (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy"))),
    )
    return g.select(READING_TYPE, "n_pairs", corr.alias("corr"))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` ascending, nulls first (a bounded top-n)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def series_by_type(df: DataFrame) -> DataFrame:
    """Per non-null reading type, its points in time order: (type, point, timestamp, value).

    Ties on time are ordered by value, NaN after numbers and nulls last. Positions are
    computed without sending a whole type to one task.
    """
    rows = df.where(F.col(READING_TYPE).isNotNull() & F.col(TIMESTAMP).isNotNull()).select(
        READING_TYPE, TIMESTAMP, VALUE
    )
    ranked = global_row_number(
        rows, [READING_TYPE], [F.col(TIMESTAMP).asc(), F.col(VALUE).asc_nulls_last()], output="point"
    )
    return ranked.select(READING_TYPE, "point", TIMESTAMP, VALUE)
