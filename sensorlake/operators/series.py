"""Per-series enrichment: calendar date, daily average and rolling means.

A series is the readings of one ``(sensor_id, reading_type)``. One busy sensor can send
a large share of all rows, so no operator here puts a whole series in one task:

* the daily average is a grouped aggregation (map-side partial sums) joined back;
* the row-based rolling mean works on time chunks of a series. Each chunk is windowed
  on its own, and a small per-chunk table carries the last values of earlier chunks
  into the next one;
* the day-based rolling mean works on single days. Each row is also sent, as a
  "ghost", to the day one window-length later, so a day's partition holds everything
  needed to subtract what has left the window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.config import ROLLING_DAYS, ROLLING_ROWS
from sensorlake.schema import BATTERY, SERIES_KEY, TIMESTAMP, VALUE

SERIES_ORDER = (TIMESTAMP, VALUE, BATTERY)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` comparing nulls as equal; the right side's copies of the keys are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def sort_series(df: DataFrame, key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Rows ordered by series key, then time (and value, battery level to break ties).

    ``orderBy`` is a range-partitioned sort: Spark samples the keys, so a busy series is
    spread over several partitions rather than one task.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in list(key) + list(order)])


def _surrogates(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Non-null stand-ins for possibly-null key columns: (value or a default, is-null flag)."""
    defaults = {"string": F.lit(""), "date": F.lit("0001-01-01").cast("date"), "int": F.lit(0)}
    out: dict[str, Column] = {}
    for i, c in enumerate(columns):
        kind = df.schema[c].dataType.simpleString()
        out[f"_k{i}"] = F.coalesce(F.col(c), defaults.get(kind, F.lit(0).cast(df.schema[c].dataType)))
        out[f"_z{i}"] = F.col(c).isNull()
    # Pair them as (value, flag) per key, keys in order.
    return {k: out[k] for i in range(len(columns)) for k in (f"_k{i}", f"_z{i}")}


def add_date(df: DataFrame, ts: str = TIMESTAMP, output: str = "date") -> DataFrame:
    """Calendar date of a TIMESTAMP_NTZ column, as written (no zone change)."""
    return df.withColumn(output, F.to_date(ts))


def add_daily_average(
    df: DataFrame,
    value: str = "calibrated_value",
    key: Sequence[str] = SERIES_KEY,
    ts: str = TIMESTAMP,
    date_col: str = "date",
    output: str = "daily_avg",
) -> DataFrame:
    """Add ``date`` and the mean of ``value`` over rows with the same key and date."""
    d = df if date_col in df.columns else add_date(df, ts, date_col)
    groups = list(key) + [date_col]
    daily = d.groupBy(*groups).agg(F.avg(value).alias(output))
    return _null_safe_join(d, daily, groups)


def _chunk_columns(ts: str, chunk_seconds: int) -> tuple[Column, Column]:
    if 86400 % chunk_seconds:
        raise ValueError("chunk_seconds must divide a day")
    t = F.col(ts)
    second_of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.to_date(t), F.floor(second_of_day / F.lit(chunk_seconds)).cast("int")


def add_series_windows(
    df: DataFrame,
    value: str = "calibrated_value",
    rows: int = ROLLING_ROWS,
    key: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = SERIES_ORDER,
    ts: str = TIMESTAMP,
    rolling_output: str = "rolling_7",
    daily_output: str | None = "daily_avg",
    date_output: str | None = "date",
    chunk_seconds: int = 21600,
) -> DataFrame:
    """Add the rolling mean of the last ``rows`` rows of each series, and the daily mean.

    The series is ordered by ``order`` (by default timestamp, value, battery level);
    the rolling mean covers this row and up to ``rows - 1`` rows before it, across days.
    The daily mean is over the rows with the same key and calendar date.

    Work is split into time chunks of ``chunk_seconds`` (a divisor of a day): each chunk
    is windowed on its own, so no task holds more than one chunk of a series. The last
    ``rows - 1`` values of each chunk form a small per-chunk table; a window over that
    table hands every chunk the values just before it, which complete the first rows'
    frames. The same table gives the daily sums. Nulls in ``value`` are skipped, as in
    ``avg``.
    """
    prev = rows - 1
    date_c, slot_c = _chunk_columns(ts, chunk_seconds)
    d = df.withColumn("_date", date_c).withColumn("_slot", slot_c)
    # Partition and join on non-null surrogates (value and is-null flag per key), so the
    # join below reuses the window's partitioning instead of shuffling the rows again.
    surrogates = _surrogates(d, list(key) + ["_date", "_slot"])
    part = list(surrogates)
    series_part = part[: 2 * len(key)]
    # Only the surrogates go through the shuffle. The keys are restored from them at the end, so the
    # chunk table needs the same columns as the rows, and Spark shuffles them once for both.
    restored = {c: F.when(~F.col(f"_z{i}"), F.col(f"_k{i}")) for i, c in enumerate([*key, "_date"])}
    d = d.withColumns(surrogates).drop(*restored, "_slot")
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole = Window.partitionBy(*part)
    v = F.col(value)
    d = (
        d.withColumn("_rn", F.row_number().over(w))
        .withColumn("_wsum", F.sum(v).over(w.rowsBetween(-prev, 0)))
        .withColumn("_wcnt", F.count(v).over(w.rowsBetween(-prev, 0)))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_csum", F.sum(v).over(whole))
        .withColumn("_ccnt", F.count(v).over(whole))
    )
    # One row per chunk: its last `prev` values (in order) and its sum and count.
    chunks = (
        d.where(F.col("_rn") > F.col("_n") - F.lit(prev))
        .groupBy(*part)
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("_rn"), v.alias("v")))).alias("_tail"),
            F.first("_csum").alias("_csum"),
            F.first("_ccnt").alias("_ccnt"),
        )
    )
    # Values just before each chunk: the tails of the previous `prev` chunks, in order.
    # Every chunk has at least one row, so `prev` chunks always hold enough values.
    chunk_order = [c for c in part if c not in series_part]
    if prev:
        ws = Window.partitionBy(*series_part).orderBy(*chunk_order).rowsBetween(-prev, -1)
        earlier = F.sort_array(F.collect_list(F.struct(*chunk_order, "_tail")).over(ws))
        carry = F.flatten(F.transform(earlier, lambda c: F.transform(c["_tail"], lambda t: t["v"])))
        chunks = chunks.withColumn("_all", carry).withColumn(
            "_carry", F.slice("_all", F.greatest(F.size("_all") - F.lit(prev) + 1, F.lit(1)), prev)
        )
    else:
        chunks = chunks.withColumn("_carry", F.array().cast("array<double>"))
    if daily_output:
        wd = Window.partitionBy(*series_part, *chunk_order[:2])
        chunks = chunks.withColumn("_daily", F.try_divide(F.sum("_csum").over(wd), F.sum("_ccnt").over(wd)))
    keep = ["_carry"] + (["_daily"] if daily_output else [])
    joined = d.join(chunks.select(*part, *keep), part, "left")

    need = F.greatest(F.lit(prev) - (F.col("_rn") - 1), F.lit(0))
    k = F.least(need, F.size("_carry"))
    used = F.when(k > 0, F.slice("_carry", F.size("_carry") - k + 1, k)).otherwise(
        F.array().cast("array<double>")
    )
    carry_sum = F.aggregate(used, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    carry_cnt = F.size(F.filter(used, lambda x: x.isNotNull()))
    rolling = F.try_divide(F.coalesce(F.col("_wsum"), F.lit(0.0)) + carry_sum, F.col("_wcnt") + carry_cnt)
    out = joined.withColumns(restored).withColumn(rolling_output, rolling)
    if date_output:
        out = out.withColumn(date_output, F.col("_date"))
    if daily_output:
        out = out.withColumn(daily_output, F.col("_daily"))
    extra = [c for c in [date_output, daily_output, rolling_output] if c and c not in df.columns]
    return out.select(*df.columns, *extra)


def add_rolling_days(
    df: DataFrame,
    value: str = "calibrated_value",
    days: int = ROLLING_DAYS,
    key: Sequence[str] = SERIES_KEY,
    ts: str = TIMESTAMP,
    output: str = "rolling_7d",
) -> DataFrame:
    """Add the mean of ``value`` over the series' rows with timestamp in ``(t - days, t]``.

    Rows tied at ``t`` all count. The window sum for a row on day ``d`` is split into:
    rows of day ``d`` up to ``t`` (a running sum), the whole days ``d-days+1 .. d-1``
    (from a per-day table), and the rows of day ``d-days`` after ``t - days``, which are
    copied into day ``d``'s partition, shifted by ``days``, and summed from the latest
    back. Sums are only ever added, so a huge or infinite value that has left the window
    leaves no trace. Each task holds at most two days of a series.
    """
    date_c = F.to_date(F.col(ts))
    keys = list(key)
    base = df.withColumn("_date", date_c)
    v = F.col(value)
    ghosts = base.select(
        *keys,
        # One microsecond earlier, so that a row exactly ``days`` old stays out.
        (F.col(ts) + F.make_dt_interval(F.lit(days)) - F.expr("INTERVAL '0.000001' SECOND")).alias(ts),
        v.alias(value),
        F.date_add("_date", days).alias("_date"),
        F.lit(True).alias("_ghost"),
    )
    both = base.withColumn("_ghost", F.lit(False)).unionByName(ghosts, allowMissingColumns=True)
    surrogates = _surrogates(base, keys + ["_date"])
    part = list(surrogates)
    both = both.withColumns(surrogates)
    w = Window.partitionBy(*part).orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*part).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, 0)
    real_v = F.when(~F.col("_ghost"), v)
    ghost_v = F.when(F.col("_ghost"), v)
    rows = (
        both.withColumn("_asum", F.sum(real_v).over(w))
        .withColumn("_acnt", F.count(real_v).over(w))
        .withColumn("_gsum", F.sum(ghost_v).over(later))
        .withColumn("_gcnt", F.count(ghost_v).over(later))
        .where(~F.col("_ghost"))
    )
    daily = base.withColumns(surrogates).groupBy(*part).agg(F.sum(v).alias("_dsum"), F.count(v).alias("_dcnt"))
    wd = Window.partitionBy(*part[:-2]).orderBy(F.unix_date(part[-2]))
    daily = daily.select(
        *part,
        F.sum("_dsum").over(wd.rangeBetween(-(days - 1), -1)).alias("_bsum"),
        F.sum("_dcnt").over(wd.rangeBetween(-(days - 1), -1)).alias("_bcnt"),
    )
    joined = rows.join(daily, part, "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    total = z("_asum") + z("_bsum") + z("_gsum")
    count = z("_acnt") + z("_bcnt") + z("_gcnt")
    return joined.withColumn(output, F.try_divide(total, count.cast("double"))).select(*df.columns, output)


def to_local_time(
    df: DataFrame,
    ts: str = TIMESTAMP,
    source_timezone: str = "UTC",
    target_timezone: str = "Asia/Kolkata",
    output: str = "local_timestamp",
    iso_output: str | None = "timestamp_iso",
) -> DataFrame:
    """Add the wall time of ``ts`` in ``target_timezone``.

    A timestamp without a zone is read in ``source_timezone``; one with a zone is an instant
    and keeps it. The session's time zone makes no difference.

    ``iso_output`` is ISO 8601 text of the local time with its offset, e.g.
    ``2024-01-02T01:30:00+0530``; the fraction of a second is dropped.
    """
    from sensorlake.functions import iso_text

    if isinstance(df.schema[ts].dataType, T.TimestampType):
        seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
        none = F.lit(0)
        utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(none, none, none, seconds)
    else:
        utc = F.convert_timezone(F.lit(source_timezone), F.lit("UTC"), F.col(ts))
    local = F.convert_timezone(F.lit("UTC"), F.lit(target_timezone), utc)
    out = df.withColumn(output, local)
    if iso_output:
        out = out.withColumn(iso_output, iso_text(F.col(output), utc))
    return out
