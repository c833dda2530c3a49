"""Match rows by time: the latest earlier row of another series, and the intervals that hold a row.

Neither compares all pairs. Both deal the rows out by key and stretch of time, so that a key
with very many rows is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stretch(ts: Column, hours: int) -> Column:
    """Number of the stretch of ``hours`` that a time without a zone lies in."""
    return F.floor((F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) / hours)


def join_as_of(
    left: DataFrame, right: DataFrame, key: str, ts: str, values: Sequence[str], found_at: str, stretch_hours: int = 6
) -> DataFrame:
    """``left`` with ``values`` of the latest row of ``right`` that has the same key and is no later.

    ``found_at`` names the column for that row's time. All are null where the key or time is
    null or there is no earlier row. Of several rows of ``right`` with the same key and time
    one counts, that with the greatest values.

    Rows are ordered within stretches of ``stretch_hours`` only. The last row of each stretch
    is handed on to the later ones through a table with one row a key and stretch.
    """
    stretch = _stretch(F.col(ts), stretch_hours).alias("_stretch")
    found = F.struct(F.col(ts).alias("_at"), *[F.col(v).alias(f"_{i}") for i, v in enumerate(values)])
    given = right.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), stretch, found.alias("_found")
    )
    row = F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_row")
    asked = left.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), stretch, row)

    latest = given.groupBy("_key", "_stretch").agg(F.max("_found").alias("_latest"))
    stretches = asked.select("_key", "_stretch").distinct().unionByName(latest, allowMissingColumns=True)
    before = Window.partitionBy("_key").orderBy("_stretch").rangeBetween(Window.unboundedPreceding, -1)
    handed_on = stretches.withColumn("_before", F.max("_latest").over(before))
    handed_on = handed_on.groupBy("_key", "_stretch").agg(F.max("_before").alias("_before"))

    up_to_now = Window.partitionBy("_key", "_stretch").orderBy("_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(given, allowMissingColumns=True)
    own = both.withColumn("_own", F.max("_found").over(up_to_now)).where(F.col("_row").isNotNull())
    match = F.coalesce("_own", "_before")
    known = F.col("_ts").isNotNull()
    return own.join(handed_on, ["_key", "_stretch"], "left").select(
        "_row.*",
        F.when(known, match["_at"]).alias(found_at),
        *[F.when(known, match[f"_{i}"]).alias(v) for i, v in enumerate(values)],
    )


def join_intervals(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Every pair of a point and an interval of the same key that holds it, both ends included.

    Pairs are sought by key and day: an interval is there once for each of its days. Rows with
    a null key or time match nothing. Columns other than the key need different names.
    """
    days = intervals.withColumn("_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    same_day = points.withColumn("_day", F.to_date(at)).join(days, [key, "_day"])
    return same_day.where(F.col(at).between(F.col(start), F.col(end))).drop("_day")
