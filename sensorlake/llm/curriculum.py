"""Mix the documents of several sources into one training order, by weights that change over time.

A source's weight runs in a straight line from ``start_weight`` to ``end_weight`` while
training goes from time 0 to 1. The integral is its share of all words; where a source is
too small for it, the rest goes to the others. A document stands at the time at which its
source's demand, summed up from 0, reaches the words that come before it.

Only DataFrame functions are used, and no group of documents is gathered: the documents of
a source are dealt to ``BUCKETS`` buckets at random, and running sums inside the buckets
continue from the buckets' totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import text_digest, word_count

#: Start and end weights that sources get in turn; their means are 5, 2 and 1.
WEIGHT_CYCLE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BUCKETS = 4096


def cycled_schedule(
    docs: DataFrame, source_column: str = "source", cycle: tuple[tuple[float, float], ...] = WEIGHT_CYCLE
) -> DataFrame:
    """A schedule (``source``, ``start_weight``, ``end_weight``) that deals ``cycle`` to the sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.struct(F.lit(a).alias("start_weight"), F.lit(b).alias("end_weight")) for a, b in cycle])
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    return sources.select("source", F.get(weights, rank % len(cycle)).alias("w")).select("source", "w.*")


def source_targets(sizes: DataFrame, schedule: DataFrame, total_share: float, most_repeats: int) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the schedule and the ``target`` of each source, in words.

    Targets are proportional to the mean weights, but stop at ``most_repeats`` times the
    source's size; sources are filled in the order in which they reach that limit, and the
    rest is shared by weight among those that never do.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    known = schedule.select(F.struct("source").alias("key"), "start_weight", "end_weight", weight.alias("weight"))
    rows = (
        sizes.withColumn("key", F.struct("source"))
        .join(known, "key", "left")
        .drop("key")
        .fillna(0.0, ["start_weight", "end_weight", "weight"])
        .withColumn("limit", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most_repeats))).otherwise(0.0))
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    above = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(0.0)
    full = F.coalesce(F.sum("limit").over(below), F.lit(0.0)) + F.col("level") * F.sum("weight").over(above) <= F.col("total")
    free = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return (
        rows.withColumn("level", level)
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(free / open_weight * F.col("weight")))
        .select("source", "source_size", "start_weight", "end_weight", "target")
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """Each row of ``docs`` with its place in a mix of ``total_share`` times all words.

    The result has ``row`` (the columns of ``docs``) and ``mix``: ``size`` in words,
    ``source_size``, the source's ``target``, the words ``taken`` from the document, repeats
    counted, and ``positions``, the training time from 0 to 1 of each copy taken. Whole
    documents are taken, so a source's total misses its target by half a document at most.

    Documents follow each other in an order drawn from id and text, so repeated runs agree.
    A null source is a source like any other; one that is missing in ``schedule`` has weight
    0. Null, empty and blank texts have no words and are never taken. Repeated rows count
    each. An empty table gives an empty table.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.col(id_column), text_digest(text)).alias("order"),
    ).withColumn("bucket", F.shiftrightunsigned("order", 64 - (BUCKETS - 1).bit_length()))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, schedule, total_share, most_repeats)
    places = (
        buckets.withColumn("base", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .withColumn("source_key", F.struct("source"))
        .join(targets.withColumn("source_key", F.struct("source")).drop("source"), "source_key")
        .select(F.struct("source", "bucket").alias("key"), "base", "source_size", "target", "start_weight", "end_weight")
    )
    in_bucket = Window.partitionBy("key").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("key", F.struct("source", "bucket"))
        .join(places, "key")
        .withColumn("middle", F.col("base") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0)) + F.col("size") / 2)
    )
    middles = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.col("middle") + k * F.col("source_size"))
    taken = F.filter(middles, lambda x: (F.col("size") > 0) & (x <= F.col("target")))
    return placed.withColumn("taken", taken).select(
        "row",
        F.struct(
            "size",
            "source_size",
            "target",
            (F.size("taken") * F.col("size")).alias("taken"),
            F.transform("taken", lambda x: _time(x / F.col("target"))).alias("positions"),
        ).alias("mix"),
    )


def _time(share: F.Column) -> F.Column:
    """The time at which a source has given ``share`` of its words: the integral of its weight, inverted."""
    start, end = F.col("start_weight"), F.col("end_weight")
    area = share * (start + end) / 2
    return 2 * area / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0))))


def mix_documents(docs: DataFrame, schedule: DataFrame, **options) -> DataFrame:
    """The mix itself: one row for each copy taken, with the columns of ``docs`` and its ``position``, in order.

    ``position`` replaces a column of that name. Options and odd rows are as in :func:`plan_mix`.
    """
    copies = plan_mix(docs, schedule, **options).select("row", F.explode("mix.positions").alias("position"))
    return copies.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "position"], "position").orderBy("position")
