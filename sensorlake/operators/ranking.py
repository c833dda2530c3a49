"""Row numbers within very large groups, without one task per group.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task, and a group
such as one reading type can hold a large share of all rows. Here rows are range
partitioned on (group, order) instead: Spark samples the keys, so a large group is
spread over many balanced partitions. Each partition is sorted locally, its rows get
their position inside the partition, and the partition's chunk of each group is
summarized (rows, first position). A window over that small chunk table gives every chunk
the number of rows before it in its group, ordered by partition id. The sorted rows are written once to the work folder, so the positions
used for both steps are the same stored values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize


def global_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    output: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group, by ``order``.

    ``order`` columns carry their own direction and null ordering. Rows tied on
    ``order`` get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    sorted_rows = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    sorted_rows = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    stored = materialize(sorted_rows, "ranked")
    chunks = stored.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    # The range partitioner gives increasing partition ids to increasing keys, so the
    # chunks of a group are in order of partition id, and positions grow with the
    # sort order inside a partition.
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    chunks = chunks.select(
        F.col("_pid").alias("_cpid"), *[F.col(g).alias(f"_c_{g}") for g in group], "_first", "_before"
    )
    cond = reduce(
        lambda a, b: a & b,
        [stored["_pid"] == chunks["_cpid"]] + [stored[g].eqNullSafe(chunks[f"_c_{g}"]) for g in group],
    )
    joined = stored.join(chunks, cond)
    pos = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(output, pos).drop("_pid", "_pos", "_cpid", "_first", "_before",
                                               *[f"_c_{g}" for g in group])
