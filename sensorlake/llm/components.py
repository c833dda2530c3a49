"""Connected components of a large graph, with its edges spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize


def _to_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Connect the neighbours of each node ``a`` to the least node among them and ``a``."""
    least = materialize(
        edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "least"
    )
    joined = edges.join(least, "a")
    if only_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    ends = F.explode(F.array("a", "b"))
    return joined.select(ends.alias("a"), F.col("least").alias("b")).where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``; long) that isn't the least of its component, the least.

    Rounds of star contraction: every node is tied to the least node around it, until all
    nodes of a component hang on one. Their number grows with the logarithm of the longest
    path. No group of neighbours is ever gathered. Repeated edges and loops are allowed.
    """
    star = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return star.select(F.col("a").alias("node"), F.col("b").alias("least"))
        state = now
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_to_least(both, only_larger=True).distinct(), "edges")
        star = materialize(_to_least(large, only_larger=False).distinct(), "edges")
