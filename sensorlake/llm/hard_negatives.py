"""Find hard negatives: vectors nearly as close to an anchor as its positives, but of another label.

Vectors are kept by dimension and read in the order of the anchor's largest components. What
the dimensions not yet read can add at least and at most follows from their extremes, so most
vectors are ruled out after a few dimensions, and only the rest is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

#: Vectors that are compared with an anchor at once; small tables make smaller blocks, so that all cores have work.
BLOCK_ROWS = 16_384
#: Scaled components up to this size have exact sums of products, for vectors of up to 8,192 dimensions.
LARGEST_COMPONENT = 1 << 20
#: Dimensions read before the first bounds; each later step reads as many as all before it.
_FIRST_DIMENSIONS = 8


class Block:
    """Vectors by dimension, ordered by id, with the extremes of each dimension."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.labels = labels
        self.least, self.most = self.columns.min(1), self.columns.max(1)

    def search(self, anchor: np.ndarray, rows: np.ndarray, ranges: list[tuple[float, float]], count: int) -> list[tuple[int, int, float]]:
        """The ``count`` best of ``rows`` in each range of scores: number of the range, row, score.

        Rows with equal scores come in their order.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        extremes = np.sort([weights * self.least[order], weights * self.most[order]], axis=0)
        # What the dimensions from each one on add at least and at most.
        rest = np.append(np.cumsum(extremes[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        scores, read = np.zeros(len(rows)), 0
        while read < len(order) and len(rows):
            end = min(max(_FIRST_DIMENSIONS, 2 * read), len(order))
            some = self.columns[order[read:end]]
            scores = scores + weights[read:end] @ (some if len(rows) == some.shape[1] else some[:, rows])
            read = end
            lower, upper = scores + rest[0, read], scores + rest[1, read]
            wanted = np.zeros(len(rows), bool)
            for low, high in ranges:
                sure = lower[(lower >= low) & (upper <= high)]
                # With enough rows sure to be in the range, others must reach the last of them.
                if len(sure) >= count:
                    low = max(low, np.partition(sure, len(sure) - count)[len(sure) - count])
                wanted |= (upper >= low) & (lower <= high)
            rows, scores = rows[wanted], scores[wanted]
        found = []
        for number, (low, high) in enumerate(ranges):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.argsort(-scores[inside], kind="stable")[:count]]
            found += [(number, int(rows[i]), float(scores[i])) for i in best]
        return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(vectors.flatten())
    filled = np.zeros((len(lengths), max(lengths.max(initial=0), 1)))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def _ranges(positives: list[dict] | None, least_percent: int) -> list[tuple[float, float]]:
    """The scores that make a hard negative, for each positive; any score where positives are still sought."""
    if positives is None:
        return [(-np.inf, np.inf)]
    return [(float(-(-least_percent * int(p["score"]) // 100)), p["score"]) for p in positives]


def _compare(least_percent: int, count: int):
    """Function of batches sorted by block, each block's vectors before the anchors that search it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, members, block = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column("block")).astype(np.int64) * 2 + np.asarray(batch.column("asks").cast(pa.int8()))
            cuts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(keys)], strict=True):
                part = batch.slice(start, end - start)
                if keys[start] // 2 != number:
                    number, members, block = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    members.append(part)
                    continue
                if block is None:
                    if not members:
                        continue
                    held = pa.Table.from_batches(members).combine_chunks()
                    block = Block(_matrix(held["vector"].chunk(0)), np.array(held["label"].to_pylist()))
                    ids = held["id"].chunk(0)
                found, vectors = [], _matrix(part["vector"])
                for i, (own, label, positives) in enumerate(zip(*[part[c].to_pylist() for c in ("id", "label", "positives")], strict=True)):
                    vector = np.zeros(len(block.columns))
                    shared = min(len(vector), vectors.shape[1])
                    vector[:shared] = vectors[i, :shared]
                    rows = np.flatnonzero((block.labels == label) == (positives is None))
                    if positives is None:
                        rows = rows[~np.asarray(pc.equal(ids.take(pa.array(rows)), pa.scalar(own, ids.type)))]
                    found += [(i, *hit) for hit in block.search(vector, rows, _ranges(positives, least_percent), count)]
                anchor, place, row, score = zip(*found, strict=True) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(anchor, pa.int64())), pa.array(place, pa.int32()),
                     ids.take(pa.array(row, pa.int64())), pa.array(score, pa.float64()).cast(pa.int64())],
                    ["anchor_id", "place", "id", "score"],
                )

    return compare


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For each row that ``is_anchor`` marks and each of its positives: the hard negatives.

    Components are rounded down to multiples of 1 / ``scale``, so that scores, the inner
    products in units of 1 / ``scale``², are whole numbers and the same on every machine. The
    positives of an anchor are the ``positives`` other rows of its label with the highest
    scores. For each of them, the negatives are the ``negatives`` highest rows of other labels
    whose score lies between ``least_percent`` of the positive's and the positive's own. On a
    tie the lesser id comes first; ``rank`` starts at 1.

    Rows take no part if the id, label or vector is null, or a component is null, not finite
    or of ``LARGEST_COMPONENT`` or more after scaling. Of rows with the same id, the one
    with the least label and vector counts. Shorter vectors count as filled up with zeros.
    Anchors without positives or without hard negatives have no rows; an empty table gives none.

    Every anchor is compared with all rows, so the work grows with the product of the two.
    """
    spark = rows.sparkSession

    def rounded(component: Column) -> Column:
        component = component.cast("double")
        return F.when(F.abs(component) < LARGEST_COMPONENT / scale, F.floor(component * scale).cast("double"))

    usable = rows.select(
        F.col(id_column).alias("id"),
        F.struct(
            F.col(label_column).alias("label"),
            F.transform(vector_column, rounded).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ).alias("row"),
    ).where("id IS NOT NULL AND row.label IS NOT NULL AND forall(row.vector, x -> x IS NOT NULL)")
    vectors = materialize(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    blocks = max(-(-vectors.count() // BLOCK_ROWS), 4 * spark.sparkContext.defaultParallelism)
    kind = vectors.schema["id"].dataType.simpleString()
    unknown = F.lit(None).cast(f"array<struct<id: {kind}, score: double>>").alias("positives")

    def best(anchors: DataFrame, count: int, keys: list[str]) -> DataFrame:
        """The highest ``count`` for each of ``keys`` among the best of every block."""
        own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        members = vectors.select(own_block, F.lit(False).alias("asks"), "id", "label", "vector", unknown)
        asking = anchors.select(every_block, F.lit(True).alias("asks"), "id", "label", "vector", "positives")
        found = members.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks", "id").mapInArrow(
            _compare(least_percent, count), f"anchor_id {kind}, place int, id {kind}, score long"
        )
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = vectors.where("asks").drop("asks")
    nearest = best(anchors.select("*", unknown), positives, ["anchor_id"])
    ranked = F.array_sort(F.collect_list(F.struct("rank", "id", F.col("score").cast("double").alias("score"))))
    own = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(ranked, lambda p: F.struct(p["id"].alias("id"), p["score"].alias("score"))).alias("positives")
    )
    asking = materialize(anchors.join(own, "id"), "anchors-with-positives")
    hard = best(asking, negatives, ["anchor_id", "place"])
    chosen = asking.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
    return hard.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positive.score").cast("long").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
