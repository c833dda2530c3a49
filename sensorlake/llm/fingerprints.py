"""Near-copies of documents by SimHash fingerprints, found with vantage-point trees.

A vantage point splits fingerprints into those within a radius and those beyond it. By the
triangle inequality, two fingerprints on different sides can only be close if both lie near
the border, so the near side's border is copied to the far side and every close pair meets
in some leaf. One tree over all fingerprints would copy each of them more often the more there
are. So they are first dealt out to tasks by blocks of their bits, which takes the same few
copies at every size. Each task builds a tree of its own share, and compares all pairs only in
small leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.text import text_bytes, text_digest
from sensorlake.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that one task should get, and how many are read to choose the borders between tasks.
SHARD_ROWS = 50_000
SAMPLE_ROWS = 100_000
#: Fingerprints of which all pairs are compared.
LEAF = 1024


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """Function of a text: the 64-bit SimHash of its word shingles, as a signed number.

    Words stand between white space, A to Z in lower case. Each run of ``shingle_words``
    words, joined by spaces, is hashed with XXH64 (seed 42), repeats included; a bit is set
    if over half of the hashes set it. A text with fewer words is one shingle, and a text
    without words, or null, gives 0.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.zeros(len(texts), np.uint64)
        for row, text in enumerate(text_bytes(texts)):
            words = text.as_py().lower().split()
            if words:
                shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
                hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                values[row] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0]
        return pa.array(values.view(np.int64))

    return of


def _sides(values: np.ndarray, point: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values lie within the radius, and which lie beyond it or close enough to have a partner there."""
    distance = np.bitwise_count(values ^ point)
    return distance <= radius, distance.astype(int) > radius - max_bits


def _border(values: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split the values well; None if none of a few does."""
    best, least = None, len(values) * 0.95
    for at in range(4):
        point = values[at * (len(values) - 1) // 3]
        distances = np.bitwise_count(values ^ point)
        radius = int(np.median(distances))
        for r in (radius, radius - 1):
            inner, outer = _sides(values, point, r, max_bits)
            if (most := max(inner.sum(), outer.sum())) < least:
                best, least = (point, r), most
        if best and least < len(values) * 0.8:
            break
    return best


class Shards:
    """Deals fingerprints to shards so that each close pair meets in at least one.

    Fingerprints within ``max_bits`` of each other agree on at least one of ``max_bits + 1`` blocks of
    bits. So each one goes to one shard for each block, by the value of its bits there, however many
    fingerprints there are. A shard that a sample shows to be crowded is split by the upper levels of
    a vantage-point tree.
    """

    def __init__(self, sample: np.ndarray, rows: int, shard_rows: int, max_bits: int):
        """``rows``: how many fingerprints the sample stands for."""
        self.max_bits = max_bits
        self.buckets = min(max(1, -(-rows // shard_rows)), 2**16)
        edges = np.linspace(0, 64, (max_bits + 1 if self.buckets > 1 else 1) + 1).astype(np.uint64)
        self.blocks = list(zip(edges[:-1], np.diff(edges), strict=True))
        self.shards = self.buckets * len(self.blocks)
        self.trees = {}
        crowded = max(16, 2 * shard_rows * len(sample) / max(rows, 1))
        for block in range(len(self.blocks)):
            found = self._shard(sample, block)
            for shard in np.flatnonzero(np.bincount(found.astype(int)) > crowded):
                self.trees[int(shard)] = self._grow(sample[found == shard], crowded)

    def _shard(self, values: np.ndarray, block: int) -> np.ndarray:
        start, width = self.blocks[block]
        bits = values >> start & np.uint64(2 ** int(width) - 1)
        return (bits % np.uint64(self.buckets)).astype(np.int64) + block * self.buckets

    def _grow(self, sample: np.ndarray, crowded: float):
        border = _border(sample, self.max_bits) if len(sample) > crowded else None
        if border is None:
            self.shards += 1
            return self.shards - 1
        inner, outer = _sides(sample, *border, self.max_bits)
        return (*border, self._grow(sample[inner], crowded), self._grow(sample[outer], crowded))

    def deal(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Shards with the values dealt to them, as two arrays of the same length each time."""
        for block in range(len(self.blocks)):
            shards = self._shard(values, block)
            split = np.isin(shards, list(self.trees))
            yield shards[~split], values[~split]
            for shard in np.unique(shards[split]):
                yield from self._descend(self.trees[int(shard)], values[shards == shard])

    def _descend(self, tree, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        todo = [(tree, values)]
        while todo:
            node, some = todo.pop()
            if isinstance(node, int):
                yield np.full(len(some), node), some
            elif len(some):
                point, radius, near, far = node
                inner, outer = _sides(some, point, radius, self.max_bits)
                todo += [(near, some[inner]), (far, some[outer])]


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def close_groups(values: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each distinct value, the place of the first one it is tied to by steps of at most ``max_bits``."""
    parent = np.arange(len(values))
    todo = [parent.copy()]
    while todo:
        rows = todo.pop()
        border = _border(values[rows], max_bits) if len(rows) > LEAF else None
        if border is not None:
            todo += [rows[side] for side in _sides(values[rows], *border, max_bits)]
            continue
        for a in range(0, len(rows), LEAF):
            for b in range(a, len(rows), LEAF):
                left, right = rows[a : a + LEAF], rows[b : b + LEAF]
                i, j = np.nonzero(np.bitwise_count(values[left][:, None] ^ values[right]) <= max_bits)
                i, j = left[i], right[j]
                while len(i):
                    x, y = parent[i], parent[j]
                    apart = x != y
                    i, j, x, y = i[apart], j[apart], x[apart], y[apart]
                    np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
                    parent = _roots(parent)
    return parent


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For the distinct long values in ``fingerprint``: those tied to a lesser one, as (node, least).

    Values are tied if they differ in at most ``max_bits`` bits, directly or by steps.
    ``max_bits`` must be below 64. Crowded shards are found, and the borders within them chosen, on a
    sample of ``SAMPLE_ROWS`` values, which bears on speed only: every value is dealt out, and no
    close pair is lost.
    """
    rows = fingerprints.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = fingerprints.sample(share, seed=1).limit(2 * SAMPLE_ROWS) if share < 1 else fingerprints
    chosen = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    shards = Shards(np.sort(chosen), rows, shard_rows, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, values in shards.deal(np.asarray(batch.column(0)).view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values.view(np.int64))], ["shard", "fingerprint"])

    def tie(table: pa.Table) -> pa.Table:
        values = np.sort(np.asarray(table.column("fingerprint")))
        first = close_groups(values.view(np.uint64), max_bits)
        tied = first != np.arange(len(values))
        return pa.table({"a": values[tied], "b": values[first[tied]]})

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    return connected_components(dealt.groupBy("shard").applyInArrow(tie, "a long, b long"))


def _fingerprinted(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    text = F.col(text_column)
    return materialize(
        docs.select(
            F.col(id_column).alias("id"),
            text_digest(text).alias("digest"),
            fingerprint(shingle_words)(text).alias("fingerprint"),
        ),
        "fingerprints",
    )


def _groups(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """For each fingerprint, the least ``first`` of its group of near-copies."""
    own = materialize(marked.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    tied = link_fingerprints(own.select("fingerprint"), max_bits)
    group = F.coalesce("least", "fingerprint").alias("group")
    members = materialize(
        own.join(tied, own.fingerprint == tied.node, "left").select("fingerprint", group, "first"), "members"
    )
    firsts = materialize(members.groupBy("group").agg(F.min("first").alias("first")), "groups")
    return members.drop("first").join(firsts, "group").select("fingerprint", "first")


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row (id, ``fingerprint`` long, ``component_id``) for each row of ``docs``.

    Documents are tied if their fingerprints (:func:`fingerprint`) differ in at most
    ``max_bits`` bits; ``component_id`` is the least id that can be reached over ties, the
    document's own included. Null, empty and blank texts all have fingerprint 0 and so
    belong together. A null id is never the least unless its whole group has none. Repeated
    rows stay, and an empty table gives an empty table.
    """
    marked = _fingerprinted(docs, id_column, text_column, shingle_words)
    groups = materialize(_groups(marked, F.col("id"), max_bits), "components")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The document with the least id of each group of near-copies, with all of its columns.

    Groups and odd rows are as in :func:`near_copy_groups`. Of rows equal in id and text one
    stays; if a group has only null ids, the one with the least text hash.
    """
    marked = _fingerprinted(docs, id_column, text_column, shingle_words)
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")
    firsts = _groups(marked, place, max_bits).select(F.struct("first.id", "first.digest").alias("document")).distinct()
    rows = docs.select(
        F.struct(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")).alias("document"),
        F.struct("*").alias("row"),
    )
    return rows.join(firsts, "document").dropDuplicates(["document"]).select("row.*")
