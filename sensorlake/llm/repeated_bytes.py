"""Remove every byte that belongs to a long string found more than once in a corpus.

Comparing all suffixes of a corpus would move it many times over. Each text is therefore
reduced to anchors: of the short seeds in every string of the sought length, the one with
the least hash. Equal strings have equal anchors, so only texts around anchors with a seed
in common can hold a repeat, and those are compared exactly: the texts after the anchor are
sorted into a suffix array, its intervals of common prefixes are scanned with a stack, and
within an interval a repeat is long enough where the texts before the anchor also agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import BYTE_VALUES, chunks, span_hashes, text_digest
from sensorlake.session import materialize

LENGTH = 400
SEED = 128


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """The anchors of a few texts: place, seed hash, and how far the strings they stand for reach before and after.

    An anchor stands for the strings of ``length`` bytes in which it is the first seed with
    the least hash. These start next to each other, so every string belongs to one anchor.
    """
    places = len(data) - length + 1
    if places < 1:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(data) - seed + 1)
    hashes = span_hashes(BYTE_VALUES[data], starts, starts + seed)
    # Half of the hash, then the place: the least one of a window is its first least seed.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width = length - seed + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:places], before[width - 1 : width - 1 + places]) & np.uint64(0xFFFFFFFF)
    first = np.arange(places)
    whole = first + length <= offsets[np.searchsorted(offsets, first, "right")]
    first, least = first[whole], least[whole].astype(np.int64)
    new = np.flatnonzero(np.diff(least, prepend=-1))
    place = least[new]
    last = first[np.append(new[1:], len(first)) - 1] if len(new) else first
    return place, hashes[place], place - first[new], last + length - place


def _anchor_rows(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column(2)):
                place, seeds, before, after = anchors(data, offsets, length, seed)
                text = np.searchsorted(offsets, place, "right") - 1
                around = span_hashes(BYTE_VALUES[data], place - before, place + after) ^ before.astype(np.uint64)
                at = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seeds.view(np.int64)),
                        pa.array(around.view(np.int64)),
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        *[pa.array(x.astype(np.int32)) for x in (place - offsets[text], before, after)],
                    ],
                    ["seed", "around", "id", "digest", "at", "before", "after"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"seed long, around long, id {kind}, digest long, at int, before int, after int"
    return docs.select("id", "digest", "text").mapInArrow(found, schema)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differs.bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The intervals (length, start, end) of sorted texts with a longer common prefix than around them, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(texts) + 1):
        common, start = _common(texts[i - 1], texts[i]) if i < len(texts) else -1, i - 1
        while stack and stack[-1][0] > common:
            length, start = stack.pop()
            yield length, start, i
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, start))


def longest_repeats(one_side: list[bytes], other_side: list[bytes], length: int) -> list[int]:
    """How far each text agrees with another on one side of the anchor, both sides adding up to ``length``; -1: never."""
    order = sorted(range(len(one_side)), key=one_side.__getitem__)
    reach = [-1] * len(order)
    for common, start, end in prefix_intervals([one_side[i] for i in order]):
        members, rest = order[start:end], max(0, length - common)
        # Those that differ on the other side before the string is long enough don't repeat here.
        extended = {i: other_side[i][:rest] for i in members if len(other_side[i]) >= rest}
        often = Counter(extended.values())
        for i, text in extended.items():
            if reach[i] < 0 and often[text] > 1:
                reach[i] = common
    return reach


def _compare(length: int):
    """Function of batches sorted by seed (seed, around, before, after; the last two as bytes): what repeats."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found = ["seed", "around", "before", "after"], []
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names
        )
        for seed, group in groupby(rows(batches), key=lambda r: r[0]):
            _, around, before, after = zip(*group, strict=True)
            before = [b[::-1] for b in before]
            to_right = longest_repeats(after, before, length)
            to_left = longest_repeats(before, after, length)
            found += [(seed, a, x, y) for a, x, y in zip(around, to_left, to_right, strict=True) if y >= 0]
            if len(found) > 10_000:
                yield batch()
                found.clear()
        if found:
            yield batch()

    return compare


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, how many bytes went, and in how many places."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        merged: list[list[int]] = []
        for start, end in sorted((x["start"], x["end"]) for x in found.as_py() or []):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        text, at, kept = text.as_py(), 0, []
        for start, end in merged:
            kept.append(text[at:start])
            at = end
        kept = b"".join([*kept, text[at:]]) if merged else None
        rows.append({"kept": kept, "removed": sum(b - a for a, b in merged), "places": len(merged)})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("places", pa.int64())]))


def remove_repeated_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, seed: int = SEED
) -> DataFrame:
    """``docs`` with ``repeats``: the text's UTF-8 bytes without those of repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in
    the corpus, in the same text or another; all copies go, and strings may overlap. The
    new column, in place of any of its name, has ``kept`` (binary, since a character may be
    cut), ``removed`` (bytes) and ``places`` (runs of removed bytes). ``seed`` must be
    shorter than ``length``; it bears on speed only.

    Null counts as empty, and texts shorter than ``length`` stay whole. Rows equal in id and
    text are copies of each other and lose what they share. An empty table gives an empty table.
    """
    document = F.struct("id", "digest").alias("document")
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "repeats"]).alias("row"),
        F.col(id_column).alias("id"),
        text_digest(F.col(text_column)).alias("digest"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    found = _anchor_rows(texts, length, seed)
    often = materialize(found.groupBy("seed").count().where("count > 1").select("seed"), "repeated-seeds")
    common = materialize(found.join(often, "seed"), "common-anchors")

    # Equal surroundings repeat as a whole; one of each kind is compared with the other kinds.
    place = F.struct("id", "digest", "at", "before", "after")
    kinds = materialize(common.groupBy("seed", "around").agg(F.count("*").alias("n"), F.min(place).alias("first")), "anchor-kinds")
    several = kinds.groupBy("seed").count().where("count > 1").select("seed")
    wanted = (
        kinds.join(several, "seed")
        .groupBy(F.struct("first.id", "first.digest").alias("document"))
        .agg(F.collect_list(F.struct("seed", "around", "first.at", "first.before", "first.after")).alias("wanted"))
    )
    parts = F.transform(
        "wanted",
        lambda x: F.struct(
            x["seed"].alias("seed"),
            x["around"].alias("around"),
            F.substring("text", x["at"] - x["before"] + 1, x["before"]).alias("before"),
            F.substring("text", x["at"] + 1, x["after"]).alias("after"),
        ),
    )
    around = texts.select(document, "text").join(wanted, "document").select(F.inline(parts))
    compared = around.repartition("seed").sortWithinPartitions("seed").mapInArrow(
        _compare(length), "seed long, around long, before int, after int"
    )
    whole = kinds.where("n > 1").select("seed", "around", "first.before", "first.after")
    reach = materialize(whole.union(compared), "repeated-strings").toDF("seed", "around", "left", "right")
    spans = (
        common.join(reach, ["seed", "around"])
        .groupBy(document)
        .agg(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))).alias("spans"))
    )
    joined = texts.select("row", document, "text").join(spans, "document", "left")
    hit = F.col("spans").isNotNull()
    cut = F.arrow_udf(_cut, "struct<kept: binary, removed: long, places: long>")(F.when(hit, F.col("text")), "spans")
    return joined.select("row", "text", cut.alias("cut")).select(
        "row.*",
        F.struct(
            F.coalesce("cut.kept", "text").alias("kept"), F.col("cut.removed").alias("removed"), F.col("cut.places").alias("places")
        ).alias("repeats"),
    )
