"""Remove passages that repeat anywhere in a corpus, found as runs of consecutive sentences.

Every run of sentences is hashed, the hashes are joined over the whole corpus, and the
sentences of each run that stands earlier elsewhere are cut out. The first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import LOWER_VALUES, chunks, span_hashes, text_digest, word_spans
from sensorlake.session import materialize

MIN_SENTENCES = 2
MIN_WORDS = 20
#: Longer sentences are cut into parts, so that text without full stops has sentences too.
LONGEST_SENTENCE = 25
#: Most words in such a part. Of any so many words in a row, the one with the least hash starts a part.
LONGEST_PART = 12

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
_QUOTE = np.zeros(256, bool)
_QUOTE[list(b"\"')]")] = True


def _part_starts(new: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Words that start a part of a long sentence; ``new`` tells which words start a sentence.

    Only the words nearby decide, so equal passages get equal parts whatever stands before them.
    """
    bounds = np.append(np.flatnonzero(new), len(new))
    lengths = np.diff(bounds)
    left = np.repeat(bounds[1:], lengths) - np.arange(len(new))
    windows = np.flatnonzero((np.repeat(lengths, lengths) > LONGEST_SENTENCE) & (left >= LONGEST_PART))
    if not len(windows):
        return windows
    return windows + np.lib.stride_tricks.sliding_window_view(hashes, LONGEST_PART)[windows].argmin(axis=1)


class _Runs:
    """The sentences of a few texts, and the shortest runs that start or end with each of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_sentences: int, min_words: int):
        starts, ends = word_spans(data, offsets)
        text = np.searchsorted(offsets, starts, "right") - 1
        line = np.cumsum(data == 10)[starts] if len(starts) else starts
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
        stop = _STOP[last] | (_QUOTE[last] & _STOP[before])
        new = np.ones(len(starts), bool)
        new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1]) | stop[:-1]
        hashes = span_hashes(LOWER_VALUES[data], starts, ends)
        new[_part_starts(new, hashes)] = True
        first = np.flatnonzero(new)
        bounds = np.append(first, len(starts))

        #: Of each sentence: its text, its first byte, and its words.
        self.text = text[first]
        self.byte = starts[first]
        self.words = np.diff(bounds)
        sentence = np.arange(len(first))
        end = np.searchsorted(bounds, first + min_words, "left")
        end = np.maximum(end, sentence + min_sentences)
        start = np.flatnonzero(end <= np.searchsorted(self.text, self.text, "right"))
        end = end[start]
        # Where a run from the front ends, the shortest one that ends there is such a run too.
        open_end = np.ones(len(first) + 1, bool)
        open_end[end] = False
        last = np.flatnonzero(open_end[1:])
        back = np.searchsorted(bounds, bounds[last + 1] - min_words, "right") - 1
        back = np.minimum(back, last + 1 - min_sentences)
        fits = back >= np.searchsorted(self.text, self.text[last])
        start, end = np.append(start, back[fits]), np.append(end, last[fits] + 1)
        order = np.lexsort((end, start))
        #: Of each run, in order: its first sentence, the sentence after it, and its number in the text.
        self.start, self.end = start[order], end[order]
        text_of_run = self.text[self.start]
        self.number = np.arange(len(order)) - np.searchsorted(text_of_run, text_of_run)
        self.hashes = span_hashes(hashes, bounds[self.start], bounds[self.end])


def _spans(docs: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    """One row for each run: its hash, its document and its number there."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column(2)):
                runs = _Runs(data, offsets, min_sentences, min_words)
                at = pa.array(runs.text[runs.start] + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.hashes.view(np.int64)),
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        pa.array(runs.number.astype(np.int32)),
                    ],
                    ["span", "id", "digest", "run"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    spans = docs.select("id", "digest", "text").mapInArrow(hashed, f"span long, id {kind}, digest long, run int")
    return spans.select("span", F.struct("id", "digest", "run").alias("place"))


def _cut(min_sentences: int, min_words: int):
    """Function of (text, numbers of the runs to remove): the rest, and how many words went; null for null."""

    @F.arrow_udf("struct<text: string, words: long>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, words = [], []
        for text, numbers in zip(texts, removed, strict=True):
            if not text.is_valid:
                kept.append(None)
                words.append(0)
                continue
            [(_, data, offsets)] = chunks(pa.array([text.as_py()]))
            runs = _Runs(data, offsets, min_sentences, min_words)
            change = np.zeros(len(runs.byte) + 1, np.int64)
            hit = np.isin(runs.number, np.asarray(numbers.values))
            # A copy may overlap the first one, as in a word said many times; the first stays whole.
            kept_end = dict(zip(runs.hashes[~hit].tolist(), runs.end[~hit].tolist(), strict=True))
            end = runs.end[hit]
            start = np.maximum(runs.start[hit], [kept_end.get(h, 0) for h in runs.hashes[hit].tolist()])
            np.add.at(change, np.minimum(start, end), 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            ends = np.append(runs.byte[1:], len(data))
            head = data[: runs.byte[0]].tobytes()
            rest = b"".join(data[a:b].tobytes() for a, b in zip(runs.byte[~gone], ends[~gone], strict=True))
            kept.append((head + rest).decode().rstrip() if rest else "")
            words.append(int(runs.words[gone].sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64())], ["text", "words"])

    return cut


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_sentences: int = MIN_SENTENCES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` with every repeated passage cut from all places but its first.

    A sentence ends at ``.``, ``!``, ``?`` or a line end. One of over 25 words counts as
    several, cut where its own words decide, so that a passage is found after any lead-in.
    With each sentence one run starts and one ends: the fewest sentences that are at least
    ``min_sentences`` and hold ``min_words`` words, compared in lower case and without
    regard to white space. Together they cover every repeated passage to its last sentence.
    Runs that occur more than once, in the same document or another, lose all copies but
    the first by id (null first), text hash and position.

    The result has the columns of ``docs``, with the shorter text in ``text_column``, and
    ``removed_words``, which replaces a column of that name. A null text stays null, an
    empty or very short one has no runs and stays as it is, and a document of repeats only
    becomes the empty text. Rows equal in id and text count as one document and all get
    its result. An empty table gives an empty table.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        text_digest(F.col(text_column)).alias("digest"),
    )
    spans = _spans(rows, min_sentences, min_words)
    repeated = materialize(
        spans.groupBy("span").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-passages",
    )
    removed = (
        spans.join(repeated, "span")
        .where("place != first")
        .groupBy(F.struct("place.id", "place.digest").alias("document"))
        .agg(F.collect_set("place.run").alias("removed"))
    )
    joined = rows.withColumn("document", F.struct("id", "digest")).join(removed, "document", "left")
    # Only texts that lose something go through Python.
    repeats = F.col("removed").isNotNull()
    cut = joined.select(
        "row", repeats.alias("repeats"), _cut(min_sentences, min_words)(F.when(repeats, F.col("text")), "removed").alias("cut")
    )
    return cut.select(
        *[
            F.when(F.col("repeats"), F.col("cut.text")).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text_column else F.col(f"row.`{c}`")
            for c in docs.columns
            if c != "removed_words"
        ],
        F.col("cut.words").alias("removed_words"),
    )
