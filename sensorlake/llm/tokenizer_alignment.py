"""Align the tokens that two tokenizers make of the same texts.

Where a token lies follows from the bytes of the tokens before it, since only texts that the
tokens give back byte by byte are aligned. The places that the tokenizers report are not fine
enough: one counts whole characters, though its tokens may end inside one, and the other gives
no width to the bytes that stand for a character missing from its vocabulary.

No token of either kind reaches over a single space into the next word. Texts are therefore
cut there, and each distinct piece is aligned once and looked up from then on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from sensorlake.session import materialize

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"
#: Characters of text in one block; a longer document makes a larger one.
BLOCK_CHARACTERS = 3_000_000
#: A worker forgets its pieces once they are this many, or their characters this many times 40.
REMEMBERED_PIECES = 300_000

#: A space between two characters that neither tokenizer takes for white space.
_CUT = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")
_PLAIN = re.compile(r"[\w!-~](.*[\w!-~])?\Z", re.DOTALL)


def cut_pieces(text: str) -> list[str]:
    """The parts of a text between single spaces. Encoded one by one, they give the tokens of the whole text."""
    return _CUT.split(text)


def _byte_level_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, which writes every byte as a visible character."""
    visible = set(pre_tokenizers.ByteLevel.alphabet())
    spare = iter(sorted(c for c in visible if ord(c) > 255))
    byte_of = {chr(b) if chr(b) in visible else next(spare): b for b in range(256)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    return tokens


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Each number once, in order; by sorting, which is faster here than the hashing of ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` and so on of each slice, one slice after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Aligner:
    """Both tokenizers, and what they made of the pieces seen so far.

    For each piece: ``valid`` (both reproduce its bytes), the ``sizes`` (tokens of the first
    kind, of the second, groups, links), ``groups`` as text, and its links from place
    ``link_starts`` on in ``links``, as first id times ``second_ids`` plus second id.
    """

    def __init__(self, byte_level: str, word_pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=word_pieces)
        self.second_ids = self.second.get_piece_size()
        first_bytes = _byte_level_bytes(self.first.get_vocab())
        second_bytes = [
            bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(self.second.id_to_piece, range(self.second_ids)))
        ]
        self.token_bytes = (first_bytes, second_bytes)
        self.lengths = [np.array([*map(len, tokens)]) for tokens in self.token_bytes]
        # Each id as text, with what can follow it.
        self.written = [f"{i}{after}" for i in range(max(map(len, self.token_bytes))) for after in (",", "|", ";", "")]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.valid = np.zeros(0, bool)
        self.sizes = np.zeros((0, 4), np.int64)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.link_starts = np.zeros(0, np.int64)

    def look_up(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's pieces, after aligning those that are new."""
        if len(self.places) > REMEMBERED_PIECES or self.characters > 40 * REMEMBERED_PIECES:
            self.forget()
        places = self.places
        cut = [cut_pieces(text) for text in texts]
        new = set(chain.from_iterable(cut)).difference(places)
        # Those with white space at an end would run together with others.
        plain = [p for p in new if _PLAIN.match(p)]
        for start in range(0, len(plain), 20_000):
            self._align(plain[start : start + 20_000])
        for piece in new:
            if piece not in places:
                self._align([piece])
        return [[*map(places.__getitem__, pieces)] for pieces in cut]

    def _tokens(self, kind: int, ids: list[int], raw: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids, and where each token ends in the bytes of the text; None if the tokens' bytes are others."""
        if b"".join(map(self.token_bytes[kind].__getitem__, ids)) != raw:
            return None
        numbers = np.array(ids, np.int64)
        return numbers, np.cumsum(self.lengths[kind][numbers])

    def _align(self, pieces: list[str]) -> None:
        """Encode new pieces in one go, which gives the tokens of each, and note what each consists of."""
        text = " ".join(pieces)
        raw = b" " + text.encode()
        # Ids alone: the tokenizers' own places take longer to get than all else, and the bytes say the same.
        [encoded] = self.first.encode_batch_fast([" " + text], add_special_tokens=False)
        first, second = self._tokens(0, encoded.ids, raw), self._tokens(1, self.second.encode(text, out_type=int), raw)
        valid = first is not None and second is not None
        if not valid and len(pieces) > 1:
            for half in (pieces[: len(pieces) // 2], pieces[len(pieces) // 2 :]):
                self._align(half)
            return
        (a, a_ends), (b, b_ends) = (first, second) if valid else ((np.zeros(0, np.int64),) * 2,) * 2
        sizes = np.array([len(p.encode()) + 1 for p in pieces]) * valid
        start = np.cumsum(sizes) - sizes
        n_a, n_b = (np.diff(np.searchsorted(ends, np.append(start, sizes.sum()), "right")) for ends in (a_ends, b_ends))
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        n_groups = np.diff(np.searchsorted(shared, np.append(start, sizes.sum()), "right"))

        low = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
        high = np.searchsorted(np.append(0, b_ends[:-1]), a_ends, "left")
        links = np.repeat(a, high - low) * self.second_ids + b[_slices(low, high - low)]
        n_links = np.diff(np.append(0, np.cumsum(high - low))[np.append(0, np.cumsum(n_a))])

        # Written group by group: first ids, second ids, and what follows each of them.
        group = np.concatenate([np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)])
        side = 2 * group + (np.arange(len(group)) >= len(a))
        order = np.argsort(side, kind="stable")
        side = np.append(side[order], -1)
        after = np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1, 2))
        after[np.cumsum(n_a + n_b)[n_a > 0] - 1] = 3
        written = [*map(self.written.__getitem__, (4 * np.concatenate([a, b])[order] + after).tolist())]
        bounds = np.append(0, np.cumsum(n_a + n_b)).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces)), strict=True))
        self.valid = np.append(self.valid, np.full(len(pieces), valid))
        self.link_starts = np.append(self.link_starts, len(self.links) + np.cumsum(n_links) - n_links)
        self.links = np.append(self.links, links)
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.characters += sum(map(len, pieces))


_aligners: dict[int, Aligner] = {}


def _aligner(byte_level: str, word_pieces: bytes) -> Aligner:
    """The aligner for two vocabulary files; a worker keeps it for the next task."""
    key = hash((byte_level, word_pieces))
    if key not in _aligners:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _aligners[key] = Aligner(byte_level, word_pieces)
    return _aligners[key]


def _vocabularies(folder: str | None) -> tuple[str, bytes]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as first, open(os.path.join(folder, WORD_PIECES), "rb") as second:
        return first.read(), second.read()


def token_groups(text: Column, folder: str | None = None) -> Column:
    """The aligned tokens of a text, as ``1,2|3;4|5,6``: in each group, ids of the first tokenizer, then of the second.

    A group is the least run of tokens of both kinds that cover the same bytes. Null, empty
    texts and those that a tokenizer alters give an empty string. ``folder`` holds the two
    vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    files = _vocabularies(folder)

    @F.arrow_udf("string")
    def groups(texts: pa.Array) -> pa.Array:
        aligner, found = _aligner(*files), []
        for text in texts.to_pylist():
            [pieces] = aligner.look_up([text or ""])
            found.append(";".join(map(aligner.groups.__getitem__, pieces)) if text and aligner.valid[pieces].all() else "")
        return pa.array(found, pa.string())

    return groups(text)


_BLOCK = (
    "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, "
    "text_ends array<int>, pieces array<int>, link_ends array<int>, links array<int>, pairs array<long>, texts array<int>"
)


def _block(aligner: Aligner, texts: list[str | None]) -> dict:
    """The sizes of each text, its pieces, the links of each distinct piece, and in how many texts each pair of ids is linked."""
    found = aligner.look_up([t or "" for t in texts])
    found = [p if t and aligner.valid[p].all() else [] for t, p in zip(texts, found, strict=True)]
    lengths = np.array([*map(len, found)], np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    own, piece = np.unique(np.fromiter(chain.from_iterable(found), np.int64), return_inverse=True)
    n_links = aligner.sizes[own, 3]
    pairs, links = np.unique(aligner.links[_slices(aligner.link_starts[own], n_links)], return_inverse=True)
    link_ends = np.cumsum(n_links)
    # A text counts once for each pair, however often the pair is linked there.
    once = _distinct(text * max(len(own), 1) + piece)
    once_text, once_piece = once // max(len(own), 1), once % max(len(own), 1)
    held = links[_slices(link_ends[once_piece] - n_links[once_piece], n_links[once_piece])]
    held = _distinct(np.repeat(once_text, n_links[once_piece]) * max(len(pairs), 1) + held) % max(len(pairs), 1)
    sizes = [np.bincount(text, aligner.sizes[own, k][piece], len(texts)).astype(np.int64) for k in range(4)]
    digest = lambda pieces: hashlib.sha256(";".join(map(aligner.groups.__getitem__, pieces)).encode()).hexdigest()
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes, strict=True)) | {
        "digests": [digest(p) if p else "" for p in found],
        "text_ends": np.cumsum(lengths).astype(np.int32),
        "pieces": piece.astype(np.int32),
        "link_ends": link_ends.astype(np.int32),
        "links": links.astype(np.int32),
        "pairs": pairs,
        "texts": np.bincount(held, minlength=len(pairs)).astype(np.int32),
    }


def _one(value: object, kind: pa.DataType) -> pa.Array:
    """A column of one row, which is a list."""
    values = pa.array(value, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    kinds = {"pairs": pa.int64(), "digests": pa.string()} | {c: pa.int64() for c in ("n_a", "n_b", "n_groups", "n_links")}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0))
            row = 0
            while row < batch.num_rows:
                past = (sizes[row - 1] if row else 0) + BLOCK_CHARACTERS
                end = max(row + 1, int(np.searchsorted(sizes, past, "right")))
                some = batch.slice(row, end - row)
                found = _block(aligner, some.column(1).to_pylist())
                columns = [_one(v, kinds.get(k, pa.int32())) for k, v in found.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), _one(some.column(0), some.column(0).type), *columns], ["block", "ids", *found]
                )
                row, number = end, number + 1
        aligner.forget()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(build, f"block long, ids array<{kind}>, {_BLOCK}")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: how many of its links are the most usual ones of their first id, and the sum of the links' counts."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            values = {c: row.column(c).flatten() for c in row.schema.names if c != "block"}
            numbers = {c: np.asarray(values[c]) for c in ("text_ends", "pieces", "link_ends", "links", "counts", "best")}
            text = np.repeat(np.arange(len(numbers["text_ends"])), np.diff(numbers["text_ends"], prepend=0))
            piece = np.repeat(np.arange(len(numbers["link_ends"])), np.diff(numbers["link_ends"], prepend=0))
            sums = []
            for of_pair in (numbers["best"], numbers["counts"]):
                of_piece = np.zeros(len(numbers["link_ends"]), np.int64)
                np.add.at(of_piece, piece, of_pair[numbers["links"]].astype(np.int64))
                of_text = np.zeros(len(numbers["text_ends"]), np.int64)
                np.add.at(of_text, text, of_piece[numbers["pieces"]])
                sums.append(pa.array(of_text))
            given = [values[c] for c in ("ids", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays(
                [*given, *sums, values["digests"]],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie to each other, in each of ``docs`` and in all of them.

    Both encode a space and the text, without special tokens. The byte-level tokenizer's
    tokens are ``n_a``, the other's ``n_b``; ``n_groups`` are the least runs that cover the
    same bytes in both, and ``n_links`` the pairs of tokens that have a byte in common. The
    count of a pair of ids is the number of texts in which it is linked. ``count_sum`` adds
    up the counts of a text's links, and ``n_best`` says how many of them no other link of
    the same first id exceeds. ``groups_sha256`` is a digest of :func:`token_groups`.

    Null and empty texts, and those that a tokenizer alters, have no tokens: all numbers are
    0 and the digest is empty. Repeated rows count as texts of their own. Columns other than
    the id are not returned. An empty table gives an empty table.
    """
    files = _vocabularies(folder)
    second_ids = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = materialize(_blocks(rows, files), "aligned-blocks", "zstd", rows_at_once=1)
    held = blocks.select("block", F.inline(F.arrays_zip("pairs", "texts"))).withColumnRenamed("pairs", "pair")
    counts = materialize(held.groupBy("pair").agg(F.sum("texts").alias("count")), "linked-pairs")
    first = F.floor(F.col("pair") / second_ids).alias("first")
    # No larger than the first vocabulary.
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    marked = counts.select("pair", "count", first).join(F.broadcast(highest), "first")
    marked = marked.select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    # In the order of the block's pairs, which are sorted.
    answers = held.join(marked, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("found"))
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    kind = rows.schema["id"].dataType.simpleString()
    sizes = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return (
        blocks.drop("pairs", "texts")
        .join(answers, "block", "left")
        .withColumns({
            "counts": F.coalesce(F.col("found.count"), empty("long")),
            "best": F.coalesce(F.transform("found", lambda x: x["best"].cast("int")), empty("int")),
        })
        .drop("found")
        .mapInArrow(_add_up, f"id {kind}, {sizes}")
        .withColumnRenamed("id", id_column)
    )
