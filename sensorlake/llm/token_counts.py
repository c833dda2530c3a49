"""Count the tokens of each section of a document while encoding the document as a whole.

Encoding sections one by one gives other tokens than training will see, since tokens reach
over section borders. Here the whole document is encoded once, each token's place in the
text is matched with the sections' places, and a stated rule deals out the tokens that
cross a border.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.llm.text import text_bytes

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the usual byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s{10000,}")
_encoders: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder for the lines of a vocabulary file, and each token's length in bytes; kept for the next task."""
    key = hash(vocabulary)
    if key not in _encoders:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = list(map(len, ranks))
        _encoders[key] = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[key]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text. Very long white space, on which the splitting pattern fails, is encoded apart.

    The pattern takes white space up to its last character as one piece, or whole at the end
    of a text, so what stands before and after that piece can be encoded on its own.
    """
    tokens, start = [], 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        tokens += encoding.encode_ordinary(text[start : space.start()]) + encoding._encode_single_piece(text[space.start() : end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


def attribute(lengths: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from the lengths in bytes of the tokens and of the sections, both in order.

    A token across a border counts for the section that holds its first byte (``first``) or
    most of its bytes, the earlier one on a tie (``most``), or for all of them by their
    share of its bytes (``share``).
    """
    borders, ends = np.cumsum(sections), np.cumsum(lengths)
    first = np.searchsorted(borders, ends - lengths, "right")
    last = np.searchsorted(borders, ends - 1, "right")
    inside = (first == last) if rule != "first" else np.ones(len(first), bool)
    counts = np.bincount(first[inside], minlength=len(sections)).astype(float)
    for token in np.flatnonzero(~inside):
        touched = np.arange(first[token], last[token] + 1)
        start = np.maximum(borders[touched] - sections[touched], ends[token] - lengths[token])
        part = np.minimum(borders[touched], ends[token]) - start
        if rule == "share":
            counts[touched] += part / lengths[token]
        else:
            counts[touched[part.argmax()]] += 1
    return counts


def section_tokens(sections: Column, vocabulary: str | None = None, rule: str = "most") -> Column:
    """The tokens of a document given as an array of its sections or fields, which together are its whole text.

    The result has ``total`` and ``sections``, the count for each section, which add up to
    the total. ``rule`` is one of :func:`attribute`. ``vocabulary`` is a rank file, by default
    ``VOCABULARY`` in the folder that TOKENIZER_DIR names; it is read here and sent along.
    Null and empty sections hold no tokens; a null array gives total 0 and no sections.
    """
    if rule not in ("first", "most", "share"):
        raise ValueError(f"unknown rule for tokens across borders: {rule}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    @F.arrow_udf("struct<total: long, sections: array<double>>")
    def count(documents: pa.Array) -> pa.Array:
        encoding, token_bytes = _encoder(ranks)
        parts = text_bytes(documents.flatten())
        lengths = np.asarray(pc.binary_length(parts))
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(documents), 0).to_pylist()])
        totals, counts = [], [np.zeros(0)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            text = b"".join(parts[start:end].to_pylist()).decode()
            tokens = token_bytes[encode(encoding, text)] if text else np.zeros(0, np.int64)
            totals.append(len(tokens))
            counts.append(attribute(tokens, lengths[start:end], rule))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(counts)))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), lists], ["total", "sections"])

    return count(sections)


def lines(text: Column) -> Column:
    """The lines of a text, each with the line end that closes it."""
    return F.split(text, r"(?<=\n)")
