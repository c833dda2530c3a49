"""Tell the language of a text by the order of its most frequent letter groups.

Each language has a profile: its most frequent groups of one to three letters, in order.
A text's own groups are put in order as well, and each counts how many places it stands
from where the profile has it. The language whose profile is nearest wins. The gap between
words counts as a letter, so that beginnings and endings of words are told apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in a profile, and how many of a text's own are compared with it.
PROFILE_SIZE = 400
#: The language of texts without letters, and of all texts if none was learned.
UNDETERMINED = "und"

#: Characters of a text that are worked on at once.
_PART = 1 << 20
#: Stands for everything between words.
_GAP = 1
#: Every code point fits.
_BITS = 21
_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0][codes]


def _distinct(groups: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each group once, in order, with the sum of its counts, or else how often it occurs."""
    if counts is None:
        groups = np.sort(groups)
    else:
        order = np.argsort(groups, kind="stable")
        groups, counts = groups[order], counts[order]
    if not len(groups):
        return groups, np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sums = np.diff(np.append(first, len(groups))) if counts is None else np.add.reduceat(counts, first)
    return groups[first], sums


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups of one to three letters within words, in lower case, and how often each occurs.

    A group is a number made of its characters' code points, the last one in the lowest bits.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.full(len(codes) + 3, _GAP, np.int32)
    letters[2:-1] = np.where(_is_letter(codes), codes, _GAP)
    found = []
    for start in range(2, len(letters), _PART):
        end = min(start + _PART, len(letters))
        last, middle, first = (letters[start - k : end - k].astype(np.int64) for k in range(3))
        two = middle << _BITS | last
        three = first << 2 * _BITS | two
        inside = middle > _GAP
        found.append(_distinct(np.concatenate([last[last > _GAP], two[inside | (last > _GAP)], three[inside]])))
    return found[0] if len(found) == 1 else _distinct(*map(np.concatenate, zip(*found, strict=True)))


def most_frequent(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent groups in order, the lesser number first on a tie."""
    return groups[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """``groups`` has the sorted groups of all profiles, and ``places`` where each language has them; its size: nowhere."""

    languages: list[str]
    groups: np.ndarray
    places: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and from 0 to 1 how well the text agrees with it."""
        own = most_frequent(*letter_groups(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.groups, own), len(self.groups) - 1)
        places = np.where((self.groups[at] == own)[:, None], self.places[at], self.size)
        apart = np.where(places < self.size, np.abs(places - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """The profile of each language, from all ``docs`` with a text and a language.

    Groups are counted over whole texts. Only the profiles themselves come to the driver.
    Languages that never have a letter get no profile.
    """
    rows = docs.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(list)
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found[language].append(letter_groups(text.as_py()))
            for language, parts in found.items():
                groups, counts = _distinct(*map(np.concatenate, zip(*parts, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(groups), pa.string()), pa.array(groups), pa.array(counts)], ["lang", "letters", "n"]
                )

    counts = rows.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "letters")
    top = counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
    rows = sorted(tuple(r) for r in top.select("lang", "place", "letters").collect())
    languages = sorted({lang for lang, _, _ in rows})
    groups = np.unique(np.array([letters for _, _, letters in rows], np.int64))
    places = np.full((len(groups), len(languages)), size)
    for language, place, letters in rows:
        places[np.searchsorted(groups, letters), languages.index(language)] = place
    return Profiles(languages, groups, places, size)


def language_of(profiles: Profiles, text: Column) -> Column:
    """``lang`` and ``score`` of a text: its nearest profile, and from 0 to 1 how well the two agree.

    Texts that are null, empty or without a letter are undetermined (``und``, score 0), and
    so are all texts if no profile was learned. On a tie the first language in order wins.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [profiles.nearest(text.as_py()) for text in texts]
        languages, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest(text)
