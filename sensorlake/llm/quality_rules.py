"""Learn readable quality rules from labelled documents, and apply them as Spark conditions.

Texts are measured once. Sequential covering then grows one rule after the other, each a
conjunction of thresholds that separates bad documents from good ones, prunes it on
documents it has not seen, and takes away what it covers. The result is an ordered list of
conditions, the first that holds decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import BYTE_VALUES, NOT_SPACE, chunks, counts_between, mix, span_hashes, word_spans

#: About so many labelled documents are used to learn rules; with fewer, all are.
TRAINING_DOCUMENTS = 50_000
WINDOW = 5
MOST_CONDITIONS = 4
MOST_RULES = 12
#: A rule must be right about this share of the documents that it rejects, and reject so many.
LEAST_PRECISION = 0.8
LEAST_DOCUMENTS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")
#: What rules may ask about, made from the counts.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _members(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_SYMBOL, _CAPITAL = _members(b"#*$%&|<>"), _members(bytes(range(65, 91)))
_DIGIT, _MARK = _members(b"0123456789"), _members(b"!?")
#: First bytes of characters that belong to words.
_CHARACTER = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def count_features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each of a few texts."""

    def total(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    def text_of(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, places, "right") - 1

    texts = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    owner = text_of(starts)
    keys = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1))

    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    first = first[first < len(data)]
    last = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, first)], offsets[text_of(first) + 1])
    worded = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[worded], last[worded]
    lines = np.bincount(text_of(first), minlength=texts)
    _, distinct = np.unique(span_hashes(BYTE_VALUES[data], first, last) + keys[text_of(first)], return_index=True)

    window = np.flatnonzero(owner[WINDOW - 1 :] == owner[: max(0, len(owner) - WINDOW + 1)])
    hashes = span_hashes(span_hashes(BYTE_VALUES[data], starts, ends), window, window + WINDOW) + keys[owner[window]]
    _, group, size = np.unique(hashes, return_inverse=True, return_counts=True)
    again = window[size[group] > 1]
    change = np.bincount(again, minlength=len(starts) + 1) - np.bincount(again + WINDOW, minlength=len(starts) + 1)
    repeated = np.cumsum(change[: len(starts)]) > 0

    return {
        "n_words": counts_between(starts, offsets),
        "word_chars": total(_CHARACTER[data]),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": lines - np.bincount(text_of(first[distinct]), minlength=texts),
        "n_repeat_words": np.bincount(owner[repeated], minlength=texts),
        "n_lines": lines,
        "n_capitals": total(_CAPITAL[data]),
        "n_digits": total(_DIGIT[data]),
        "n_marks": total(_MARK[data]),
    }


def text_counts(text: Column) -> Column:
    """The ``COUNTS`` of a text as a struct of longs.

    Words stand between white space. ``word_chars`` counts the characters in words,
    ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in runs of five that occur more than once in the text.
    Null, empty and blank texts have no words and no lines.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        found: dict[str, list] = {c: [np.zeros(0, np.int64)] for c in COUNTS}
        for _, data, offsets in chunks(texts):
            for name, values in count_features(data, offsets).items():
                found[name].append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(found[c]).astype(np.int64)) for c in COUNTS], list(COUNTS))

    return count(text)


def measures(counts: Column) -> Column:
    """The ``MEASURES`` of a struct of counts; a share of nothing is 0."""
    value = lambda name: counts[name].cast("double")
    return F.struct(*[
        (value(top) if below is None else F.when(counts[below] > 0, value(top) / value(below)).otherwise(0.0)).alias(name)
        for name, (top, below) in MEASURES.items()
    ])


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.limit) == self.above

    def column(self, measured: Column) -> Column:
        value = measured[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.6g}"


def _covered(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MOST_CONDITIONS and bad[inside].any() and not bad[inside].all():
        best, most = None, 1e-9
        worth = np.log2(bad[inside].mean())
        for name, all_values in values.items():
            order = np.argsort(all_values[inside], kind="stable")
            sorted_values, hits = all_values[inside][order], np.cumsum(bad[inside][order])
            cut = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
            for above in (False, True):
                p = hits[-1] - hits[cut] if above else hits[cut]
                n = len(order) - cut - 1 if above else cut + 1
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - worth), 0)
                if len(gain) and gain.max() > most:
                    at, most = cut[gain.argmax()], gain.max()
                    best = Condition(name, above, float((sorted_values[at] + sorted_values[at + 1]) / 2))
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def _prune(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """The start of the rule that does best on documents it was not grown on."""

    def worth(size: int) -> float:
        covered = _covered(rule[:size], values, len(bad))
        return (2 * bad[covered].sum() - covered.sum()) / max(covered.sum(), 1)

    return rule[: max(range(len(rule), 0, -1), key=worth)] if rule else rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Rules that reject documents, in the order in which they were found."""
    rules: list[list[Condition]] = []
    bad = np.asarray(bad, bool)
    values, left = {k: np.asarray(v, float) for k, v in values.items()}, np.arange(len(bad))
    while len(rules) < MOST_RULES and bad[left].any():
        grow = (np.arange(len(left)) + len(rules)) % 3 > 0
        take = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
        rule = _prune(_grow(*take(left[grow])), *take(left[~grow]))
        covered = _covered(rule, take(left)[0], len(left))
        if not rule or covered.sum() < LEAST_DOCUMENTS or bad[left[covered]].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def train_rules(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> list[list[Condition]]:
    """Learn from ``measured`` (id, ``measures``) and ``labels`` (id, ``quality``: 1 good, 0 bad).

    About ``TRAINING_DOCUMENTS`` labels are drawn by a hash of their id, all if there are
    fewer. Null ids and labels are passed over. Without bad documents there are no rules.
    """
    marked = labels.select(F.col(id_column).alias("id"), (F.col("quality") == 0).alias("bad")).dropna()
    parts = 1 << 20
    share = min(1.0, TRAINING_DOCUMENTS / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < share * parts).limit(2 * TRAINING_DOCUMENTS)
    rows = measured.select(F.col(id_column).alias("id"), "measures").join(F.broadcast(drawn), "id")
    table = rows.select("bad", "measures.*").toPandas().sort_values(["bad", *MEASURES], ignore_index=True)
    table = table.sample(frac=1, random_state=0)
    return learn_rules({name: table[name].to_numpy() for name in MEASURES}, table["bad"].to_numpy(bool))


def first_rule(rules: list[list[Condition]], measured: Column) -> Column:
    """The number, from 1, of the first rule that holds for the measures; null if none does."""
    result = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = reduce(lambda a, b: a & b, (c.column(measured) for c in rule))
        result = F.when(holds, F.lit(number)).otherwise(result)
    return result
