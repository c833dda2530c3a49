"""Score texts for toxicity with a small convolutional network, trained here in numpy.

Words are hashed to embeddings. Filters of one to three words slide over the text, each
keeps its highest value, and a logistic unit adds these up. Since a filter is linear, its
value at a place is a sum of one precomputed number per word, so scoring is table lookup.
Decision thresholds are set for each language, which is told from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import LOWER_VALUES, chunks, span_hashes, word_spans

#: About so many labelled texts are used for training; with fewer, all are.
TRAINING_TEXTS = 10_000
BUCKET_BITS = 22
#: Words that stand in fewer training texts share one embedding.
LEAST_TEXTS = 3
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 5
BATCH = 64
FOLDS = 2
#: With fewer toxic training texts, a language gets the threshold of all texts.
LEAST_TOXIC = 30

#: Frequent short words by which a text's language is told.
COMMON_WORDS = {
    "de": "der die das und den dem von zu mit ist nicht ein auf im",
    "en": "the and of to that is was with for it this as are by",
    "es": "el los las que por con una se del para como su y lo",
    "fr": "le la les des et est une qui dans pour du sur au en",
}

#: Letters and digits of ASCII, and all other characters beyond it.
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: After each text come so many empty places, so that filters never reach into the next one.
_GAP = max(WIDTHS) - 1


def _word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and how many words come before each text and in all."""
    starts, ends = word_spans(data, offsets, _IN_WORD)
    hashes = span_hashes(LOWER_VALUES[data], starts, ends)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.searchsorted(starts, offsets)


def _spaced(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of all words with gaps (row 0) after each text, and where each text starts."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + _GAP * np.arange(len(lengths))
    spaced = np.zeros(len(rows) + _GAP * (len(lengths) + 1), np.int32)
    spaced[np.arange(len(rows)) + np.repeat(_GAP * np.arange(len(lengths)), lengths)] = rows
    return spaced, starts


@dataclass
class Network:
    """``known`` has the sorted buckets with an embedding of their own; rows 0 and 1 are the gap and all other words."""

    known: np.ndarray
    words: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The embedding row of each bucket, and what each row adds to each filter at each of its places."""
        row_of = np.ones(1 << BUCKET_BITS, np.int32)
        row_of[self.known] = np.arange(2, len(self.known) + 2)
        return row_of, self.words @ self.filters

    def pooled(self, spaced: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's value at each place, and its highest one in each text."""
        values = _slide(parts, spaced)
        # A filter that starts in a gap could end in the next text.
        values[spaced[: len(values)] == 0] = -np.inf
        return values, np.maximum.reduceat(values, starts, axis=0)

    def logits(self, spaced: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> np.ndarray:
        _, top = self.pooled(spaced, starts, parts)
        return np.maximum(top + self.shift, 0) @ self.weights + self.bias

    def language(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """1 and up: the language with most common words in each text; 0 if there are none."""
        kinds = len(COMMON_WORDS) + 1
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        votes = np.bincount(text * kinds + self.languages[rows], minlength=(len(bounds) - 1) * kinds)
        votes = votes.reshape(-1, kinds)
        return np.where(votes[:, 1:].any(1), votes[:, 1:].argmax(1) + 1, 0)


def _slide(parts: np.ndarray, spaced: np.ndarray) -> np.ndarray:
    """Filter values: for each place, the parts of the words from there on, summed up."""
    n, column, values = len(spaced) - _GAP, 0, []
    words = parts[spaced]
    for width in WIDTHS:
        total = words[:n, column : column + FILTERS].copy()
        for place in range(1, width):
            column += FILTERS
            total += words[place : place + n, column : column + FILTERS]
        column += FILTERS
        values.append(total)
    return np.concatenate(values, axis=1)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*texts, np.zeros(0, np.int32)]), np.cumsum([0, *map(len, texts)])


def _fit(texts: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, languages: np.ndarray, seed: int = 0) -> Network:
    """Train on texts given as embedding rows, by AdaGrad. Words start from how much more toxic texts have them."""
    draw = np.random.default_rng(seed)
    size = len(known) + 2
    counts = np.zeros((2, size))
    for rows, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(rows)] += 1
    share = (counts + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    evidence = np.log(share[1] / share[0]) / np.sqrt((1 / (counts + 0.5)).sum(0))
    words = draw.normal(0, 0.05, (size, SIZE)).astype(np.float32)
    words[:, 0] += np.clip(evidence, -4, 8) / 4
    words[:2] = 0
    filters = draw.normal(0, 0.3, (SIZE, FILTERS * sum(WIDTHS))).astype(np.float32)
    filters[0] = np.abs(filters[0]) + 0.2
    pooled = FILTERS * len(WIDTHS)
    # Texts count as harmless until labels say otherwise.
    prior = np.log((toxic.sum() + 1) / max(len(toxic) - toxic.sum() + 1, 2))
    net = Network(
        known, words, filters, np.full(pooled, -0.5, np.float32), np.full(pooled, 0.3, np.float32), float(prior),
        languages, np.zeros(len(COMMON_WORDS) + 1),
    )
    seen = {name: np.full(np.shape(getattr(net, name)), 1e-3, np.float32) for name in ("words", "filters", "shift", "weights")}

    def step(name: str, slope: np.ndarray, at=slice(None)) -> None:
        seen[name][at] += slope**2
        getattr(net, name)[at] -= 0.05 * slope / np.sqrt(seen[name][at])

    columns = np.cumsum([0, *WIDTHS]) * FILTERS
    for _ in range(EPOCHS if len(texts) else 0):
        order = draw.permutation(len(texts))
        for chosen in np.array_split(order, -(-len(order) // BATCH)):
            spaced, starts = _spaced(*_joined([texts[i] for i in chosen]))
            own_rows, spaced = np.unique(spaced, return_inverse=True)
            embedded = net.words[own_rows]
            values, top = net.pooled(spaced, starts, embedded @ net.filters)
            active = np.maximum(top + net.shift, 0)
            logits = np.clip(active @ net.weights + net.bias, -30, 30)
            error = ((1 / (1 + np.exp(-logits)) - toxic[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * net.weights * (active > 0)
            # A filter learns from the first place in each text at which it is highest.
            text = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(values))))
            place, unit = np.nonzero(values == top[text])
            _, first = np.unique(text[place] * pooled + unit, return_index=True)
            place, unit = place[first], unit[first]
            slope = back[text[place], unit]
            on_filters, on_words = np.zeros_like(net.filters), np.zeros_like(embedded)
            for k, width in enumerate(WIDTHS):
                own = unit // FILTERS == k
                for j in range(width):
                    column = columns[k] + j * FILTERS + unit[own] % FILTERS
                    row = spaced[place[own] + j]
                    np.add.at(on_filters.T, column, embedded[row] * slope[own][:, None])
                    np.add.at(on_words, row, net.filters.T[column] * slope[own][:, None])
            step("weights", active.T @ error + 1e-4 * net.weights)
            step("shift", back.sum(0))
            step("filters", on_filters + 1e-4 * net.filters)
            changed = on_words.any(1) & (own_rows > 1)
            step("words", on_words[changed] + 1e-3 * embedded[changed] / len(chosen), own_rows[changed])
            net.bias -= 0.05 * float(error.sum())
    return net


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The border with the best F1 score, midway between the logits on its sides."""
    order = np.argsort(-logits, kind="stable")
    logits, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    return float((logits[best] + logits[min(best + 1, len(order) - 1)]) / 2)


def train_network(texts: list[np.ndarray], toxic: np.ndarray) -> Network:
    """Train on texts given as word buckets. Thresholds come from texts that the network in question never saw."""
    toxic = np.asarray(toxic, np.int64)
    bucket, count = np.unique(np.concatenate([*map(np.unique, texts), np.zeros(0, np.int32)]), return_counts=True)
    known = bucket[count >= LEAST_TEXTS]
    row_of = np.ones(1 << BUCKET_BITS, np.int32)
    row_of[known] = np.arange(2, len(known) + 2)
    languages = np.zeros(len(known) + 2, np.int64)
    for number, words in enumerate(COMMON_WORDS.values(), 1):
        [(_, data, offsets)] = chunks(pa.array([words]))
        languages[row_of[_word_buckets(data, offsets)[0]]] = number
    languages[:2] = 0
    texts = [row_of[t] for t in texts]
    net = _fit(texts, toxic, known, languages)
    if toxic.any() and not toxic.all():
        fold = np.arange(len(texts)) % FOLDS
        logits = np.zeros(len(texts))
        for k in range(FOLDS):
            part = _fit([t for t, f in zip(texts, fold, strict=True) if f != k], toxic[fold != k], known, languages)
            tables, rest = part.words @ part.filters, np.flatnonzero(fold == k)
            for some in np.array_split(rest, -(-len(rest) // BATCH)) if len(rest) else []:
                logits[some] = part.logits(*_spaced(*_joined([texts[i] for i in some])), tables)
        net.thresholds[:] = _threshold(logits, toxic)
        language = net.language(*_joined(texts))
        for k in range(1, len(net.thresholds)):
            own = language == k
            if toxic[own].sum() >= LEAST_TOXIC:
                net.thresholds[k] = _threshold(logits[own], toxic[own])
    return net


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Network:
    """Train on the texts of ``docs`` that ``labels`` (id, ``toxic`` 0 or 1) marks.

    About ``TRAINING_TEXTS`` labels are drawn by a hash of their id, all if there are fewer;
    whole texts are used. Null labels and ids are passed over, null texts count as empty,
    and labels that contradict each other are all used. Without labels, every text gets the
    same score, which is below one half.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    parts = 1 << 20
    share = min(1.0, TRAINING_TEXTS / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < share * parts).limit(2 * TRAINING_TEXTS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = texts.join(F.broadcast(drawn), "id").select("toxic", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                buckets, bounds = _word_buckets(data, offsets)
                words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(words)), words], ["toxic", "words"])

    table = chosen.mapInArrow(hashed, "toxic int, words array<int>").toArrow()
    rows = [(int(y), np.asarray(x.values, np.int32)) for y, x in zip(table["toxic"].to_pylist(), table["words"], strict=True)]
    rows.sort(key=lambda r: (r[1].tobytes(), r[0]))
    order = np.random.default_rng(0).permutation(len(rows))
    return train_network([rows[i][1] for i in order], np.array([rows[i][0] for i in order], np.int64))


def toxicity_score(net: Network) -> Column:
    """Function of a text: how likely it is toxic, from 0 to 1; from 0.5 on, it counts as toxic.

    Null, empty and blank texts are scored as texts without words.
    """
    tables = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(net.tables())
        found = [np.zeros(0)]
        for _, data, offsets in chunks(texts):
            buckets, bounds = _word_buckets(data, offsets)
            rows = tables[0][buckets]
            logits = net.logits(*_spaced(rows, bounds), tables[1])
            found.append(1 / (1 + np.exp(-np.clip(logits - net.thresholds[net.language(rows, bounds)], -500, 500))))
        return pa.array(np.concatenate(found))

    return score
