"""Score texts with a Katz backoff model of word pairs that is learned from the corpus itself.

The counts of all word pairs are about as large as the corpus, so neither tables of single
pairs nor a model on every machine would do. Tokens are kept in blocks of whole documents.
Each block asks once for every distinct word and pair that it holds; the questions go to
parts of the key range, which add up what all blocks sent and answer each block in the
order of its keys. Frequent words thus arrive once per block, not once per use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from sensorlake.llm.text import LOWER_VALUES, chunks, mix, span_hashes, word_spans
from sensorlake.session import materialize

#: Tokens in one block; a longer document makes a larger one.
BLOCK_TOKENS = 500_000
#: Counts up to this one are discounted.
LARGEST_DISCOUNTED = 5

# Words have odd keys and pairs even ones.
_ONE = np.uint64(1)
_START, _END = np.uint64(1), np.uint64(3)
_HISTOGRAM = LARGEST_DISCOUNTED + 3


def _pack(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on, which compresses well."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (id, train, text) as blocks: the distinct words of each, and its tokens as places among them."""

    def block(number: int, ids: list, train: list, hashes: list[np.ndarray]) -> dict:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        return {
            "block": (TaskContext.get().partitionId() << 32) + number,
            "ids": ids,
            "train": train,
            "ends": _pack(np.cumsum([len(h) for h in hashes])),
            "words": _pack_keys(words),
            "tokens": _pack(tokens.astype(np.int32)),
        }

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            ids, train, hashes, size = [], [], [], 0
            kind = pa.schema([
                ("block", pa.int64()), ("ids", pa.list_(batch.schema.field(0).type)), ("train", pa.list_(pa.bool_())),
                *[(c, pa.binary()) for c in ("ends", "words", "tokens")],
            ])
            for row, data, offsets in chunks(batch.column(2)):
                starts, ends = word_spans(data, offsets)
                found = span_hashes(LOWER_VALUES[data], starts, ends) | _ONE
                bounds = np.searchsorted(starts, offsets)
                hashes += [np.append(found[a:b], _END) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ids += batch.column(0).slice(row, len(bounds) - 1).to_pylist()
                train += batch.column(1).slice(row, len(bounds) - 1).to_pylist()
                size += len(found)
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([block(number, ids, train, hashes)], kind)
                    ids, train, hashes, size, number = [], [], [], 0, number + 1
            if ids:
                yield pa.RecordBatch.from_pylist([block(number, ids, train, hashes)], kind)
                number += 1

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, train array<boolean>, ends binary, words binary, tokens binary"
    return docs.select("id", "train", "text").mapInArrow(build, schema)


class _Block:
    """A block unpacked: tokens and the words before them, as places in ``words``, and distinct pairs."""

    def __init__(self, row: dict):
        self.ends = _unpack(row["ends"], np.int64)
        self.words = _unpack_keys(row["words"])
        self.tokens = _unpack(row["tokens"], np.int32)
        self.text = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        self.train = np.array(row["train"], bool)
        before = self.words[np.roll(self.tokens, 1)]
        before[np.append(0, self.ends[:-1])] = _START
        self.before = before
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens]) & ~_ONE
        self.pairs, self.first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)

    def keys(self) -> np.ndarray:
        return np.sort(np.concatenate([self.words, self.pairs]))


def _questions(block: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Sorted keys with their values, cut into the parts of the key range."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.searchsorted(part, np.arange(parts + 1).astype(np.uint64))
    cuts = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p for p, _ in cuts], pa.int32()),
            pa.array([block] * len(cuts), pa.int64()),
            pa.array([_pack_keys(keys[c]) for _, c in cuts], pa.binary()),
            pa.array([[_pack(v[c]) for v in values] for _, c in cuts], pa.list_(pa.binary())),
        ],
        ["part", "block", "keys", "values"],
    )


def _answer(table: pa.Table, kind: type) -> pa.Table:
    """Add up the values of each key over all blocks, and answer each block in the order of its keys.

    Sums of probabilities are answered with the backoff weight that follows from them. Counts
    are answered doubled, and one more for the first block with the key. ``histogram`` then
    says, for pairs and for words, how many have a count of 1, 2 and so on, how many have
    any, and the sum of all.
    """
    asked = [_unpack_keys(k) for k in table["keys"].to_pylist()]
    values = [np.concatenate([_unpack(v, kind) for v in column]) for column in zip(*table["values"].to_pylist())]
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    sums = [np.bincount(place, v) for v in values]
    if kind is np.float64:
        answer, histogram = _backoff_weight(*sums)[place], None
    else:
        answer = 2 * sums[0].astype(np.int64)[place]
        answer[first] += 1
        histogram = []
        for parity in (0, 1):
            own = sums[0][(keys & _ONE) == parity]
            often = [int((own == r).sum()) for r in range(1, LARGEST_DISCOUNTED + 2)]
            histogram += [*often, int((own > 0).sum()), int(own.sum())]
    bounds = np.cumsum([0, *map(len, asked)])
    return pa.table({
        "block": table["block"],
        "part": table["part"],
        "answer": pa.array([_pack(answer[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
        "histogram": pa.array([histogram] + [None] * (len(asked) - 1), pa.list_(pa.int64())),
    })


def _backoff_weight(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Log10 of what the pairs seen after a word leave, over what their second words leave without it."""
    return np.log10((1 - seen) / (1 - lower))


def _ask(rows: DataFrame, question, kind: type, label: str) -> DataFrame:
    """Send what ``question(row, parts)`` makes of each block, and store the answers."""
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield question(batch.slice(i, 1).to_pylist()[0], parts)

    asked = rows.mapInArrow(ask, "part int, block long, keys binary, values array<binary>")
    answers = asked.groupBy("part").applyInArrow(
        lambda table: _answer(table, kind), "block long, part int, answer binary, histogram array<long>"
    )
    return materialize(answers, label, "zstd")


def _answered(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the answers to it, in the order of its keys."""
    own = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "answer"))).alias("answers"))
    return rows.join(own, "block", "left")


def _joined(row: dict, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(a["answer"], kind) for a in row["answers"] or []])


def discounts(counts: list[int]) -> np.ndarray:
    """Good-Turing factors for counts of 0 to ``LARGEST_DISCOUNTED``, from how many keys were counted once, twice and so on.

    Where too few keys make a factor meaningless, half a count is taken off instead.
    """
    top = LARGEST_DISCOUNTED
    factors = np.ones(top + 1)
    last = (top + 1) * counts[top] / counts[0] if counts[0] else 0.0
    for r in range(1, top + 1):
        raw = (r + 1) * counts[r] / counts[r - 1] / r if counts[r - 1] else 0.0
        factor = (raw - last) / (1 - last) if last < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Katz:
    """The parts of the model that all texts share: sizes and discounts."""

    def __init__(self, histogram: list[int]):
        pairs, words = histogram[:_HISTOGRAM], histogram[_HISTOGRAM:]
        self.pair_discounts, self.word_discounts = discounts(pairs), discounts(words)
        self.types, self.tokens = words[-2], words[-1]
        often = self.tokens - sum(r * n for r, n in enumerate(words[:LARGEST_DISCOUNTED], 1))
        kept = often + sum(r * n * self.word_discounts[r] for r, n in enumerate(words[:LARGEST_DISCOUNTED], 1))
        #: Probability of all words that training never saw, which count as one.
        self.unseen = 1 - kept / (self.tokens + 1)

    @staticmethod
    def _discounted(count: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return count * np.where(count <= LARGEST_DISCOUNTED, factors[np.minimum(count, LARGEST_DISCOUNTED).astype(int)], 1)

    def word(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, self._discounted(count, self.word_discounts) / (self.tokens + 1), self.unseen)

    def pair(self, count: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probability of a word after another; one more use of the first leaves room for unseen pairs."""
        return self._discounted(count, self.pair_discounts) / (before + 1)

    def base(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.types + 1))


_PARTIAL = (
    "tokens array<long>, known array<long>, base array<double>, score array<double>, "
    "contexts binary, seen binary, lower binary, waiting binary, text binary"
)


def _partial_scores(model: Katz):
    """Score what needs no backoff weight, and gather what the weights are made of."""

    def score(row: dict) -> dict:
        block = _Block(row)
        answers = _joined(row, np.int64)
        is_word = (block.keys() & _ONE) == 1
        words, pairs, leads = answers[is_word] >> 1, answers[~is_word] >> 1, answers[~is_word] % 2 == 1
        size = len(block.ends)
        add = lambda values, rows=slice(None): np.bincount(block.text[rows], values, minlength=size)
        count = words[block.tokens]
        lower = model.word(count)
        # A start of text was seen as often as an end.
        place = np.searchsorted(block.words, np.where(block.before == _START, _END, block.before))
        uses, together = words[place], pairs[block.pair]
        direct = together > 0
        probability = np.where(direct, model.pair(together, uses), lower)
        waiting = np.flatnonzero(~direct & (uses > 0))
        contexts, context = np.unique(block.before, return_inverse=True)
        own = block.first[leads & (pairs > 0)]
        sums = lambda values: np.bincount(context[own], values[own], minlength=len(contexts)).astype(float)
        return {
            "tokens": np.diff(block.ends, prepend=0),
            "known": add(count > 0).astype(np.int64),
            "base": add(np.log10(model.base(count))),
            "score": add(np.log10(probability)),
            "contexts": _pack_keys(contexts),
            "seen": _pack(sums(probability)),
            "lower": _pack(sums(lower)),
            "waiting": _pack(context[waiting].astype(np.int32)),
            "text": _pack(block.text[waiting].astype(np.int32)),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long, double = pa.list_(pa.int64()), pa.list_(pa.float64())
        kinds = [long, long, double, double, *[pa.binary()] * 5]
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                found = score(one.to_pylist()[0])
                columns = [pa.array([v], t) for v, t in zip(found.values(), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*one.columns[:3], *columns], ["block", "ids", "train", *found])

    return run


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the backoff weights to the scores of the texts that wait for them."""
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            row = one.to_pylist()[0]
            weight = _joined(row, np.float64)
            text = _unpack(row["text"], np.int32)
            more = np.bincount(text, weight[_unpack(row["waiting"], np.int32)], minlength=len(row["ids"]))
            yield pa.RecordBatch.from_arrays(
                [
                    *[one.column(c).flatten() for c in ("ids", "train", "tokens", "known", "base")],
                    pa.array(np.array(row["score"]) + more),
                ],
                ["id", "train", "n_tokens", "n_known", "base_score", "score"],
            )


def score_texts(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each of ``docs`` with the log10 probability of its text under a model of those that ``train`` marks.

    Tokens are the words between white space, A to Z in lower case, and one end. A pair seen
    in training has its Good-Turing discounted share of the uses of its first word; any other
    word gets its own discounted share of all tokens, times the weight that makes all
    probabilities after that first word add up to 1. Words that training never saw count as
    one word.

    The result has the id, ``train``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (words alone, half a count added to each) and ``score``.
    Null and empty texts consist of an end. A null ``train`` is false. Repeated rows count
    and are scored each; without training texts every score is 0. An empty table gives an
    empty table.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_column).alias("text")
    )
    blocks = materialize(_blocks(rows), "token-blocks", "zstd")

    def counts(row: dict, parts: int) -> pa.RecordBatch:
        block = _Block(row)
        used = block.train[block.text].astype(float)
        keys = np.concatenate([block.words, block.pairs])
        values = np.concatenate([
            np.bincount(block.tokens, used, minlength=len(block.words)), np.bincount(block.pair, used, minlength=len(block.pairs))
        ])
        order = np.argsort(keys)
        return _questions(row["block"], keys[order], [values[order].astype(np.int64)], parts)

    answers = _ask(blocks, counts, np.int64, "ngram-counts")
    sums = answers.select(F.posexplode("histogram").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    model = Katz([n for _, n in sorted(sums)] or [0] * 2 * _HISTOGRAM)

    kind = rows.schema["id"].dataType.simpleString()
    answered = _answered(blocks, answers.drop("histogram"))
    partial = materialize(
        answered.mapInArrow(_partial_scores(model), f"block long, ids array<{kind}>, train array<boolean>, {_PARTIAL}"),
        "partial-scores",
        "zstd",
    )

    def weights(row: dict, parts: int) -> pa.RecordBatch:
        values = [_unpack(row[c], np.float64) for c in ("seen", "lower")]
        return _questions(row["block"], _unpack_keys(row["contexts"]), values, parts)

    backoff = _ask(partial.select("block", "contexts", "seen", "lower"), weights, np.float64, "backoff-weights")
    schema = f"id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double"
    scored = _answered(partial.drop("contexts", "seen", "lower"), backoff).mapInArrow(_finish, schema)
    return scored.select(
        F.col("id").alias(id_column), "train", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
