"""Find and remove passages of benchmark items in training texts with a suffix automaton.

The automaton holds every run of words of all items at once. Each document is streamed
through it word by word; the state gives the longest run that ends at the word and stands
in some item, in constant time per word whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import text_bytes
from sensorlake.session import materialize

WINDOW = 10
#: Share of hit words from which a document is rejected as a whole.
COVERAGE_LIMIT = 0.5
#: Item words in one automaton, about 0.5 kB each. More items make more automata, one after another.
AUTOMATON_WORDS = 200_000

#: Letters and digits stay, A to Z in lower case; other ASCII characters separate words.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def item_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items.

    A state stands for runs of words that end at the same places in the items. ``size`` is
    its longest run and ``link`` leads to the state of the longest shorter ending.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = []
        for item, words in items:
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            ends.append((item, words, path))
        n = len(self.size)
        #: (length, item) of the windows that are a state's runs, without those of its links.
        own: list[dict[int, set]] = [{} for _ in range(n)]
        for item, words, path in ends:
            length = min(window, len(words))
            for state in self._windows(words, length):
                own[state].setdefault(length, set()).add(item)
        #: For each state, all windows that its runs end with, longest first.
        self.found: list[tuple[tuple[int, frozenset], ...]] = [()] * n
        for state in sorted(range(1, n), key=self.size.__getitem__):
            mine = tuple((k, frozenset(own[state][k])) for k in sorted(own[state], reverse=True))
            self.found[state] = mine + self.found[self.link[state]]
        #: The shortest match at which a state has something to report.
        self.least = [found[-1][0] if found else 1 << 60 for found in self.found]

    def _windows(self, words: list[bytes], length: int) -> Iterator[int]:
        """The state of each run of ``length`` words of an item."""
        state = matched = 0
        for word in words:
            state, matched = self.next[state][word], matched + 1
            while self.size[self.link[state]] >= length:
                state = self.link[state]
            matched = min(matched, self.size[state])
            if matched >= length:
                yield state

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, size: int, following: dict[bytes, int], link: int) -> int:
        self.size.append(size)
        self.next.append(following)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the runs of ``known`` that continue ``last`` a state of their own."""
        part = self._state(self.size[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of words [start, end) of windows that occur, merged, and the items of those windows."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        following, link, size, least = self.next, self.link, self.size, self.least
        state = matched = 0
        for i, word in enumerate(words, 1):
            while word not in following[state]:
                state = link[state]
                if state < 0:
                    state = matched = 0
                    break
                matched = size[state]
            else:
                state = following[state][word]
                matched += 1
                if matched >= least[state]:
                    longest = 0
                    for length, of in self.found[state]:
                        if length <= matched:
                            items |= of
                            longest = max(longest, length)
                    start = i - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, items


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    plain = text.translate(_NORMAL)
    bounds, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : bounds[start][0]])
        at = bounds[end - 1][1]
    return b"".join([*kept, text[at:]])


def _item_groups(items: DataFrame, words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with at least one word, in groups of at most about ``words`` words."""
    group, total = [], 0
    for item, text in items.toLocalIterator():
        if text and (found := item_words(text.encode())):
            if group and total + len(found) > words:
                yield group
                group, total = [], 0
            group.append((item, found))
            total += len(found)
    yield group


_FOUND = "struct<words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
_CUT = "struct<text: string, hit: long>"


def _hits(automaton: ItemAutomaton, texts: pa.Array) -> pa.Array:
    """For each text its number of words, the spans that stand in items, and those items."""
    rows = []
    for text in text_bytes(texts):
        words = item_words(text.as_py())
        spans, items = automaton.hits(words)
        rows.append(
            {
                "words": len(words),
                "spans": [{"start": a, "end": b} for a, b in spans],
                "items": sorted(x for x in items if x is not None),
            }
        )
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("words", pa.int64()), ("spans", places), ("items", pa.list_(pa.string()))])
    return pa.array(rows, kind)


def _search(automaton: ItemAutomaton):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return _hits(automaton, texts)

    return search


def _stored_hits(texts: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """Search (key, text) rows in a job of its own: the keys of texts with a hit, and what was found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _hits(automaton, batch.column(1))
            hit = pc.greater(pc.list_value_length(pc.struct_field(found, "spans")), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["key", "hits"]).filter(hit)

    return materialize(texts.mapInArrow(search, f"key string, hits {_FOUND}"), "item-hits")


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without the union of the spans, and the number of words in that union."""
    rows = []
    for text, found in zip(texts, spans, strict=True):
        merged: list[tuple[int, int]] = []
        for start, end in sorted((x["start"], x["end"]) for x in found.as_py() or []):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        rest = _without(text.as_py().encode(), merged).decode() if merged else None
        rows.append({"text": rest, "hit": sum(b - a for a, b in merged)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("hit", pa.int64())]))


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """``docs`` with the passages that each text shares with ``items``, and the text without them.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A to Z in lower case. ``window`` consecutive words of an item that occur in a text
    count as a hit; an item with fewer words must occur as a whole. The column
    ``benchmark`` is added, in place of any column of that name: ``words`` and ``hit``
    count the text's words and those inside a hit, ``items`` lists the ids of the items hit,
    as sorted text, and ``text`` is what remains.

    Null and empty texts have no words. Items without words match nothing, items of equal
    text are all listed, repeated ids once, and an item with a null id marks words but is
    not listed. Without items nothing is hit. Items go through the driver in groups of
    ``automaton_words`` words, and only one group is in memory at a time: each but the last
    is searched at once, in a job that stores its hits.
    """
    chosen = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "benchmark"]
    rows = docs.select(F.struct(*kept).alias("row"))
    text = F.col(f"row.`{text_column}`")
    key = F.sha2(text.cast("binary"), 256).alias("key")
    groups = _item_groups(chosen, automaton_words)
    group, stored = next(groups), None
    for following in groups:
        hits = _stored_hits(rows.select(key, text.alias("text")), ItemAutomaton(group, window))
        stored = hits if stored is None else stored.union(hits)
        group = following
    found = F.array(_search(ItemAutomaton(group, window))(text))
    if stored is not None:
        # Equal texts have equal hits, so a set holds one entry for each group of items.
        earlier = stored.groupBy("key").agg(F.collect_set("hits").alias("earlier"))
        rows = rows.withColumn("key", key).join(earlier, "key", "left")
        found = F.concat(found, F.coalesce("earlier", F.array().cast(f"array<{_FOUND}>")))
    searched = rows.select("row", found.alias("found"))
    hit = F.exists("found", lambda x: F.size(x["spans"]) > 0)
    cut = F.arrow_udf(_remove, _CUT)(F.when(hit, text), F.flatten(F.transform("found", lambda x: x["spans"])))
    return searched.withColumn("cut", cut).select(
        "row.*",
        F.struct(
            F.col("found")[0]["words"].alias("words"),
            F.col("cut.hit").alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"])))).alias("items"),
            F.when(hit, F.col("cut.text")).otherwise(text).alias("text"),
        ).alias("benchmark"),
    )


def remove_items(
    docs: DataFrame, items: DataFrame, text_column: str = "text", coverage_limit: float = COVERAGE_LIMIT, **options
) -> DataFrame:
    """``docs`` without benchmark passages: hit spans are cut, and documents mostly made of them go.

    A document goes when more than ``coverage_limit`` of its words are hit. All others stay,
    those without a hit unchanged. ``options`` and odd rows are as in :func:`find_items`.
    """
    found = find_items(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), items, **options)
    kept = found.where(F.col("benchmark.hit") <= coverage_limit * F.col("benchmark.words"))
    return kept.select(
        *[F.col("benchmark.text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    )

