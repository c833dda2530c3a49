"""Per-document figures of the text jobs equal plain counts over small tables."""

import hashlib
import re

import numpy as np
import pytest

from sensorlake.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents made up for the test from random words, some of which hold items or share a passage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    draw = np.random.default_rng(7)
    words = lambda n: " ".join(f"{w}é" if w % 9 == 0 else f"W{w}" for w in draw.integers(0, 5000, n))
    items = {"b10": words(25), "b9": words(10), "short": "Tiny item", "none": "?!", "null": None}
    shared = words(110)
    docs = {n: words(40) for n in range(12)} | {
        20: f"{words(5)} {items['b10']} {words(5)}, {items['b9'].lower().replace(' ', '; ')}",
        21: f"a tiny ITEM; {' '.join(items['b10'].split()[3:14])}",
        22: f"{words(20)} {shared} {words(4)}",
        23: f"{shared}\n{words(9)}\n{shared}",
        24: None,
        25: "",
        26: "a # b\na # b\n\n" + "one two three four five six " * 4,
    }
    spark.createDataFrame(
        [(i, t, "en", "web", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long"
    ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs, items


def test_contaminated_documents(spark, corpus):
    root, docs, items = corpus
    expected = {}
    for doc_id, text in docs.items():
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item_id, item in items.items():
            parts = WORD.findall(lower(item))
            n = min(10, len(parts))
            windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    found.add(item_id)
                    hit.update(range(i, i + n))
        expected[doc_id] = (len(words), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit))
    rows = queries.contaminated_documents(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected
    assert expected[20][2] == 2 and expected[21][2] == 2


def test_repeated_bytes(spark, corpus):
    root, docs, _ = corpus
    texts, seen = {i: (t or "").encode() for i, t in docs.items()}, {}
    for data in texts.values():
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    expected = {}
    for doc_id, data in texts.items():
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[doc_id] = (len(data), int(gone.sum()), spans, sha(bytes(b for b, g in zip(data, gone[:-1], strict=True) if not g)))
    rows = queries.without_repeated_bytes(spark, root).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert expected[23][2] == 2 and expected[22][1] >= 400
