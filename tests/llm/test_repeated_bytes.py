import collections
import random

from pyspark.sql import functions as F

from sensorlake.llm.repeated_bytes import remove_repeated_bytes


def brute_force(texts, length):
    """What stays of each text, and the number of removed runs."""
    starts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(a and not b for a, b in zip(gone, [False, *gone]))
        results.append((bytes(c for c, g in zip(text, gone) if not g), sum(gone), runs))
    return results


def test_equals_brute_force(spark):
    draw = random.Random(7)
    word = lambda n, letters="abcdef é": "".join(draw.choice(letters) for _ in range(n))
    shared = [word(n) for n in (12, 20, 25, 60, 90)]
    texts = ["", "a" * 70, "ab" * 40, word(19)] + [word(200)] * 2
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(1, 4)):
            part = draw.choice(shared)
            start = draw.randint(0, 8)
            parts += [word(draw.randint(0, 30)), part[start : len(part) - draw.randint(0, 8)]]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = brute_force([t.encode() for t in texts], 20)
    for seed in (5, 13, 19):
        found = {r.doc_id: r.repeats for r in remove_repeated_bytes(docs, length=20, seed=seed).collect()}
        assert [(bytes(found[i].kept), found[i].removed, found[i].places) for i in range(len(texts))] == expected


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    docs = spark.createDataFrame(
        [(None, "x" * 30), (1, None), (1, ""), (2, "short"), (3, "y" * 10 + "z" * 15), (3, "y" * 10 + "z" * 15), (4, long_text)],
        "doc_id long, text string",
    ).withColumn("repeats", F.lit(1)).withColumn("seed", F.lit(1)).withColumn("document", F.lit(2))
    result = remove_repeated_bytes(docs, length=20, seed=6)
    assert result.columns == ["doc_id", "text", "seed", "document", "repeats"]
    found = sorted((r.doc_id or 0, r.repeats.removed, len(r.repeats.kept)) for r in result.collect())
    assert found == [(0, 30, 0), (1, 0, 0), (1, 0, 0), (2, 0, 5), (3, 25, 0), (3, 25, 0), (4, 0, len(long_text))]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
