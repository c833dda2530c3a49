import collections
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorlake.llm.quality_rules import Condition, count_features, first_rule, learn_rules, measures, text_counts, train_rules
from sensorlake.llm.text import chunks


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return [
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines)
    ]


def test_counts_equal_plain_python():
    draw = random.Random(2)
    texts = ["", "\n", " a", "ab\nab\n\n ab\n", "é漢 x\r\n#"] + [
        "".join(draw.choice(["a ", "b ", "c\n", "é", "# ", "\t"]) for _ in range(draw.randint(0, 120))) for _ in range(200)
    ]
    found = []
    for _, data, offsets in chunks(pa.array(texts), 300):
        found += zip(*list(count_features(data, offsets).values())[:6], strict=True)
    assert [list(map(int, row)) for row in found] == [plain_counts(t) for t in texts]


def test_rules_separate_held_out_rows():
    draw = np.random.default_rng(1)
    values = {"a": draw.random(4000), "b": draw.random(4000), "c": draw.random(4000)}
    bad = (values["a"] > 0.9) | ((values["b"] <= 0.2) & (values["c"] > 0.6))
    train = {k: v[:2000] for k, v in values.items()}
    rules = learn_rules(train, bad[:2000] ^ (draw.random(2000) < 0.02))
    found = np.logical_or.reduce([np.logical_and.reduce([c.holds(values) for c in rule]) for rule in rules])
    assert (found == bad)[2000:].mean() > 0.97
    assert learn_rules(train, np.zeros(2000, bool)) == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, "fine words here " * 9) for i in range(30)] + [(100 + i, "# % $ " * 9) for i in range(30)] + [(200, None), (200, ""), (None, "x y")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)] + [(1, None), (None, 0)], "doc_id long, quality int")
    measured = docs.select("doc_id", measures(text_counts(F.col("text"))).alias("measures"))
    rules = train_rules(measured, labels)
    assert rules and all(isinstance(c, Condition) for rule in rules for c in rule)
    rejected = measured.where(first_rule(rules, F.col("measures")).isNotNull())
    assert {r.doc_id for r in rejected.collect()} >= set(range(100, 130))
    assert rejected.where("doc_id < 30").count() == 0
    assert train_rules(measured.limit(0), labels) == []
