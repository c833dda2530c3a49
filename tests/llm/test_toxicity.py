import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.toxicity import FILTERS, WIDTHS, _joined, _spaced, toxicity_score, train_network, train_toxicity


def test_held_out_accuracy_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    # Texts made up for the test; "vile" and "rotten" stand for insults.
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(500):
        words, toxic = list(draw.choice(plain, 40)), i % 4 == 0
        if toxic:
            words[draw.integers(40)] = draw.choice(["vile", "Rotten!"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 350").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    score = toxicity_score(train_toxicity(docs, labels))
    held_out = docs.where("doc_id >= 350").select("toxic", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in held_out]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("word1 " * 50_000,)], "text string")
    scores = [r[0] for r in odd.select(score("text")).collect()]
    assert all(0 <= s < 0.5 for s in scores) and len(set(scores[:3])) == 1
    untrained = toxicity_score(train_toxicity(docs, labels.limit(0)))
    assert docs.where(untrained("text") >= 0.5).count() == 0


def test_table_lookup_equals_plain_convolution():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 40, n).astype(np.int32) for n in (1, 2, 9, 30) * 10]
    net = train_network(texts, np.arange(len(texts)) % 3 == 0)
    row_of, parts = net.tables()
    rows = [row_of[t] for t in texts]
    found = net.logits(*_spaced(*_joined(rows)), parts)
    for own, logit in zip(rows, found, strict=True):
        padded, column, tops = np.concatenate([net.words[own], np.zeros((max(WIDTHS) - 1, net.words.shape[1]))]), 0, []
        for width in WIDTHS:
            kernels = net.filters[:, column : column + width * FILTERS].reshape(-1, width, FILTERS)
            places = [sum(padded[at + j] @ kernels[:, j] for j in range(width)) for at in range(len(own))]
            tops.append(np.max(places, axis=0))
            column += width * FILTERS
        plain = np.maximum(np.concatenate(tops) + net.shift, 0) @ net.weights + net.bias
        assert logit == pytest.approx(plain, abs=1e-4)
