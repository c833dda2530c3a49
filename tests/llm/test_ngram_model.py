import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.ngram_model import LARGEST_DISCOUNTED, discounts, score_texts


class PlainKatz:
    """The same model over dictionaries, for one text after the other."""

    def __init__(self, texts):
        tokens = [self.tokens(t) for t in texts]
        self.words = Counter(w for t in tokens for w in t)
        self.pairs = Counter(p for t in tokens for p in zip(["<s>", *t], t, strict=False))
        self.before = Counter(a for a, _ in self.pairs.elements())
        self.n = sum(self.words.values())
        of = lambda c: discounts([sum(v == r for v in c.values()) for r in range(1, LARGEST_DISCOUNTED + 2)])
        self.word_factors, self.pair_factors = of(self.words), of(self.pairs)

    @staticmethod
    def tokens(text):
        return [*(text or "").lower().split(), "</s>"]

    @staticmethod
    def cut(count, factors):
        return count * (factors[count] if count <= LARGEST_DISCOUNTED else 1)

    def word(self, w):
        if w in self.words:
            return self.cut(self.words[w], self.word_factors) / (self.n + 1)
        return 1 - sum(self.word(x) for x in self.words)

    def after(self, a, w):
        if (a, w) in self.pairs:
            return self.cut(self.pairs[a, w], self.pair_factors) / (self.before[a] + 1)
        seen = [x for b, x in self.pairs if b == a]
        weight = (1 - sum(self.after(a, x) for x in seen)) / (1 - sum(self.word(x) for x in seen))
        return weight * self.word(w)

    def score(self, text):
        tokens = self.tokens(text)
        return sum(math.log10(self.after(a, w)) for a, w in zip(["<s>", *tokens], tokens, strict=False))


def test_equals_the_plain_model_and_adds_up_to_one(spark):
    draw = random.Random(11)
    # Made up for the test: texts of a few frequent and many rare words.
    word = lambda: draw.choice("the of and to a in is".split()) if draw.random() < 0.7 else f"W{draw.randint(0, 60)}"
    texts = [" ".join(word() for _ in range(draw.randint(0, 40))) for _ in range(90)] + [None, "", "the\tthe \n the"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(5, "doc_id")
    plain = PlainKatz([t for i, t in enumerate(texts) if i % 3])
    for a in ("<s>", "the", "w5", "never"):
        assert sum(plain.after(a, w) for w in [*plain.words, "new word"]) == pytest.approx(1)
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = plain.tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in plain.words for t in tokens), plain.n)
        size = plain.n + 0.5 * (len(plain.words) + 1)
        assert r.base_score == pytest.approx(sum(math.log10((plain.words[t] + 0.5) / size) for t in tokens))
        assert r.score == pytest.approx(plain.score(texts[r.doc_id]))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string").withColumn("score", F.lit(1))
    rows = score_texts(docs, F.col("doc_id") == 1).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3, 3] and len({r.score for r in rows if r.n_tokens == 3}) == 1
    assert {r.score for r in score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
