from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm import language_profiles
from sensorlake.llm.language_profiles import language_of, learn_profiles, letter_groups
from sensorlake.llm.queries import fold
from sensorlake.sources.tables import read_table


def _plain_groups(text):
    spaced = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    counts = Counter(c for c in spaced if c != " ")
    # A run of gaps counts as often as it has gaps, but only next to a letter.
    padded = " " + spaced
    counts.update(padded[i : i + 2] for i in range(1, len(padded) - 1) if padded[i : i + 2].strip())
    counts.update(padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != " ")
    return counts


def _readable(groups):
    letters = []
    for group in groups.tolist():
        text = ""
        while group:
            text = (" " if group % 2**21 == 1 else chr(group % 2**21)) + text
            group >>= 21
        letters.append(text)
    return letters


def _number(group):
    number = 0
    for c in group:
        number = number << 21 | (1 if c == " " else ord(c))
    return number


def test_groups_equal_those_counted_one_by_one(monkeypatch):
    texts = ["", "a", "Ab, ab!", "naïve ÄÖÜ 漢字\U00013000 x1y", "12 34", " - "]
    for part in (1 << 20, 3):
        monkeypatch.setattr(language_profiles, "_PART", part)
        for text in texts:
            groups, counts = letter_groups(text)
            assert dict(zip(_readable(groups), counts.tolist(), strict=True)) == _plain_groups(text), text


def test_nearest_profile_equals_plain_distances(spark):
    docs = spark.createDataFrame(
        [
            *[("the cat sat on the mat", "en"), ("die Katze sitzt auf der Matte", "de"), ("le chat est sur le tapis", "fr")],
            *[(None, "xx"), ("text", None), ("123", "no")],
        ],
        "text string, lang string",
    )
    profiles = learn_profiles(docs, size=20)
    assert profiles.languages == ["de", "en", "fr"]
    order = lambda text: [g for g, _ in sorted(_plain_groups(text).items(), key=lambda x: (-x[1], _number(x[0])))][:20]
    own = {lang: order(text) for text, lang in [r for r in docs.collect() if r.lang in profiles.languages]}
    for text in ("the mat", "der Kater", "un chat", "zzz"):
        mine = order(text)
        apart = {k: sum(abs(p.index(g) - i) if g in p else 20 for i, g in enumerate(mine)) for k, p in own.items()}
        best = min(sorted(apart), key=apart.get)
        assert profiles.nearest(text) == (best, 1 - apart[best] / (20 * len(mine)))


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id")) == 0
    profiles = learn_profiles(docs.where(~held_out))
    rows = docs.where(held_out).select("lang", language_of(profiles, F.col("text")).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_odd_texts_and_empty_tables(spark):
    # Texts made up for the test.
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "the word " * 300_000, "en"), (4, "the word " * 300_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    find = lambda profiles: {r.doc_id: tuple(r.found) for r in docs.select("doc_id", language_of(profiles, F.col("text")).alias("found")).collect()}
    found = find(learn_profiles(docs))
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4] == ("en", 1.0)
    assert set(find(learn_profiles(docs.limit(0))).values()) == {("und", 0.0)}
    assert docs.limit(0).select(language_of(learn_profiles(docs), F.col("text"))).count() == 0
