import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import token_counts
from sensorlake.llm.token_counts import attribute, encode, lines, section_tokens


def test_rules_for_tokens_across_borders():
    tokens, sections = np.array([2, 3, 4]), np.array([3, 0, 1, 5])
    assert attribute(tokens, sections, "first").tolist() == [2, 0, 0, 1]
    assert attribute(tokens, sections, "most").tolist() == [2, 0, 0, 1]
    assert attribute(tokens, sections, "share").tolist() == pytest.approx([4 / 3, 0, 1 / 3, 4 / 3])


def test_totals_are_those_of_the_whole_text(spark):
    texts = ["One line.\n\n\n  Two lines, naïve 漢字\nend", "", "\n", None, "x" * 3000 + "\n" + "word " * 2000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for rule in ("first", "most", "share"):
        rows = docs.select("doc_id", lines(F.col("text")).alias("lines"), section_tokens(lines(F.col("text")), rule=rule).alias("n"))
        for row in rows.collect():
            text = texts[row.doc_id] or ""
            assert "".join(row.lines or []) == text
            assert row.n.total == len(whole.encode(text, add_special_tokens=False).ids)
            assert sum(row.n.sections) == pytest.approx(row.n.total)
            assert len(row.n.sections) == len(row.lines or [])
    assert docs.limit(0).select(section_tokens(F.array("text"))).count() == 0


def test_long_white_space(spark, monkeypatch):
    # Texts made up for the test.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        encoding, _ = token_counts._encoder(file.read())
    monkeypatch.setattr(token_counts, "_LONG_SPACE", re.compile(r"\s{3,}"))
    for text in ("a    b", "a   \n\n  b", "    ", "\n\n\nx   ", "a \u3000\u00a0  \t1  2", "x" + " " * 700 + "\n" * 30 + "y", "a\n\n\n\nb"):
        assert encode(encoding, text) == encoding.encode_ordinary(text), text
    monkeypatch.undo()
    docs = spark.createDataFrame([("a" + " " * 5_000_000 + "b",)], "text string")
    [row] = docs.select(section_tokens(F.array("text")).alias("n")).collect()
    assert row.n.total == sum(row.n.sections) > 2
