import base64
import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from sensorlake.llm.tokenizer_alignment import BYTE_LEVEL, WORD_PIECES, align_tokens, token_groups
from sensorlake.sources.tables import read_table

# Made up for the test: characters of several bytes, special tokens as text, white space of all kinds.
ODD_TEXTS = [
    "naïve 漢字 𓀀𓀁 🙂🙂🏽 end",
    "<|endoftext|> and <s> </s> <unk> <0x0A> [INST]",
    "two  spaces, a\ttab,\n\n lines \r\n end ",
    " starts with a space",
    "é and ▁ and   no-break ﬁ",
    "don't we'll  x" * 3,
    "​‍",
    " ",
    "",
    None,
    "x" * 5000,
    " " * 5000 + "y",
    "a\x00b \x7f",
]


def _bytes_of_second(model, number):
    piece = model.id_to_piece(number)
    return bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()


def _bytes_of_first(folder):
    """Token bytes from the same vocabulary's rank file."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}


def _plain_alignment(texts):
    """Encode each text whole and compare all token spans, one text after the other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, WORD_PIECES))
    first_bytes = _bytes_of_first(folder)
    links, rows, counts = {}, {}, Counter()
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [first_bytes[i] for i in a], [_bytes_of_second(second, i) for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            links[key], rows[key] = [], (0, 0, 0, 0, "")
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            end, own = 0, []
            for token in tokens:
                own.append((end, end := end + len(token)))
            spans.append(own)
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(
                ",".join(str(i) for i, (x, y) in zip(ids, own) if start <= x and y <= end) for ids, own in zip((a, b), spans)
            ))
            start = end
        links[key] = [(i, j) for i, (p, q) in zip(a, spans[0]) for j, (x, y) in zip(b, spans[1]) if x < q and p < y]
        counts.update(set(links[key]))
        rows[key] = (len(a), len(b), len(groups), len(links[key]), ";".join(groups))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return {
        key: (*row[:4], sum(counts[x] == highest[x[0]] for x in links[key]), sum(counts[x] for x in links[key]), row[4])
        for key, row in rows.items()
    }


def _expected(texts):
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    return {key: (*row[:6], digest(row[6])) for key, row in _plain_alignment(texts).items()}


def test_equals_comparison_of_all_spans(spark, small_dir):
    docs = read_table(spark, small_dir, "documents", ["doc_id", "text"]).where("length(text) < 3000")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = docs.union(odd)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs).collect()}
    assert found == _expected(texts)
    assert sum(row[0] > 0 for row in found.values()) > len(found) * 0.9


def test_groups_are_readable(spark):
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "n int, text string")
    found = {r.n: r.groups for r in odd.select("n", token_groups("text").alias("groups")).collect()}
    assert found == {key: row[6] for key, row in _plain_alignment(dict(enumerate(ODD_TEXTS))).items()}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (2, None, 5)], "doc_id int, text string, n_a int")
    rows = align_tokens(docs).collect()
    assert sorted(r.n_a for r in rows) == [0, 2, 2]
    assert {r.count_sum for r in rows} == {0, 4}
    assert align_tokens(docs.limit(0)).count() == 0


def test_long_text(spark):
    # A text made up for the test: no place to cut in a million characters, then a million spaces.
    text = "ab" * 500_000 + " " * 1_000_000 + "end"
    [row] = align_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert row.n_a > 0 and row.n_groups > 0
