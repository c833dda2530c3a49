from sensorlake.llm.sentence_spans import LONGEST_PART, remove_repeated_passages

# Made up for the test: three sentences that several documents share.
SHARED = (
    "Rain fell on the lower field from early morning. The pumps ran until noon and then stopped. "
    "Nobody noticed before the evening count of the tanks."
)


def results(docs):
    rows = remove_repeated_passages(docs).collect()
    return sorted(((r.doc_id, r.text, r.removed_words) for r in rows), key=repr)


def test_later_copies_go_and_the_first_stays(spark):
    docs = spark.createDataFrame(
        [(3, f"Own words first. {SHARED} Own words last."), (1, f"Intro.\n{SHARED}"), (2, SHARED.upper()), (4, "Own words first. Short.")],
        "doc_id long, text string",
    )
    words = len(SHARED.split())
    assert results(docs) == [
        (1, f"Intro.\n{SHARED}", 0),
        (2, "", words),
        (3, "Own words first. Own words last.", words),
        (4, "Own words first. Short.", 0),
    ]


def test_repeat_inside_one_text_and_text_without_stops(spark):
    line = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{line}\n{line}\nend")], "doc_id long, text string")
    assert results(docs) == [(1, f"{line}\nend", 60)]


def test_passage_without_stops_is_found_after_any_lead_in(spark):
    # Made up for the test: a long passage without full stops, after 3 own words and after 10.
    passage = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame(
        [(1, " ".join(["one"] * 3 + passage + ["end"] * 3)), (2, " ".join([f"own{i}" for i in range(10)] + passage))],
        "doc_id long, text string",
    )
    (_, first, nothing), (_, second, removed) = results(docs)
    assert first == docs.first().text and nothing == 0
    assert removed >= 1000 - 2 * LONGEST_PART
    assert second.startswith("own0 own1") and len(second.split()) == 1010 - removed


def test_short_last_sentence_of_a_passage_goes_too(spark):
    # Made up for the test: sentences of 15, 15 and 3 words, between other ones.
    passage = " ".join(" ".join(f"{name}{i}" for i in range(n)) + "." for name, n in (("a", 15), ("b", 15), ("c", 3)))
    docs = spark.createDataFrame([(1, f"{passage} One ending."), (2, f"Own start. {passage} Another ending.")], "doc_id long, text string")
    assert results(docs) == [(1, f"{passage} One ending.", 0), (2, "Own start. Another ending.", 33)]


def test_first_copy_stays_whole_where_later_ones_overlap_it(spark):
    docs = spark.createDataFrame([(1, " ".join(["ha"] * 100))], "doc_id long, text string")
    assert results(docs) == [(1, " ".join(["ha"] * 20), 80)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, SHARED, "x"), (None, None, None), (5, "", "y"), (6, "  \n", "y"), (7, SHARED, "z"), (7, SHARED, "z")],
        "doc_id long, text string, removed_words string",
    )
    words = len(SHARED.split())
    assert results(docs) == sorted(
        [(None, SHARED, 0), (None, None, 0), (5, "", 0), (6, "  \n", 0), (7, "", words), (7, "", words)], key=repr
    )
    extra = docs.withColumnRenamed("removed_words", "row").selectExpr("*", "1 as document", "2 as id", "3 as cut")
    assert remove_repeated_passages(extra).columns == [*extra.columns, "removed_words"]
    assert remove_repeated_passages(extra).count() == 6
    assert remove_repeated_passages(docs.limit(0)).count() == 0
