import random

from sensorlake.llm.decontamination import ItemAutomaton, find_items, item_words, remove_items


def brute_force(words, items, window):
    hit, found = set(), set()
    for item, of in items:
        length = min(window, len(of))
        runs = {tuple(of[i : i + length]) for i in range(len(of) - length + 1)}
        for i in range(len(words) - length + 1):
            if length and tuple(words[i : i + length]) in runs:
                hit.update(range(i, i + length))
                found.add(item)
    return hit, found


def test_automaton_equals_brute_force():
    choice = random.Random(5)
    for letters in (b"ab", b"abcdef"):
        for _ in range(300):
            draw = lambda n: [bytes([choice.choice(letters)]) for _ in range(choice.randint(1, n))]
            items = [(str(i), draw(9)) for i in range(choice.randint(1, 5))]
            words = draw(30)
            spans, found = ItemAutomaton(items, 4).hits(words)
            assert ({i for a, b in spans for i in range(a, b)}, found) == brute_force(words, items, 4)


def test_words_of_items():
    assert item_words("It's Ünder_score, x-1 É".encode()) == [w.encode() for w in ("it", "s", "Ünder", "score", "x", "1", "É")]


def test_odd_rows_and_groups_of_items(spark):
    items = spark.createDataFrame(
        [(1, "one two three four five"), (2, "six seven"), (2, "six seven"), (None, "lone item here"), (3, None), (4, "..")],
        "item_id long, text string",
    )
    docs = spark.createDataFrame(
        [(1, "start One, two three four! end", "a"), (2, "six seven", "b"), (None, None, None), (4, "", "d"),
         (5, "a lone item here", "e"), (5, "six eight", "f")],
        "doc_id long, text string, benchmark string",
    )
    for automaton_words in (3, 1000):
        found = {
            (r.doc_id, r.benchmark.text): (r.benchmark.words, r.benchmark.hit, r.benchmark["items"])
            for r in find_items(docs, items, window=4, automaton_words=automaton_words).collect()
        }
        assert found == {
            (1, "start ! end"): (6, 4, ["1"]),
            (2, ""): (2, 2, ["2"]),
            (None, None): (0, 0, []),
            (4, ""): (0, 0, []),
            (5, "a "): (4, 3, []),
            (5, "six eight"): (2, 0, []),
        }
    kept = remove_items(docs, items, window=4, coverage_limit=0.7)
    assert kept.columns == docs.columns
    assert sorted((r.benchmark or "", r.text) for r in kept.collect()) == [
        ("", None), ("a", "start ! end"), ("d", ""), ("f", "six eight"),
    ]
    assert remove_items(docs.limit(0), items).count() == 0
    assert remove_items(docs, items.limit(0)).count() == docs.count()


def test_each_job_searches_one_group_of_items(spark):
    items = spark.createDataFrame([(i, f"word{i} and more") for i in range(4)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so word0 and more or word3 and more"), (2, "none")], "doc_id long, text string")
    found = find_items(docs, items, automaton_words=3)
    assert found._jdf.queryExecution().analyzed().toString().count("search(") == 1
    assert sorted((r.doc_id, r.benchmark.hit, r.benchmark["items"]) for r in found.collect()) == [(1, 6, ["0", "3"]), (2, 0, [])]
