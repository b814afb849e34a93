"""Benchmark items planted in documents, with and without changed values (all made up for the test)."""

import random
from collections import Counter

from aerolake.llm import contamination

QUESTION = ("A train leaves with Anna aboard and runs 120 km in 3 hours before it stops for repairs. "
            "Later the conductor tells Anna that 120 km remain. How far does the whole journey take her?")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def matches(spark, documents, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_matches(documents(rows), benchmark).collect()
    return sorted((r.doc_id, r.item_id, r.same_values) for r in found)


def test_finds_copies_and_changed_values(spark, documents):
    rng = random.Random(6)
    changed = QUESTION.replace("Anna", "Boris").replace("120", "75").replace("3 hours", "2 days")
    mixed = QUESTION.replace("120", "75", 1).replace("with Anna", "with Boris").replace("3 hours", "75 hours")
    rows = [
        (1, f"{prose(rng, 200)} {QUESTION} {prose(rng, 200)}"),
        (2, f"{prose(rng, 30)}. {changed} {prose(rng, 90)}"),
        (3, f"{prose(rng, 30)}. {mixed}"),
        (4, prose(rng, 20_000)),
        (5, QUESTION.upper().replace(" ", "\n")),
        (6, None), (7, ""), (8, QUESTION[: len(QUESTION) // 2]),
        (1, "another text under the same id"),
    ]
    items = [(10, QUESTION), (10, QUESTION), (11, "too short"), (12, None), (None, QUESTION), (13, prose(rng, 20))]
    got = matches(spark, documents, rows, items)
    assert (1, 10, True) in got and (2, 10, False) in got
    assert not {i for i, *_ in got} & {3, 4, 6, 7, 8}


def test_names_that_open_sentences(spark, documents):
    item = "Mark has 5 apples. Mark buys 3 more. Mark eats 2. How many apples does Mark have?"
    changed = "Anna has 9 apples. Anna buys 4 more. Anna eats 6. How many apples does Anna have?"
    rows = [(1, changed), (2, f"some words before {item}"), (3, "Anna has 9 apples. How many pears does Anna buy?")]
    assert matches(spark, documents, rows, [(1, item)]) == [(1, 1, False), (2, 1, True)]


def test_changed_values_may_coincide(spark, documents):
    items = [(1, "a bag holds 3 red and 4 blue balls and one is drawn"), (2, "add 2 and 2 more to the pile and count it")]
    rows = [(1, "a bag holds 5 red and 5 blue balls and one is drawn"), (2, "add 3 and 5 more to the pile and count it")]
    assert matches(spark, documents, rows, items) == [(1, 1, False), (2, 2, False)]


def test_every_plain_item_is_found_wherever_it_stands(spark, documents):
    rng = random.Random(7)
    items = [(i, prose(rng, rng.randrange(12, 60)).capitalize() + ".") for i in range(40)]
    rows = [(i, f"{prose(rng, 50)} {items[i % 40][1] if i % 3 == 0 else ''} {prose(rng, 50)}") for i in range(240)]
    assert matches(spark, documents, rows, items) == [(i, i % 40, True) for i in range(0, 240, 3)]


def test_filter_drops_only_documents_with_items(spark, documents):
    rng = random.Random(8)
    text = prose(rng, 40)
    rows = [(1, QUESTION, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (3, None, "d"), (None, QUESTION, "e")]
    docs = documents(rows, "doc_id long, text string, item_id string")
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(1, QUESTION)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.item_id for r in kept.collect()) == ["b", "b", "c", "d"]
    assert contamination.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 6


def windows(words, size=5):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def holds(text, item):
    """The same decision from plain lists of windows, for texts of lower-case words and numbers."""
    masked = lambda t: ["#" if w.isdigit() else w for w in t.split()]
    asked, telling = windows(masked(item)), lambda w: w.count("#") <= 3
    if 2 * sum(map(telling, asked)) >= len(asked):
        asked, given = [w for w in asked if telling(w)], windows(masked(text))
    else:
        asked, given = windows(item.split()), windows(text.split())
    return (Counter(asked) & Counter(given)).total() >= 0.8 * len(asked)


def test_equals_plain_windows_number_tables_included(spark, documents):
    rng = random.Random(9)
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    items = [(i, prose(rng, rng.randrange(8, 30))) for i in range(10)]
    items += [(10 + i, numbers(rng.randrange(5, 60))) for i in range(10)]
    items += [(20, "2 4 8 16 32 64 128 256"), (21, "0 " * 40), (22, f"{prose(rng, 1)} {numbers(12)}")]
    rows = []
    for i in range(300):
        words = items[i % 23][1].split()
        part = words[: max(1, round(len(words) * rng.uniform(0.6, 1.1)))]
        rows.append((i, f"{prose(rng, 20)} {' '.join(part)} {numbers(30)} {prose(rng, 5)}"))
    rows += [(900, numbers(4000)), (901, "0 " * 4000), (902, "0 " * 30), (903, "1 2 3 4 5")]
    expected = sorted((i, j) for i, text in rows for j, item in items if holds(text, item))
    got = matches(spark, documents, rows, items)
    assert [(i, j) for i, j, _ in got] == expected and len(expected) > 100


def test_short_items_are_whole_sentences(spark, documents):
    items = [(1, "What is DNA?"), (2, "Paris"), (3, "2 + 2 = ?"), (4, "")]
    rows = [(1, "A page. What is DNA? It is long."), (2, "He asked what is dna made of."), (3, "Paris"), (4, "first line\nwhat is DNA\nlast"),
            (5, "2 + 2 = ?"), (6, "3 + 3 = ?"), (7, None), (8, "")]
    assert matches(spark, documents, rows, items) == [(1, 1, True), (4, 1, True), (5, 3, True)]
