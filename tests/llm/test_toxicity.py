"""Segment search against brute force, and held-out accuracy on made-up insults."""

import random
import time

from aerolake.llm import toxicity

LABELS = "doc_id long, quality int, toxic int"


def best_sum(weights):
    return max((sum(weights[i:j]) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)), default=0)


def plain_segments(weights, offset=0):
    """The definition: take the best stretch (the shortest, then the first), then search left and right of it."""
    spans = [(round(sum(weights[i:j]), 9), -(j - i), -i) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    total, length, start = max(spans)
    i, j = -start, -start - length
    return plain_segments(weights[:i], offset) + [(i + offset, j + offset, total)] + plain_segments(weights[j:], offset + j)


def test_segments_equal_recursive_definition():
    rng = random.Random(3)
    for _ in range(300):
        weights = [rng.choice([-1.0, -1.0, rng.uniform(0.1, 6)]) for _ in range(rng.randrange(0, 18))]
        scored = [(i, w) for i, w in enumerate(weights) if w > 0]
        got = [(a, b, round(s, 9)) for a, b, s in toxicity.maximal_segments(scored, 1.0)]
        assert got == plain_segments(weights)


def test_scan_stays_linear():
    # Scattered tokens give one segment each; a search through all earlier ones would take minutes.
    scored = [(40 * i, 1.0) for i in range(300_000)]
    started = time.process_time()
    assert len(toxicity.maximal_segments(scored, 1.0)) == len(scored)
    assert time.process_time() - started < 10


def test_passages_that_chance_explains_are_not_listed(spark, documents):
    # One clean token in a hundred opens a segment of typical excess 1; the words are made up.
    model = toxicity.ToxicityModel({"mild": 3.5, "zorgle": 15.0}, 0.05, 3.0, 0.01, 1.0)
    rows = [(1, "word " * 500 + "mild " + "word " * 500 + "zorgle"), (2, "mild"), (3, None)]
    got = {r.doc_id: [(p.start, p.end) for p in r.toxicity.passages] for r in toxicity.with_toxicity(documents(rows), model).collect()}
    assert got == {1: [(1001, 1002)], 2: [(0, 1)], 3: []}


def test_finds_held_out_insults(spark, documents, tables):
    # Made-up words stand for insults; "grumf..." is inflected, so held-out forms are new.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        text = ["".join(rng.choices("abcde", k=4)) for _ in range(rng.randrange(30, 300))]
        if i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["zorgle", "Zorgle!", "grumf" + "".join(rng.choices("xyz", k=6))]))
        rows.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 5 == 0)))
    odd = [(1000, None), (1001, ""), (None, "zorgle"), (1002, "zorgle " * 50_000), (1003, "a"), (1003, "a")]
    path = tables(documents=documents(rows + odd), labels=spark.createDataFrame([*labels, (None, 1, 1), (4, None, None)], LABELS))
    got = toxicity.document_toxicity(spark, path).collect()
    assert len(got) == 906 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert len(held_out) > 100
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out) >= 0.98 * len(held_out)
    by_id = {r.doc_id: r.predicted for r in got}
    assert (by_id[1000], by_id[1001], by_id[1002], by_id[1003], by_id[None]) == (0, 0, 1, 0, 1)


def test_without_labels_nothing_is_toxic(spark, documents, tables):
    path = tables(documents=documents([(1, "a b"), (2, None)]), labels=spark.createDataFrame([(1, 1, 1)], LABELS))
    assert [r.predicted for r in toxicity.document_toxicity(spark, path).collect()] == [0, 0]
