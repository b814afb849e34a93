"""Near-duplicate groups against comparing every pair of documents."""

import random
import re
from itertools import combinations

from aerolake.llm import near_duplicates


def plain_set(text, size=3):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def plain_groups(rows, size=3, percent=85):
    sets = {i: plain_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def corpus(seed, sizes=(60, 25, 8, 3, 3, 2, 2, 2, *[1] * 60)):
    """Copies with none to many changed words, in groups of very different size."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=4))
    texts = []
    for group in sizes:
        base = [word() for _ in range(rng.choice([40, 90, 200]))]
        for _ in range(group):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 8])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "two one", "É é", "é É", "a a a a a a", "a a a", "x " * 30_000]
    ids = rng.sample(range(1, 5000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_equal_comparing_all_pairs(documents, tables, spark):
    rows = corpus(11)
    got = near_duplicates.document_groups(spark, tables(documents=documents(rows))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_filter_keeps_one_of_each_group(documents):
    rows = corpus(12)
    groups = plain_groups(rows, 5, 80)
    docs = documents([(i, t, "x") for i, t in rows] + [(None, "no id", "x"), (None, "no id", "x")], "doc_id long, text string, component_id string")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, *sorted(i for i, (_, c) in groups.items() if i == c)]


def test_pairs_on_template_pages_just_under_the_threshold(documents, tables, spark):
    # Made-up pages: 91 of 100 shingles are the template's, which is too few for a link; pairs share one more.
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=6))
    template, rows = [word() for _ in range(93)], []
    for i in range(150):
        own = word()
        rows += [(2 * i + k, " ".join([*template, own, *(word() for _ in range(8))])) for k in (0, 1)]
    got = near_duplicates.document_groups(spark, tables(documents=documents(rows))).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_no_documents(documents):
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0
