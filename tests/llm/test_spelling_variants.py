"""Spelling variants against comparisons of all words with each other."""

import random
import re
from collections import Counter

from aerolake.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least=5, often=3):
    lower = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if n >= often and len(w) >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (n, len(near[w]), form[w], counts.get(form[w]), root)
    return rows


def result(docs, **how):
    rows = spelling_variants(docs, **how).collect()
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(got) == len(rows)
    return got


def test_all_pairs_of_random_words(documents):
    rng = random.Random(8)
    # Few letters and short words: nearly every word has neighbours, with repeated letters at the edit.
    vocabulary = ["".join(rng.choices("abAé", k=rng.randrange(1, 10))) for _ in range(1500)]
    texts = [" ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(1500)], k=40)) for _ in range(500)]
    texts += [None, "", "a÷bcd " * 3, "ÀÈÌÒÙ-àèìòù " * 4, "x" * 3000 + " " + "x" * 2999 + "y", "Привет мир ʼabcdeʼ " * 3]
    got = result(documents([*enumerate(texts), (None, "x" * 3000 + " " + "x" * 2999 + "y"), (4, "x" * 3000 + " " + "x" * 2999 + "y")]))
    want = expected([*texts, *["x" * 3000 + " " + "x" * 2999 + "y"] * 2])
    assert got == want
    assert sum(bool(v[2]) for v in want.values()) > 100 and any(v[2] != v[4] and v[2] for v in want.values())


def test_short_words_and_nested_words(documents):
    texts = ["a b ab aab ba aba " * 2, "c" * 7 + " " + "c" * 8 + " " + " ".join("c" * k for k in range(1, 30))]
    assert result(documents(list(enumerate(texts))), min_length=1, min_count=1) == expected(texts, 1, 1)


def test_no_words(documents):
    assert result(documents([])) == {}
    assert result(documents([(1, None), (2, "one two")])) == {}
    assert word_counts(documents([(1, "words words words")], "n long, text string")).collect()[0].n == 3
    assert near_words(documents([], "n long, word string")).count() == 0
