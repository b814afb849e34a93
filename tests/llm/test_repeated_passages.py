"""Removed passages against looking every window up in a dictionary."""

import hashlib
import random
import re
from collections import Counter

from aerolake.llm import repeated_passages


def plain_kept(texts, window=35):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    prose = lambda n: rng.choices(["ab", "cd", "ef", "The", "of", *(f"w{i}" for i in range(400))], k=n)
    passages = [prose(n) for n in (34, 35, 36, 50, 120, 400)]
    texts = []
    for _ in range(150):
        parts = [prose(rng.randrange(0, 120))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 3)
            parts += [p[a:], prose(rng.randrange(0, 60))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(w for part in parts for w in part))
    texts += texts[:10] + [None, "", " \n", "a " * 34, "b " * 35, "c " * 36, "ab " * 5000, " ".join(prose(80) * 2), " ".join(prose(60_000))]
    texts += [" ".join(["x", "y"] * 40), "é　 " * 40]
    return texts


def test_removed_words_equal_dictionary_lookup(spark, documents, tables):
    for seed in (1, 2):
        texts = corpus(seed)
        docs = documents(list(enumerate(texts)))
        got = {r.doc_id: r for r in repeated_passages.without_repeated_passages(docs).collect()}
        assert [(got[i].n_words, got[i].n_removed, got[i].kept_text) for i in range(len(texts))] == plain_kept(texts)
    rows = repeated_passages.document_passages(spark, tables(documents=docs)).collect()
    assert {r.doc_id: r.kept_sha256 for r in rows} == {i: hashlib.sha256(k.encode()).hexdigest() for i, (_, _, k) in enumerate(plain_kept(texts))}


def test_repeated_ids_and_extra_columns(documents):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, "x"), (1, "other " + text, "y"), (1, "short", "z"), (None, None, None)]
    got = repeated_passages.without_repeated_passages(documents(rows, "doc_id long, text string, n_words string"))
    assert sorted((r.kept_text, r.n_words, r.n_removed) for r in got.collect()) == [("", 0, 0), ("", 40, 40), ("other", 41, 40), ("short", 1, 0)]


def test_no_documents(documents):
    assert repeated_passages.without_repeated_passages(documents([])).count() == 0
