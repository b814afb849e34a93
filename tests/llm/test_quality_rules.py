"""Quality counts against plain Python, and rules on documents built to fail."""

import random
import re
from collections import Counter

import pytest

from aerolake.llm import quality_rules

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


ODD = [None, "", "  \n\t ", "one", "a a a a a", "x y z　w", "a b c d a b c\na b c d a b c\n\n \n", "p|q <r> & % 😀 é",
       "\x0bw1\x0cw2\r\nw3", "the same line\nthe same line\nthe same line ", "a b a b a b c"]


def test_counts_equal_plain_python(documents):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choices("abc", k=n)) for n in (2, 3, 9, 40)] + [sentence(rng, 30_000)]
    rows = quality_rules.with_counts(documents(list(enumerate(texts)))).collect()
    got = {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS[:5]) for r in rows}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


@pytest.fixture()
def corpus():
    """Made-up documents: every third one is littered with symbols."""
    rng = random.Random(1)
    texts = {i: sentence(rng, 80) for i in range(300)}
    return {i: re.sub(r"(\w+) ", r"\1%%% ", t) if i % 3 == 0 else t for i, t in texts.items()}


def test_learned_rules_reject_unlabelled_bad_documents(spark, documents, tables, corpus):
    labels = [(i, int(i % 3 != 0), 0) for i in range(200)] + [(7, None, None), (None, 0, 0)]
    path = tables(documents=documents([*corpus.items(), (999, None)]), labels=spark.createDataFrame(labels, LABELS))
    rows = {r.doc_id: r for r in quality_rules.document_quality(spark, path).collect()}
    assert len(rows) == 301
    assert all(rows[i].kept == (i % 3 != 0) for i in range(300))
    assert rows[999].base_failed and not rows[999].kept


def test_filter_keeps_rows_and_columns(spark, documents, corpus):
    text = sentence(random.Random(2), 60)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in corpus], LABELS)
    rows = [(i, t, 1) for i, t in corpus.items()] + [(None, text, 2), (1, text, 3), (1, text, 3), (5, None, 4)]
    kept = quality_rules.keep_good_documents(documents(rows, "doc_id long, text string, n_words int"), labels)
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert sorted(kept.collect(), key=str) == sorted((r for r in rows[:-1] if r[2] > 1 or r[0] % 3), key=str)


def test_without_labels_only_the_limits_decide(spark, documents, tables, corpus):
    path = tables(documents=documents(list(corpus.items())), labels=spark.createDataFrame([], LABELS))
    assert all(r.kept for r in quality_rules.document_quality(spark, path).collect())
    empty = quality_rules.keep_good_documents(documents([]), spark.createDataFrame([], LABELS))
    assert empty.count() == 0
