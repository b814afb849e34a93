"""Licence phrases against a plain search, and licence expressions worked by hand."""

import random
import re

import pytest

from aerolake.llm import licences


def plain_places(text):
    """Places of the base phrases, found word by word."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
    places = []
    for phrase, label in licences.BASE_PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def test_base_phrases_equal_a_plain_search(documents, tables, spark):
    rng = random.Random(4)
    parts = ["cc", "CC", "by", "BY-", "all", "All", "rights", "reserved", "reserved.", "general", "public", "license", "é", "İ", "x1", "　", "\x00"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "cc by cc by", "écc by", "cc bye", "All rights reserved " * 5000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "cc by")]
    got = licences.document_licences(spark, tables(documents=documents(rows))).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            continue
        n, places = plain_places(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        labels = sorted({label for _, label in places})
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


@pytest.mark.parametrize(("text", "names", "like"), [
    ("MIT", {"mit"}, "mit"),
    ("GPL-2.0-or-later OR MIT", {"gpl", "mit"}, "mit"),
    ("GPL-2.0 AND MIT", {"gpl", "mit"}, "gpl"),
    ("MIT OR GPL-3.0 AND AGPL-3.0", {"mit", "gpl", "agpl"}, "mit"),
    ("(MIT OR GPL-3.0) and AGPL-3.0", {"mit", "gpl", "agpl"}, "agpl"),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, "lgpl"),
    ("CC-BY-NC-4.0", {"cc-by-nc"}, "cc-by-nc"),
    ("LicenseRef-Own", {"other"}, "other"),
    ("MIT and read on", {"mit"}, "mit"),
    ("((MIT or ISC", {"mit", "isc"}, "mit"),
    ("Apache-2.0 */ int main", {"apache"}, "apache"),
    ("MIT) or GPL-3.0", {"mit"}, "mit"),
])
def test_expressions(text, names, like):
    found, restriction, end = licences.expression_terms(text)
    assert not text[:end].endswith((" and", " "))
    assert found == names and restriction == licences.RESTRICTION[like]


@pytest.mark.parametrize("text", ["", "none of these", "(", "( )", "or MIT", "\nMIT"])
def test_no_expression(text):
    assert licences.expression_terms(text) is None


def test_tagged_files_and_notices(documents, tables, spark):
    rows = [
        (1, "# SPDX-License-Identifier: (MIT OR GPL-2.0+)\nimport os", "x"),
        (2, "Released under the MIT License. Licensed under CC BY-NC 4.0.", "x"),
        (3, "No licence here, but rights reserved for all.", "x"),
    ]
    frame = documents(rows, "doc_id long, text string, notices string")
    got = {r.doc_id: r for r in licences.document_licences(spark, tables(documents=frame)).collect()}
    assert (got[1].labels, got[1].score, got[1].expressions) == ("gpl,mit", 0.1, ["(MIT OR GPL-2.0+)"])
    assert (got[2].base_labels, got[2].labels) == ("cc-by", "cc-by,cc-by-nc,mit")
    assert (got[3].labels, got[3].score, got[3].first_word) == ("", 0.0, None)
    assert licences.licence_notices(documents([])).count() == 0
