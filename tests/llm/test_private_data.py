"""Private data against the plain expressions; every value here is made up for the test."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from aerolake.llm import private_data
from aerolake.llm.boosting import fit_boosted_trees


def plain_spans(text):
    luhn = lambda ds: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(ds))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]
    return sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


ODD = [None, "", "a@b@c.com", "a@b.com@c.org", "@x.y", "a.b+c@d-e.f.g. x", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.2.3.255", "4111 1111-1111 1111",
       "4111 1111 1111 1112", "+1 (275) 555-2469", "+12345678", "+1--", "++1 23 456 789", "é 😀 x@y.zz 😀 1.1.1.1", "0" * 20_000, "a" * 20_000 + "@b.c",
       "1." * 5000, "@" * 5000, "79927398713 799273987130"]


def test_checked_kinds_equal_plain_expressions():
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choices("aZ@@..19904 +-()%é\n", k=rng.randrange(60))) for _ in range(4000)]
    for text in texts:
        got = sorted(private_data.checked_spans(text or ""), key=lambda s: (s[1], private_data.KINDS.index(s[0])))
        assert got == plain_spans(text), text[:80]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    plain = ["version 2.0.", "in 1999", "room 12b", "the year 2001-2002", "no numbers", "10.5 percent", "section 1234567890"]
    return [(i, "some words " + (f"password={code()}" if i % 3 == 0 else rng.choice(plain)) + " and more") for i in range(300)]


def test_learned_spans_add_credentials(spark, documents, tables, corpus):
    docs = documents(corpus + [(900 + i, t) for i, t in enumerate(ODD)])
    rows = {r.doc_id: r for r in private_data.document_private_data(spark, tables(documents=docs)).collect()}
    assert all((rows[i].n_secret == 1) == (i % 3 == 0) for i in range(300))
    for i, text in enumerate(ODD):
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
        assert rows[900 + i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_rare_credentials_are_learned(documents):
    rng = random.Random(10)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    rows = [(i, f"in {rng.randrange(1900, 2030)} there were {rng.randrange(500)} of them") for i in range(3000)]
    rows += [(5000 + i, f"use password={code()} here") for i in range(3)]
    model = private_data.fit_private_data(documents(rows))
    assert private_data.find_private(f"password={code()} since 1999", model) == [("secret", 9, 29)]


def test_tokens_of_all_documents_are_counted(documents):
    rows = [(i, f"number {1000 + i % 7}" + (" and token=ab12cd34ef" if i % 1000 == 0 else "")) for i in range(25_000)]
    counts = private_data.labelled_tokens(documents(rows)).groupBy("private").sum("n").collect()
    assert {r[0]: r[1] for r in counts} == {False: 25_000, True: 25}


def test_credentials_of_letters_alone(documents, corpus):
    rng = random.Random(11)
    phrase = lambda: "".join("".join(rng.choices("abcdefghij", k=6)).capitalize() for _ in range(3))
    rows = corpus + [(1000 + i, f"password={phrase()} and colour={rng.choice(['red', 'green', 'blue'])}") for i in range(60)]
    model = private_data.fit_private_data(documents(rows))
    assert private_data.find_private("password=CorrectHorseBattery", model) == [("secret", 9, 28)]
    assert private_data.find_private("colour=yellow", model) == []


def test_a_form_of_credentials_in_few_texts_is_learned(documents, corpus):
    rng = random.Random(12)
    phrase = lambda: "".join("".join(rng.choices("abcdefghij", k=6)).capitalize() for _ in range(3))
    ordinary = corpus + [(1000 + i, f"group={phrase()} and more") for i in range(100)]
    # Made-up credentials.  Wherever their texts are dealt to, the trees learn from them.
    texts = [f"password='{phrase()}' and more" for _ in range(240)]
    for part in range(4):
        rows = ordinary + [(2000 + i, t) for i, t in enumerate(texts) if zlib.crc32(t.encode()) % 4 == part]
        model = private_data.fit_private_data(documents(rows))
        assert private_data.find_private("password='CorrectHorseBattery'", model) == [("secret", 10, 29)]


def test_redaction_keeps_everything_else(documents, corpus):
    rows = [(i, t, "k", len(t)) for i, t in corpus] + [(None, "write to a.b@c.de now", "k", 0), (5, None, None, None)]
    got = private_data.redact_documents(documents(rows, "doc_id long, text string, spans string, n_chars long"))
    assert got.columns == ["doc_id", "text", "spans", "n_chars"]
    texts = {r.text: r.n_chars for r in got.collect()}
    assert texts["write to <EMAIL> now"] == 20 and None in texts
    assert texts["some words password=<SECRET> and more"] == 37


def test_no_documents(documents):
    assert private_data.redact_documents(documents([])).count() == 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    trees = fit_boosted_trees(x[:1500], y[:1500])
    assert ((trees.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
