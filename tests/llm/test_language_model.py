"""Scores against a dictionary model of the same formulas, and held-out text."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolake.llm import language_model


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_scores(rows):
    train = [tokens(t) for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    single = Counter(w for ts in train for w in ts)
    pair = Counter((a, b) for ts in train for a, b in zip([None, *ts], ts))
    n, v = sum(single.values()), len(single)
    before, after = Counter(b for _, b in pair), defaultdict(Counter)
    for (a, _), c in pair.items():
        after[a][min(c, 3)] += 1
    upper = language_model.discounts([sum(c == k for c in pair.values()) for k in (1, 2, 3, 4)])
    lower = language_model.discounts([sum(c == k for c in before.values()) for k in (1, 2, 3, 4)])
    total = sum(before.values())
    unknown = sum(lower[min(c, 3) - 1] for c in before.values()) / total / (v + 1)
    alone = lambda w: (before[w] - lower[min(before[w], 3) - 1]) / total + unknown if w in single else unknown

    def chance(a, b):
        if a not in single:
            return alone(b)
        c = pair[a, b]
        spare = sum(upper[k - 1] * m for k, m in after[a].items()) / single[a]
        return (c - upper[min(c, 3) - 1] if c else 0) / single[a] + spare * alone(b)

    assert sum(chance("w1", w) for w in single) + chance("w1", "unseen") == pytest.approx(1)
    out = {}
    for i, t in rows:
        ts = tokens(t)
        out[i] = (len(ts), sum(w in single for w in ts), n, sum(math.log10((single[w] + 1) / (n + v + 1)) for w in ts),
                  sum(math.log10(chance(a, b)) for a, b in zip([None, *ts], ts)))
    return out


def test_scores_equal_dictionary_model(spark, documents, tables):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        ws = [rng.randrange(40)]
        while rng.random() < 0.97:
            ws.append((ws[-1] * 7 + rng.choice([0, 1, 2])) % 40 if rng.random() < 0.8 else rng.randrange(500))
        rows.append((i, " ".join(rng.choice(["w", "W"]) + str(w) for w in ws)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "w1 " * 30_000), (904, "É é new")]
    got = {r.doc_id: r for r in language_model.document_scores(spark, tables(documents=documents(rows))).collect()}
    for i, (n, known, total, base, score) in plain_scores(rows).items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=1e-5)
    held_out = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert len(held_out) > 30 and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_no_training_text(documents):
    model = language_model.fit_language_model(documents([]))
    got = language_model.scores(documents([(None, "a b"), (1, None), (1, None)]), model).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3] and all(r.score <= 0 for r in got)


def test_words_that_share_half_a_hash_stay_apart():
    low, high = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)
    a = np.uint64(0x0123456789ABCDEF)
    alike = [a, a ^ np.uint64(1), (a & high) | np.uint64(7), (a & low) | (np.uint64(7) << np.uint64(32))]
    keys = {int(language_model._pairs(np.array([x, y]))[1]) for x in alike for y in alike}
    assert len(keys) == len(alike) ** 2
