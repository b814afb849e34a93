"""Alignments against a byte-by-byte comparison with the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolake.llm import token_alignment as ta


def plain_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = (os.path.join(folder, name) for name in (ta.BYTE_PAIRS, ta.PIECES))
    whole, pieces, tables = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b), (ta.byte_pair_bytes(a), ta.piece_bytes(b))
    whole.encode_special_tokens = True

    def tokens(text):
        if not text:
            return [], []
        sides = []
        for ids, table in zip((whole.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)), tables, strict=True):
            if b"".join(table[i] for i in ids) != f" {text}".encode():
                return [], []
            side, at = [], 0
            for i in ids:
                side.append((i, at, at + len(table[i])))
                at += len(table[i])
            sides.append(side)
        return sides

    return tokens


def plain_results(texts):
    tokens, rows, counts = plain_tokens(), [], Counter()
    for text in texts:
        a, b = tokens(text)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        counts.update(set(links))
        cuts = [0, *sorted({e for _, _, e in a} & {e for _, _, e in b})]
        inside = lambda side, s, e: ",".join(str(i) for i, t, f in side if s <= t and f <= e)
        rows.append((a, b, links, [f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip(cuts[:-1], cuts[1:], strict=True)]))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, links, groups in rows
    ]


def test_equals_a_plain_comparison(documents, tables, spark):
    rng = random.Random(5)
    parts = ["the", "unbelievable", " ", "  ", "\n", "\t", "é", "ﬁ", "漢字", "😀", "1234567", "<|endoftext|>", "<s>", "don't", "x=y;", "\x00", "▁", "Straße", " ", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    texts += [None, "", " ", "  a", "a ", "▁", "漢" * 500, "a b " * 300, "the", "the", "zebra crossing"]
    frame = documents([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = ta.document_alignment(spark, tables(documents=frame)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain_results(texts)
    assert sum(r.n_a > 0 for r in got) > 150 and sum(r.n_a == 0 for r in got) > 10


def test_no_documents_and_rows_without_ids(documents):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_PAIRS, ta.PIECES)]
    assert ta.with_link_counts(ta.aligned_tokens(documents([]), *paths)).count() == 0
    rows = ta.with_link_counts(ta.aligned_tokens(documents([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]), *paths)).collect()
    assert sorted((r.doc_id or 0, r.n_groups, r.count_sum) for r in rows) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
