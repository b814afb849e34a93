"""Ids of divided texts equal the library's ids of the whole text."""

import os
import random

import numpy as np
import pytest

from aerolake.llm import pieces, word_codes


def odd_texts():
    rng = random.Random(3)
    random_texts = ["".join(rng.choices("  ab's'tre\n\t\r\x1c\x85\xa0　é▁1.!<|endoftext|>😀", k=rng.randrange(40))) for _ in range(600)]
    long = " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(20_000))
    return ["", " ", "  ", "a", " a", "a ", "a  b", "x" * 5000, long, long.replace(" ", "\n"), *random_texts]


def test_word_codes_equal_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    codes = word_codes.byte_pair_codes(path)
    codes.max_words = 500
    for text in odd_texts():
        assert codes(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk", [7, 1000, 1_000_000])
def test_chunks_equal_whole_texts(documents, chunk):
    from sentencepiece import SentencePieceProcessor

    whole, texts = SentencePieceProcessor(model_file=pieces.model_path()), odd_texts()
    coded = pieces.with_piece_ids(documents(list(enumerate(texts))), pieces.model_path(), chunk).collect()
    decode = pieces.piece_decoder(pieces.model_path())
    for i, text in enumerate(texts):
        parts = sorted((r for r in coded if r.doc_id == i), key=lambda r: r.chunk)
        assert [x for r in parts for x in r.ids] == whole.encode(text)
        assert "".join(decode(np.array(r.ids, int), r.chunk) for r in parts) == text.replace("▁", " ")
        assert all(r.round_trip for r in parts) == ("▁" not in text)
    assert chunk > 1000 or len(coded) > len(texts)


def test_null_repeated_and_no_documents(documents):
    rows = [(1, None, "x"), (None, "a b", "y"), (1, "a b", "z"), (1, "a b", "z")]
    got = pieces.encoded_documents(documents(rows, "doc_id long, text string, ids string")).collect()
    assert sorted(r.n_tokens for r in got) == [0, 2, 2, 2] and all(r.round_trip for r in got)
    assert pieces.encoded_documents(documents([])).count() == 0
