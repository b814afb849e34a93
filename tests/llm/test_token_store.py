"""Wavelet matrices against plain arrays, and stored documents against the tokenizer."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from aerolake.llm import token_store
from aerolake.llm.token_store import WaveletMatrix


def test_matrix_answers_like_an_array():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = rng.choice([0, 1, 2, 7, 300, 65_535, 50_256], n).astype(np.uint16)
        data = b"".join(token_store.to_bytes(WaveletMatrix.of(ids, 16), np.array([5]), np.array([n])))
        matrix, doc_ids, ends = token_store.from_buffer(data)
        assert matrix.all().tolist() == ids.tolist() and doc_ids.tolist() == [5] and ends.tolist() == [n]
        for i in rng.integers(0, n, 40) if n else []:
            assert matrix[int(i)] == ids[i]
        for value in (0, 2, 300, 65_535, 9):
            assert matrix.count(value) == (ids == value).sum() and matrix.count(value, n // 2) == (ids[: n // 2] == value).sum()
            assert list(matrix.places(value)) == np.flatnonzero(ids == value).tolist()


def test_documents_come_back_in_order(spark, documents, tables, tmp_path):
    rng = random.Random(5)
    texts = {i: " ".join("".join(rng.choices("abcde é", k=5)) for _ in range(rng.randrange(60))) for i in rng.sample(range(10_000), 300)}
    texts |= {10_001: None, 10_002: "", 10_003: "<|endoftext|>", 10_004: "word " * 40_000}
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER))
    whole.encode_special_tokens = True
    expected, start = {}, 0
    for i in sorted(texts):
        ids = [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    docs = documents(list(texts.items()))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.document_tokens(spark, tables(documents=docs)).collect()}
    assert got == expected
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER)
    small = token_store.write_shards(docs, str(tmp_path / "shards"), path, shard_tokens=500)
    assert small.count() > 20
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.read_documents(small).collect()} == expected


def test_missing_and_repeated_ids(documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER)
    shards = token_store.write_shards(documents([(None, "a"), (3, "a"), (3, "a b"), (None, None)]), str(tmp_path / "a"), path)
    got = token_store.read_documents(shards).collect()
    assert sorted(r.n_tokens for r in got) == [1, 2, 2, 3] and [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [None, None, 3, 3]
    assert token_store.read_documents(token_store.write_shards(documents([]), str(tmp_path / "b"), path)).count() == 0
