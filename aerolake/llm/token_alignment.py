"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so their tokens are intervals.  All
intervals of both sides are sorted by start; where one starts at or after the
furthest end so far, both sides end and a new group begins.  Tokens are linked
where their intervals overlap, which only happens inside a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.language_model import Lookup, Shards, write_shards
from aerolake.llm.text import saved
from aerolake.llm.word_codes import byte_pair_codes, piece_codes
from aerolake.session import scratch_dir

BYTE_PAIRS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A linked pair of ids is one number: the first tokenizer's id times this, plus the second's.
SECOND_IDS = 1 << 15
PAIR_BITS = 31
SHARD_BITS = 8
# Documents are aligned together up to this many tokens.
TOKENS = 1 << 19
ROWS = 1000


def byte_pair_bytes(path: str) -> list[bytes]:
    """What each id of a byte-level tokenizer file stands for.

    Printable Latin-1 characters stand for their own byte, those from U+0100
    on for the other bytes in order.
    """
    from tokenizers import Tokenizer

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = sorted(Tokenizer.from_file(path).get_vocab().items(), key=lambda item: item[1])
    return [bytes(byte[c] for c in token) for token, _ in tokens]


def piece_bytes(path: str) -> list[bytes]:
    """What each id of a SentencePiece model stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    text = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return [b"" if model.is_control(i) or model.is_unknown(i) else text(i) for i in range(model.get_piece_size())]


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from the ends of two rows of adjoining tokens."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])[: len(ends)]
    order = np.lexsort((starts,))
    furthest = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(ends), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= furthest[:-1])
    return groups[: len(ends_a)], groups[len(ends_a) :]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte."""
    starts_a, starts_b = (np.concatenate([[0], e[:-1]])[: len(e)] for e in (ends_a, ends_b))
    first = np.searchsorted(ends_b, starts_a, side="right")
    n = np.searchsorted(starts_b, ends_a, side="left") - first
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


class Aligner:
    """Aligns the tokens of texts; each text is encoded with a space before it."""

    def __init__(self, byte_pairs: str, pieces: str):
        self.codes = byte_pair_codes(byte_pairs), piece_codes(pieces)
        self.bytes = byte_pair_bytes(byte_pairs), piece_bytes(pieces)
        self.lengths = [np.array([len(b) for b in table]) for table in self.bytes]
        self.ids = max(map(len, self.bytes))
        self.written = [f"{i}{mark}" for mark in (",", "|", ";", "\n") for i in range(self.ids)]

    def encode(self, text: str | None) -> list[np.ndarray]:
        """The ids of both tokenizers; none if either does not keep the text's bytes."""
        if text:
            text = f" {text}"
            ids, raw = [codes(text).astype(np.int64) for codes in self.codes], text.encode()
            if all(b"".join([table[i] for i in part.tolist()]) == raw for part, table in zip(ids, self.bytes, strict=True)):
                return ids
        return [np.zeros(0, np.int64)] * 2

    def align(self, texts: list[list[np.ndarray]]) -> dict[str, pa.Array]:
        """Columns for encoded texts, which are aligned as one long text."""
        a, b = (np.concatenate([t[side] for t in texts]) for side in (0, 1))
        sizes = np.array([[len(t[0]), len(t[1])] for t in texts])
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        group_a, group_b = groups_of(ends_a, ends_b)
        at_a, at_b = overlaps(ends_a, ends_b)
        text_of = np.repeat(np.arange(len(texts)), sizes[:, 0])
        links, times = np.unique((text_of[at_a] << PAIR_BITS) | (a[at_a] * SECOND_IDS + b[at_b]), return_counts=True)
        cuts = np.searchsorted(links >> PAIR_BITS, np.arange(len(texts) + 1))
        # A group that holds tokens of a text holds tokens of no other.
        first = np.concatenate([[True], group_a[1:] != group_a[:-1]])[: len(a)]
        listed = lambda values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values.astype(np.int32)))
        per_text = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
        return {
            "n_a": pa.array(sizes[:, 0]), "n_b": pa.array(sizes[:, 1]),
            "n_groups": pa.array(per_text(text_of[first])), "n_links": pa.array(per_text(text_of[at_a])),
            "groups": pa.array(self._written(a, b, 2 * group_a, 2 * group_b + 1, sizes)),
            "pairs": listed(links & ((1 << PAIR_BITS) - 1)), "times": listed(times),
        }

    def _written(self, a: np.ndarray, b: np.ndarray, side_a: np.ndarray, side_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sides = np.concatenate([side_a, side_b])
        order = np.argsort(sides, kind="stable")
        sides, ids = sides[order], np.concatenate([a, b])[order]
        # What follows a token: more of its side, the group's other side, or the next group.
        marks = np.where(sides[1:] == sides[:-1], 0, np.where(sides[1:] >> 1 == sides[:-1] >> 1, 1, 2))
        marks = np.append(marks, 2)[: len(ids)]
        filled = sizes.sum(axis=1) > 0
        marks[np.cumsum(sizes.sum(axis=1))[filled] - 1] = 3
        lines = iter("".join([self.written[i] for i in (marks * self.ids + ids).tolist()]).split("\n"))
        return [next(lines) if some else "" for some in filled]


def aligned_tokens(docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """``doc_id``, token, group and link counts, ``groups`` and the linked id
    ``pairs`` with how many ``times`` each is linked, per row of ``docs``.

    Texts that are NULL or empty, or whose bytes a tokenizer changes, have no
    tokens.  Repeated rows give repeated results; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_pairs, pieces)

        def rows(ids: list, texts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), **aligner.align(texts)})

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                texts.append(aligner.encode(text.as_py()))
                size += len(texts[-1][0])
                if size > TOKENS:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield rows(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the documents ``n`` that link it, and whether it is its first id's ``best``."""
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    first = F.floor(F.col("pair") / SECOND_IDS).alias("first")
    # One row per id of the first tokenizer, at most its vocabulary.
    most = F.broadcast(counts.groupBy(first).agg(F.max("n").alias("most")))
    return counts.withColumn("first", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is the first id's most
    common one, and ``count_sum``, the pairs' document counts over all links.

    The counts lie in the shared folder as sorted arrays, which workers map
    into memory: they grow with the corpus.
    """
    spare = 64 - PAIR_BITS
    keyed = pair_counts(aligned).select(F.shiftleft(F.col("pair").cast("long"), spare).alias("key"), "n", F.col("best").cast("long").alias("best"))
    types = {"n": "<u8", "best": "<u1"}
    one = lambda shard, path, keys, _: [pa.RecordBatch.from_pydict({"shard": pa.array([shard]), "path": pa.array([path]), "n": pa.array([len(keys)])})]
    files = write_shards(keyed, scratch_dir(aligned.sparkSession, "pairs"), SHARD_BITS, types, one, "shard long, path string, n long").collect()
    shards = Shards(SHARD_BITS, {f.shard: (f.path, f.n) for f in files}, tuple(types.values()))
    plain = [c for c in aligned.columns if c not in ("pairs", "times")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Lookup(shards)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                pairs, times = (batch.column(c).flatten().to_numpy().astype(np.uint64) for c in ("pairs", "times"))
                n, best = find(pairs << np.uint64(spare))
                cuts = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())]).astype(int)
                sums = [np.diff(np.concatenate([[0], np.cumsum(times * v)]).astype(np.int64)[cuts]) for v in (best, n)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in plain), *map(pa.array, sums)], [*plain, "n_best", "count_sum"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*plain).schema)
    return aligned.mapInArrow(count, f"{kinds}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Alignment of every document's byte-pair tokens and SentencePiece tokens.

    ``folder`` holds the tokenizer files, by default the one ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, BYTE_PAIRS), os.path.join(folder, PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = with_link_counts(saved(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "alignments"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
