"""Token ids of a corpus in files that answer questions without unpacking.

Every shard is one file holding a wavelet matrix (Claude and Navarro, 2012):
one plane of bits per binary digit of the ids, tokens regrouped by that digit
before the next plane, and running counts per block.  From the mapped file a
reader gets any token, the number of times an id occurs before a position, or
the places of an id, touching a few bytes per plane.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.text import saved
from aerolake.llm.word_codes import byte_pair_codes
from aerolake.session import scratch_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"TOKENWM1"
HEADER = "<8sQQI4x"
BLOCK = 512
NO_ID = np.iinfo(np.int64).min


class WaveletMatrix:
    """Bit planes from the highest digit down, with ones counted per block."""

    def __init__(self, n: int, planes: list[np.ndarray], ones: list[np.ndarray], zeros: list[int]):
        self.n, self.planes, self.ones, self.zeros = n, planes, ones, zeros

    @classmethod
    def of(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes, ones, zeros, blocks = [], [], [], len(ids) // BLOCK + 1
        for shift in range(levels - 1, -1, -1):
            digit = (ids >> ids.dtype.type(shift)) & ids.dtype.type(1) != 0
            padded = np.zeros(blocks * BLOCK, bool)
            padded[: len(ids)] = digit
            planes.append(np.packbits(padded))
            counts = np.add.reduce(padded.reshape(blocks, BLOCK), axis=1, dtype=np.uint32)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            low = ids[~digit]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[digit]])
        return cls(len(ids), planes, ones, zeros)

    def all(self) -> np.ndarray:
        """Every id in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            digit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            earlier = np.empty_like(ids)
            earlier[~digit] = ids[: self.zeros[level]]
            earlier[digit] = ids[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            ids = earlier
        return ids

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` on one plane."""
        block = place // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (place + 7) // 8], count=place - block * BLOCK)
        return int(self.ones[level][block]) + int(bits.sum())

    def _select(self, level: int, digit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) bit equal to ``digit`` on one plane."""
        ones = self.ones[level].astype(np.int64)
        before = ones if digit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == digit)[k - int(before[block])])

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            digit = int(plane[place // 8]) >> (7 - place % 8) & 1
            rank = self._rank(level, place)
            place = self.zeros[level] + rank if digit else place - rank
            value = 2 * value + digit
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``stop`` lie after the last plane."""
        start, levels = 0, len(self.planes)
        for level in range(levels):
            a, b = self._rank(level, start), self._rank(level, stop)
            high = value >> (levels - 1 - level) & 1
            start, stop = (self.zeros[level] + a, self.zeros[level] + b) if high else (start - a, stop - b)
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """How often ``value`` occurs before ``stop``."""
        start, end = self._range(value, self.n if stop is None else stop)
        return end - start

    def places(self, value: int) -> Iterator[int]:
        """Every place of ``value``, in order."""
        start, stop = self._range(value, self.n)
        for place in range(start, stop):
            for level in range(len(self.planes) - 1, -1, -1):
                digit = value >> (len(self.planes) - 1 - level) & 1
                place = self._select(level, digit, place - self.zeros[level] * digit)
            yield place


def to_bytes(matrix: WaveletMatrix, doc_ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """A shard: header, document ids and ends, then zeros, counts and bits per plane."""
    yield struct.pack(HEADER, MAGIC, matrix.n, len(doc_ids), len(matrix.planes))
    yield doc_ids.astype("<i8").tobytes()
    yield ends.astype("<u8").tobytes()
    for plane, ones, zeros in zip(matrix.planes, matrix.ones, matrix.zeros, strict=True):
        yield struct.pack("<Q", zeros) + ones.tobytes() + plane.tobytes()


def from_buffer(buffer) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix, document ids and ends of a shard, as views of ``buffer``."""
    magic, n, docs, levels = struct.unpack_from(HEADER, buffer)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    at = struct.calcsize(HEADER)

    def take(dtype: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(buffer, dtype, count, at)
        at += part.nbytes
        return part

    doc_ids, ends, blocks = take("<i8", docs), take("<u8", docs), n // BLOCK + 1
    planes, ones, zeros = [], [], []
    for _ in range(levels):
        zeros.append(int(take("<u8", 1)[0]))
        ones.append(take("<u4", blocks + 1))
        planes.append(take("u1", blocks * BLOCK // 8))
    return WaveletMatrix(n, planes, ones, zeros), doc_ids, ends


def write_shards(docs: DataFrame, folder: str, tokenizer: str, shard_tokens: int = 8_000_000) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into shard files under ``folder``.

    Returns ``path``, ``start`` (ids in all shards before it) and ``n`` per
    shard.  Documents lie in ascending order of their id, NULL first, and each
    ends with ``END_ID``; a NULL text is empty.  ``folder`` must be one that
    every executor reaches.  A task that runs twice writes under a name of its
    own, and only the files of the attempt that counted are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, part, number = byte_pair_codes(tokenizer, np.uint16), TaskContext.get().partitionId(), 0
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        ids, names, size = [], [], 0

        def close() -> pd.DataFrame:
            nonlocal ids, names, size, number
            path = f"part-{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tokens"
            matrix = WaveletMatrix.of(np.concatenate(ids), 16)
            with store.open_output_stream(f"{root}/{path}") as out:
                for piece in to_bytes(matrix, np.array(names, np.int64), np.cumsum([len(x) for x in ids])):
                    out.write(piece)
            row = pd.DataFrame({"part": [part], "number": [number], "path": [f"{folder}/{path}"], "n": [size]})
            ids, names, size, number = [], [], 0, number + 1
            return row

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64").fillna(NO_ID), batch["text"], strict=True):
                ids.append(np.append(codes(text or ""), np.uint16(END_ID)))
                names.append(doc_id)
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield close()
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = saved(ordered.mapInPandas(write, "part int, number int, path string, n long"), "token-shards")
    # A few numbers per shard, so one task may add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n")


def read_documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    matrix, doc_ids, ends = from_buffer(source.read_buffer())
                    ids = memoryview(matrix.all().astype("<u4")).cast("B")
                    stops = ends.astype(np.int64)
                    starts = np.concatenate([[0], stops[:-1]])
                    yield pd.DataFrame({
                        "doc_id": pd.Series(doc_ids, dtype="Int64").mask(doc_ids == NO_ID),
                        "start": starts + start, "n_tokens": stops - starts,
                        "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, stops, strict=True)],
                    })

    # One shard per task: each is a file of its own size.
    tasks = max(1, shards.count())
    return shards.repartition(tasks).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into shards and read its place and ids back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_dir(spark, "tokens")
    return read_documents(write_shards(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
