"""Removing long passages that occur more than once in a corpus.

The corpus is a De Bruijn graph whose edges are word k-mers.  To compact it
without shuffling every k-mer, each window of ``window`` words is filed under
its smallest k-mer; consecutive windows with the same one form a path that
cannot branch there, and a path is a single row (Chikhi, Limasset and
Medvedev, "Compacting de Bruijn graphs from sequencing data", 2016).  Equal
windows share their smallest k-mer, so:

* a k-mer that files one path only has nothing repeated (most of the corpus);
* paths that occur several times in full are repeated in full;
* what is left, the paths around the ends of repeated passages, is compared
  window by window.

The source coordinates of the paths and windows found lead back to the
documents, where the words they cover are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.text import GAP_CHARACTERS, saved, words
from aerolake.operators.enrich import sized_broadcast

WINDOW = 35
KMER = 8
WORD = re.compile(f"[^{re.escape(GAP_CHARACTERS)}]+")
# Up to this many paths (about 32 bytes each) go to every task; more are joined by shuffle.
MAX_BROADCAST_PATHS = 1_000_000
# Odd multipliers of the polynomial hashes over word hashes.
KMER_BASE, PATH_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
PATHS = "kmer long, digest long, row long, start int, n int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def _rolling(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by doubling: the hash of 2n words
    is made from two hashes of n words."""
    b = np.uint64(base)
    out, done, power, covered = None, 0, hashes, 1
    while size:
        if size & 1:
            n = len(hashes) - done - covered + 1
            out = power[:n] if out is None else _mixed(out[:n] * b + power[done : done + n])
            done += covered
        size >>= 1
        if size:
            power = _mixed(power[:-covered] * b + power[covered:])
            covered *= 2
    return out


def _paths(hashes: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest k-mer, first window and number of windows of each path."""
    kmers = _rolling(hashes, k, KMER_BASE)
    # Order by hash, then by place: ties fall to the first k-mer, in every copy alike.
    key = (kmers & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(kmers), dtype=np.uint64)
    span, covered, smallest = window - k + 1, 1, key
    while covered * 2 <= span:
        smallest = np.minimum(smallest[:-covered], smallest[covered:])
        covered *= 2
    if covered < span:
        smallest = np.minimum(smallest[: len(key) - span + 1], smallest[span - covered :])
    at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return kmers[at[starts]], starts, np.diff(np.append(starts, len(at)))


class _Powers:
    """Powers of the path base and of its inverse, for documents of any length."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (self._table(b, 2 * n) for b in (PATH_BASE, pow(PATH_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        return np.cumprod(table, dtype=np.uint64)


def _path_digests(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, powers: _Powers) -> np.ndarray:
    """Polynomial hash of the words of each path, the same wherever it starts."""
    up, down = powers.upto(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes) * up, dtype=np.uint64)])
    return _mixed((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))


def _documents(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    lists = batch.column("hashes")
    flat = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = lists.offsets.to_numpy()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield flat[a:b]


def _hashed(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select("row", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"), *columns)


def paths(docs: DataFrame, window: int = WINDOW, k: int = KMER) -> DataFrame:
    """One row per compacted path: its k-mer, a digest of its words, and where
    it lies (``start`` in words, ``n`` windows)."""

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            found = []
            for row, hashes in zip(batch.column("row").to_pylist(), _documents(batch), strict=True):
                if len(hashes) >= window:
                    kmers, starts, n = _paths(hashes, window, k)
                    found.append((kmers, _path_digests(hashes, starts, n + window - 1, powers), np.full(len(n), row), starts, n))
            if found:
                kmers, digests, ids, starts, n = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kmers.view(np.int64)), pa.array(digests.view(np.int64)), pa.array(ids.astype(np.int64)),
                     pa.array(starts.astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["kmer", "digest", "row", "start", "n"],
                )

    return _hashed(docs).mapInArrow(compact, PATHS)


def _windows(docs: DataFrame, branching: DataFrame, window: int) -> DataFrame:
    """``kmer, digest, row, start`` of every window of the ``branching`` paths."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, hashes, listed in zip(batch.column("row").to_pylist(), _documents(batch),
                                              batch.column("paths").to_pylist(), strict=True):
                digests = _rolling(hashes, window, PATH_BASE).view(np.int64)
                for p in listed:
                    at = np.arange(p["start"], p["start"] + p["n"])
                    found.append((np.full(p["n"], p["kmer"]), digests[at], np.full(p["n"], row), at))
            if found:
                kmers, digests, ids, at = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kmers), pa.array(digests), pa.array(ids.astype(np.int64)), pa.array(at.astype(np.int32))],
                    ["kmer", "digest", "row", "start"],
                )

    # A document's paths together are never longer than the document.
    listed = branching.groupBy("row").agg(F.collect_list(F.struct("kmer", "start", "n")).alias("paths"))
    if sized_broadcast(branching, MAX_BROADCAST_PATHS)[1]:
        listed = F.broadcast(listed)
    return _hashed(docs.join(listed, "row"), "paths").mapInArrow(cut, "kmer long, digest long, row long, start int")


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose k-mer and digest occur again.

    Counts are combined before the shuffle.  They are saved so that the join
    shuffles both sides anew: only then can it split a passage that very many
    documents share.
    """
    often = rows.groupBy("kmer", "digest").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("kmer", "digest")
    often = saved(often, "repeated-digests")
    return rows.join(often, ["kmer", "digest"], "left_semi")


def repeated_spans(docs: DataFrame, window: int = WINDOW, k: int = KMER) -> DataFrame:
    """``row, start, stop`` (words, end exclusive) of stretches made of windows
    that also start elsewhere.  Stretches may overlap.  ``docs`` has ``row``
    and ``text``."""
    edges = saved(paths(docs, window, k), "paths")
    shared = edges.groupBy("kmer").agg(
        F.count(F.lit(1)).alias("c"), (F.min("digest") == F.max("digest")).alias("alike")
    ).where("c > 1").select("kmer", "alike")
    # Saved for the same reason as in _repeated.
    shared = saved(shared, "shared-kmers")
    shared = saved(edges.join(shared, "kmer"), "shared-paths")
    mixed = shared.where("NOT alike").drop("alike")
    # One path stands for all its copies; what they have in common with other paths shows in its windows.
    single = F.min(F.struct("row", "start", "n")).alias("at")
    branching = saved(mixed.groupBy("kmer", "digest").agg(single).select("kmer", "at.*"), "branching-paths")
    windows = saved(_windows(docs, branching, window), "windows")
    whole = shared.where("alike").drop("alike").unionByName(_repeated(mixed))
    return whole.select("row", "start", (F.col("start") + F.col("n") + (window - 1)).alias("stop")).unionByName(
        _repeated(windows).select("row", "start", (F.col("start") + window).alias("stop"))
    )


@F.pandas_udf(T.StructType().add("kept_text", T.StringType()).add("n_removed", T.LongType()))
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The words outside the spans, joined by one space."""
    kept_texts, removed = [], []
    for text, covered in zip(texts, spans, strict=True):
        if text is None:
            kept_texts.append(None)
            removed.append(0)
            continue
        found, kept, at = WORD.findall(text), [], 0
        for span in sorted((s["start"], s["stop"]) for s in covered):
            kept += found[at : span[0]]
            at = max(at, span[1])
        kept += found[at:]
        kept_texts.append(" ".join(kept))
        removed.append(len(found) - len(kept))
    return pd.DataFrame({"kept_text": kept_texts, "n_removed": removed})


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to every row of ``docs``.

    A word goes when it lies in a run of ``window`` words that also starts
    anywhere else in the corpus, in the same text too; every occurrence goes.
    The kept words are joined by one space.  A NULL or blank text has no
    words; a row given twice repeats itself.  Columns of ``docs`` with one of
    the new names are replaced.
    """
    added = ("kept_text", "n_words", "n_removed")
    keyed = docs.drop(*added).withColumn("__row", F.xxhash64(*(c for c in ("doc_id", "text") if c in docs.columns)))
    spans = repeated_spans(keyed.select(F.col("__row").alias("row"), "text"), window)
    listed = spans.groupBy(F.col("row").alias("__row")).agg(F.collect_list(F.struct("start", "stop")).alias("__spans"))
    found = words(F.col("text"))
    cut = (
        keyed.join(listed, "__row", "left")
        .withColumn("__cut", _without(F.when(F.col("__spans").isNotNull(), F.col("text")), F.col("__spans")))
        .withColumn("__words", found)
    )
    return cut.select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in added),
        F.coalesce("__cut.kept_text", F.array_join("__words", " ")).alias("kept_text"),
        F.size("__words").cast("long").alias("n_words"), F.col("__cut.n_removed").alias("n_removed"),
    )


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words kept and removed per document, with a digest of the kept text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
