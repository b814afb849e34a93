"""Perplexity under an interpolated modified Kneser-Ney bigram model.

Spark counts words and pairs of words (Chen and Goodman, 1998, give the
discounts).  The model lies in the shared folder as sorted arrays of 64-bit
hashes with their counts, cut into shards by the leading bits of the hash.
Workers map the shards into memory and look tokens up by binary search, so a
task holds only the pages it touches, however large the model is.

A pair's key is a hash of both full word hashes.  How many different words
follow or precede a word needs no list of them: every occurrence of a pair seen
n times adds one n-th, so each different pair adds one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import ascii_lower, saved, words
from aerolake.session import planned_size, scratch_dir

# Stands for the end of a document, and for what precedes its first word.
END = np.uint64(0x5D8C1A2B3E4F6071)
# Odd factors that mix the words of a pair (Steele et al., SplitMix64).
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BUFFER = 2_000_000
FOLLOWERS = ["one", "two", "more", "before"]
SHARD_BYTES = 16 << 20


def _tokens(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token hashes with an end per document, and the ends' places."""
    for batch in batches:
        lists = batch.column("hashes")
        flat, offsets = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy().astype(np.int64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
            part = offsets[first : last + 1]
            yield batch.column("doc_id")[first:last], np.insert(flat[part[0] : part[-1]], part[1:] - part[0], END), part[1:] - part[0] + np.arange(last - first)
            first = last


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it."""
    mixed = np.concatenate([[END], tokens[:-1]]) * MIX[0]
    mixed = ((mixed ^ (mixed >> np.uint64(32))) + tokens) * MIX[1]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[2]
    return mixed ^ (mixed >> np.uint64(32))


def _summed(hashed: DataFrame, count: Callable, schema: str) -> DataFrame:
    """What ``count(tokens)`` gives for long stretches of each task's input.

    ``count`` is made anew in every task by calling it without tokens."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, parts, size = count(), [], 0
        for _, tokens, _ in _tokens(batches, BUFFER):
            parts.append(tokens)
            size += len(tokens)
            if size >= BUFFER:
                yield counted(np.concatenate(parts))
                parts, size = [], 0
        if parts:
            yield counted(np.concatenate(parts))

    return hashed.mapInArrow(stretches, schema)


def _count_pairs() -> Callable[[np.ndarray], pa.RecordBatch]:
    def counted(tokens: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(_pairs(tokens), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    return counted


def _count_words(pairs: Shards) -> Callable[[], Callable[[np.ndarray], pa.RecordBatch]]:
    """Per word: occurrences, followers seen once, twice and more often, and
    different words before it, the last four as sums of shares."""

    def start() -> Callable[[np.ndarray], pa.RecordBatch]:
        times_of = Lookup(pairs)

        def counted(tokens: np.ndarray) -> pa.RecordBatch:
            found, at = np.unique(tokens, return_inverse=True)
            (times,) = times_of(_pairs(tokens))
            # The last token is an end, which also precedes the first one.
            share, before = 1.0 / times, np.roll(at, 1)
            total = lambda places, weights=None: np.bincount(places, weights, minlength=len(found))
            columns = [total(at).astype(np.int64), *(total(before, share * m) for m in (times == 1, times == 2, times > 2)), total(at, share)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (found.view(np.int64), *columns)], ["key", "n", *FOLLOWERS])

        return counted

    return start


def write_shards(rows: DataFrame, folder: str, bits: int, columns: dict[str, str], summary: Callable, schema: str) -> DataFrame:
    """Write ``key`` and ``columns`` as one sorted file per leading ``bits`` of
    the key, equal keys summed; returns ``summary(shard, path, keys, values)`` of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        values = [np.add.reduceat(table.column(c).to_numpy()[order], firsts).astype(t) for c, t in columns.items()]
        keys = keys[firsts]
        shards = (keys >> np.uint64(64 - bits)).astype(np.int64)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        cuts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            name = f"{shards[a]:06d}-{uuid.uuid4().hex[:8]}"
            with store.open_output_stream(f"{root}/{name}") as out:
                for part in (keys[a:b], *(v[a:b] for v in values)):
                    out.write(part.tobytes())
            yield from summary(int(shards[a]), f"{folder}/{name}", keys[a:b], [v[a:b] for v in values])

    # One shard per task: a task sorts its rows in memory.
    shard = F.shiftrightunsigned("key", 64 - bits).cast("int")
    return rows.repartitionById(1 << bits, shard).select("key", *columns).mapInArrow(write, schema)


def _rows(schema: list[tuple[str, pa.DataType]], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)], [n for n, _ in schema])


@dataclass(frozen=True)
class Shards:
    """Sorted arrays of one table: path and length per shard, value types."""

    bits: int
    files: dict[int, tuple[str, int]]
    types: tuple[str, ...]


class Lookup:
    """Memory-mapped shards; unknown keys have the value 0."""

    def __init__(self, shards: Shards):
        self.shards, self.open = shards, {}

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.open:
            path, n = self.shards.files[shard]
            data, at, arrays = _mapped(path), 0, []
            for kind in ("<u8", *self.shards.types):
                size = n * np.dtype(kind).itemsize
                arrays.append(data[at : at + size].view(kind))
                at += size
            self.open[shard] = arrays
        return self.open[shard]

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        wanted, back = np.unique(keys, return_inverse=True)
        found = [np.zeros(len(wanted), t) for t in self.shards.types]
        if not len(wanted):
            return found
        shards = (wanted >> np.uint64(64 - self.shards.bits)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if int(shards[a]) in self.shards.files:
                known, *values = self._arrays(int(shards[a]))
                at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                hit = known[at] == wanted[a:b]
                for out, value in zip(found, values, strict=True):
                    out[a:b][hit] = value[at[hit]]
        return [v[back] for v in found]


def _mapped(path: str) -> np.ndarray:
    """A file as mapped bytes; one from a remote store is copied first and
    leaves the worker's disk with the mapping."""
    store, place = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(place, np.uint8, "r")
    with store.open_input_stream(place) as source, tempfile.TemporaryFile() as copy:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")


def discounts(counts: list[int]) -> list[float]:
    """What counts of 1, 2 and more lose, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(c, 1) for c in counts)
    y = n1 / (n1 + 2 * n2)
    return [float(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


@dataclass(frozen=True)
class LanguageModel:
    words: Shards  # count, back-off weight and lower-order probability per word
    pairs: Shards
    discount: tuple[float, ...]
    tokens: int
    vocabulary: int
    unknown: float


def hashed_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.transform(words(ascii_lower(F.col("text"))), lambda w: F.xxhash64(w)).alias("hashes"))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count all of ``docs`` and write the model to the shared folder."""
    spark, hashed = docs.sparkSession, hashed_words(docs)
    # Rows that come from no file have no planned size; 256 shards suit them.
    size = planned_size(docs)
    bits = max(1, int(np.ceil(np.log2(max(2, size / SHARD_BYTES))))) if size < 1 << 60 else 8
    listed = [("shard", pa.int64()), ("path", pa.string()), ("n", pa.int64())]
    counted = [*listed, ("times", pa.list_(pa.int64()))]

    def pair_file(shard: int, path: str, keys: np.ndarray, values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield _rows(counted, [shard], [path], [len(keys)], [[int((values[0] == k).sum()) for k in (1, 2, 3, 4)]])

    files = write_shards(
        _summed(hashed, _count_pairs, "key long, n long"), scratch_dir(spark, "pairs"), bits, {"n": "<u4"}, pair_file,
        "shard long, path string, n long, times array<long>",
    ).collect()
    pairs = Shards(bits, {f.shard: (f.path, f.n) for f in files}, ("<u4",))
    words_seen = _summed(hashed, _count_words(pairs), "key long, n long, one double, two double, more double, before double")
    table = saved(
        words_seen.groupBy("key").agg(F.sum("n").alias("n"), *(F.round(F.sum(c)).cast("long").alias(c) for c in FOLLOWERS)), "words"
    )
    total = table.agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("vocabulary"), F.sum("before").alias("before"),
        *(F.count_if(F.col("before") == k).alias(f"n{k}") for k in (1, 2, 3, 4)), F.count_if(F.col("before") > 2).alias("more"),
    ).first()
    vocabulary, before = total.vocabulary, max(total.before or 0, 1)
    upper = discounts([sum(f.times[k] for f in files) for k in range(4)])
    lower = discounts([total[f"n{k}"] for k in (1, 2, 3, 4)])
    spare = sum(d * n for d, n in zip(lower, (total.n1, total.n2, total.more), strict=True)) / before
    unknown = spare / (vocabulary + 1) if vocabulary else 1.0
    lost = F.when(F.col("before") == 1, lower[0]).when(F.col("before") == 2, lower[1]).when(F.col("before") > 2, lower[2]).otherwise(0.0)
    weighted = table.select(
        "key", "n", ((upper[0] * F.col("one") + upper[1] * F.col("two") + upper[2] * F.col("more")) / F.col("n")).alias("backoff"),
        ((F.col("before") - lost) / before + unknown).alias("alone"),
    )
    word_files = write_shards(
        weighted, scratch_dir(spark, "words"), bits, {"n": "<u8", "backoff": "<f4", "alone": "<f8"},
        lambda shard, path, keys, _: [_rows(listed, [shard], [path], [len(keys)])], "shard long, path string, n long",
    ).collect()
    single = Shards(bits, {f.shard: (f.path, f.n) for f in word_files}, ("<u8", "<f4", "<f8"))
    return LanguageModel(single, pairs, tuple(upper), total.tokens or 0, vocabulary, unknown)


def scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    ``score`` is the log10 probability of the text with its end under the
    model, ``base_score`` that under add-one word frequencies.  NULL and empty
    texts consist of their end alone.
    """
    names = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, pairs_of, loss = Lookup(model.words), Lookup(model.pairs), np.array([0.0, *model.discount])
        for ids, tokens, ends in _tokens(batches, BUFFER // 4):
            count, backoff, alone = words_of(tokens)
            (together,) = pairs_of(_pairs(tokens))
            (start,), (start_backoff,), _ = words_of(np.array([END]))
            before = np.concatenate([[start], count[:-1]]).astype(float)
            spare = np.where(before > 0, np.concatenate([[start_backoff], backoff[:-1]]), 1.0)
            single = np.where(count > 0, alone, model.unknown)
            p = np.maximum(together - loss[np.minimum(together, 3)], 0) / np.maximum(before, 1) + spare * single
            starts = np.concatenate([[0], ends[:-1] + 1])
            base = np.log10((count + 1.0) / (model.tokens + model.vocabulary + 1))
            yield _rows(names, ids, ends - starts + 1, np.add.reduceat((count > 0).astype(np.int64), starts),
                        np.add.reduceat(base, starts), np.add.reduceat(np.log10(p), starts))

    return hashed_words(docs).mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
