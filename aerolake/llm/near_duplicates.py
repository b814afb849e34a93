"""Near-duplicate documents by circulant MinHash.

A document is its set of three-word shingles.  One random permutation
scatters the shingles over a circle; a second one, shifted by one place per
coordinate, gives all signature coordinates (Li and Li, "C-MinHash", 2022), so
a shingle contributes one contiguous slice of a table instead of one hash per
coordinate.  Documents that agree on a band of coordinates are candidates,
and every link is confirmed on the full sets.

Large groups are never compared pair by pair: equal sets are one node from the
start, and within a bucket each set is compared with the most central one.
Where separate components remain, sets meet through what sets them apart from
their group, which finds every link between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.text import ascii_lower, saved, words, workspace
from aerolake.operators.enrich import sized_broadcast
from aerolake.operators.graph import connected_components

Keep = Callable[[DataFrame, str], DataFrame]

CIRCLE = 1 << 21
# Sets of a group that decide about its core.
CORE_SAMPLE = 128


@dataclass(frozen=True)
class Linking:
    """``shingle`` words per shingle; two sets are linked when they share at
    least ``percent`` of their union.  With 20 bands of 4 coordinates a pair
    at 85 percent is missed with a probability below one in a million."""

    shingle: int = 3
    percent: int = 85
    bands: int = 20
    rows: int = 4
    seed: int = 20_220_607


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a document's word hashes, sorted; a shorter
    document is one shingle."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Signer:
    """The two permutations and the bands made from them."""

    def __init__(self, how: Linking):
        rng = np.random.default_rng(how.seed)
        coordinates = how.bands * how.rows
        self.how = how
        self.scatter = rng.permutation(CIRCLE).astype(np.uint32)
        circle = rng.permutation(CIRCLE).astype(np.uint32)
        closed = np.concatenate([circle, circle[:coordinates]])
        self.slices = np.lib.stride_tricks.sliding_window_view(closed, coordinates)

    def bands(self, shingles: np.ndarray) -> list[int]:
        """One 64-bit key per band."""
        places = self.scatter[shingles >> np.uint64(43)]
        blocks = [self.slices[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
        signature = np.min(blocks, axis=0).reshape(self.how.bands, self.how.rows)
        return [
            int.from_bytes(hashlib.blake2b(row.tobytes(), digest_size=8, salt=i.to_bytes(2, "big")).digest(), "big", signed=True)
            for i, row in enumerate(signature)
        ]


def word_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the hashes of the words, A-Z in lower case."""
    return docs.select("doc_id", F.transform(words(ascii_lower(F.col("text"))), lambda w: F.xxhash64(w)).alias("hashes"))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    lists = batch.column("hashes")
    flat = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = lists.offsets.to_numpy()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield shingle_set(flat[a:b], size)


def signatures(docs: DataFrame, how: Linking) -> DataFrame:
    """``doc_id``, set size, a digest of the set and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(how)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for s in _sets(batch, how.shingle):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                bands.append(signer.bands(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return word_hashes(docs).mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, how: Linking) -> DataFrame:
    """The shingle sets of the documents in ``ids`` (``doc_id``)."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in _sets(batch, how.shingle)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    wanted, _ = sized_broadcast(ids)
    chosen = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    # Rows that repeat an id are one document; a link of any of its texts is a link.
    return word_hashes(chosen).mapInArrow(shingle, "doc_id long, shingles array<long>")


def confirmed(docs: DataFrame, pairs: DataFrame, how: Linking) -> DataFrame:
    """The ``pairs`` (``src``, ``dst``) whose full sets are similar enough."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("src_set", "dst_set"))
    with workspace(docs.sparkSession, "confirmation") as keep:
        sets = keep(_full_sets(docs, ids, how), "shingle-sets")
        return saved(
            pairs.join(side("src"), "src").join(side("dst"), "dst")
            .where(100 * shared >= how.percent * (F.size("src_set") + F.size("dst_set") - shared))
            .select("src", "dst").distinct(), "links"
        )


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``weight`` for buckets of several sets.

    The weight of a set is the size of all its buckets together.  Among copies
    of one text the least changed ones have the most common bands, so weight
    finds the text in the middle, to which most others are linked.
    """
    members = sets.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(members.join(sizes, "bucket"), "shared-buckets")
    weights = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    return saved(shared.join(weights, "doc_id"), "buckets")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Every set of a bucket with the bucket's heaviest one."""
    centre = members.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
    return _ordered(members.join(centre.select("bucket", (-F.col("top.id")).alias("other")), "bucket").where("doc_id != other"))


def _mixed_sizes(members: DataFrame) -> DataFrame:
    """``bucket`` and ``n``, its sets, of buckets whose sets lie in different components."""
    sizes = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("n"))
    return sizes.where("a != b").select("bucket", "n")


def _all_pairs(members: DataFrame) -> DataFrame:
    other = members.select("bucket", F.col("doc_id").alias("other"), F.col("component").alias("other_component"))
    return _ordered(members.join(other, "bucket").where("component < other_component"))


def _cross_pairs(docs: DataFrame, members: DataFrame, components: DataFrame, how: Linking, all_up_to: int = 16) -> DataFrame:
    """Pairs that join every two components with a link inside a bucket.

    Buckets of at most ``all_up_to`` sets give all their pairs.  Larger ones
    that overlap form a group, and groups are divided without losing a link:
    each set is described by its differences from the group's core, the
    shingles of more than half of a sample of its sets.  Two linked sets without a common
    difference are both linked to the set nearest to the core.  All others
    meet again in a smaller group, that of a difference they share; as in a
    prefix filter, a few of each set's rarest differences are enough.
    """
    with workspace(docs.sparkSession, "division") as keep:
        return saved(_divided_pairs(docs, members, components, how, all_up_to, keep), "cross-pairs")


def _divided_pairs(docs: DataFrame, members: DataFrame, components: DataFrame, how: Linking, all_up_to: int, keep: Keep) -> DataFrame:
    labelled = members.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id")
    mixed = keep(labelled.select("bucket", "doc_id", "component").join(_mixed_sizes(labelled), "bucket"), "mixed-buckets")
    pairs, large = [_all_pairs(mixed.where(F.col("n") <= all_up_to))], mixed.where(F.col("n") > all_up_to)
    if large.isEmpty():
        return pairs[0]
    hubs = large.groupBy("bucket").agg(F.min("doc_id").alias("dst"))
    ids = keep(large.select("doc_id", "component").distinct(), "grouped-ids")
    groups = connected_components(ids.select(F.col("doc_id").alias("node")), large.join(hubs, "bucket").select(F.col("doc_id").alias("src"), "dst"))
    sets = _full_sets(docs, ids.select("doc_id"), how).select("doc_id", F.size("shingles").alias("size"), F.col("shingles").alias("apart"))
    large = ids.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("bucket")), "doc_id").join(sets, "doc_id")
    while not large.isEmpty():
        described, near, parts = _divided(keep(large.select("bucket", "doc_id", "component", "size", "apart"), "groups"), how, keep)
        parts = keep(parts.join(_mixed_sizes(parts), "bucket"), "divided-groups")
        pairs += [near, _all_pairs(parts.where(F.col("n") <= all_up_to))]
        large = parts.where(F.col("n") > all_up_to).join(described.drop("component"), ["whole", "doc_id"])
    return reduce(DataFrame.unionByName, pairs).distinct()


def _cores(members: DataFrame, keep: Keep) -> DataFrame:
    """``bucket``, its ``core`` and the ``frequent`` differences from it, rarer ones first.

    Both come from a sample of each group.  Any core gives the same links;
    one close to most sets leaves few differences.
    """
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = members.select("bucket", "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CORE_SAMPLE)
    picked = keep(picked.join(members.select("bucket", "doc_id", "apart"), ["bucket", "doc_id"]), "group-samples")
    sizes = picked.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    seen = picked.select("bucket", F.explode("apart").alias("shingle")).groupBy("bucket", "shingle").agg(F.count(F.lit(1)).alias("seen"))
    return keep(
        seen.join(sizes, "bucket").where("32 * seen > n").groupBy("bucket").agg(
            F.collect_list(F.when(F.expr("2 * seen > n"), F.col("shingle"))).alias("core"),
            F.array_sort(F.collect_list(F.when(
                F.expr("32 * least(seen, n - seen) > n"), F.struct(F.expr("least(seen, n - seen)").alias("times"), "shingle")
            ))).getField("shingle").alias("frequent"),
        ), "group-cores"
    )


def _divided(members: DataFrame, how: Linking, keep: Keep) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sets' differences from their group's core, pairs with the set nearest
    to it, and the smaller groups.

    ``members`` has a set's ``size`` and how it stands ``apart`` from the core
    before, at first from nothing.  With differences D, sets s and t are linked
    when ``excess(s) + excess(t)`` is at most ``2 * (100 + percent) * |D(s) & D(t)|``.
    """
    cores, _ = sized_broadcast(_cores(members, keep), max_rows=0)
    none = F.array().cast("array<bigint>")
    core, frequent = F.coalesce("core", none), F.coalesce("frequent", none)
    apart = F.concat(F.array_except("apart", core), F.array_except(core, "apart"))
    described = keep(
        members.join(cores, "bucket", "left").withColumn("apart", apart).select(
            "bucket", "doc_id", "component", "size",
            ((100 + how.percent) * F.size("apart") - (100 - how.percent) * F.col("size")).alias("excess"),
            F.concat(F.array_sort(F.array_except("apart", frequent)), F.array_intersect(frequent, "apart")).alias("apart"),
        ), "differences"
    )
    nearest, _ = sized_broadcast(described.groupBy("bucket").agg(F.min(F.struct("excess", "doc_id", "component")).alias("nearest")))
    both = described.join(nearest, "bucket")
    elsewhere = both.where("component != nearest.component")
    near = elsewhere.where("excess + nearest.excess <= 0").select("doc_id", F.col("nearest.doc_id").alias("other"))
    # Only links to other components are missing, so a set's bound is the least excess outside its own.
    # Most sets of a large component lie near the core and share little with the few outside it.
    second, _ = sized_broadcast(elsewhere.groupBy("bucket").agg(F.min("excess").alias("second")))
    both = both.join(second, "bucket").withColumn("rival", F.when(F.expr("component = nearest.component"), F.col("second")).otherwise(F.col("nearest.excess")))
    # A partner shares no more differences than it has, so one of a set far from the core lies far from it, too.
    far = F.col("excess") - F.ceil(F.lit(200 * (100 - how.percent) / how.percent) * F.col("size"))
    both = both.withColumn("rival", F.greatest("rival", far))
    shared = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("rival")) / (2 * (100 + how.percent)))).cast("int")
    prefix = F.slice("apart", 1, F.greatest(F.lit(0), F.size("apart") - shared + 1))
    parts = both.select(F.col("bucket").alias("whole"), "doc_id", "component", F.explode(prefix).alias("difference"))
    return (
        described.select(F.col("bucket").alias("whole"), "doc_id", "component", "size", "apart"), _ordered(near),
        parts.select(F.xxhash64("whole", "difference").alias("bucket"), "whole", "doc_id", "component"),
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("doc_id", "other").alias("src"), F.least("doc_id", "other").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame, how: Linking = Linking()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs``.

    ``component_id`` is the smallest document reachable over links; that
    document is ``kept``.  Documents without words, and rows without an id,
    are linked with nothing and kept.
    """
    signed = saved(signatures(docs, how), "signatures")
    sets = saved(
        signed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
        .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("first_id")), "distinct-sets"
    )
    members = _buckets(sets)
    nodes = members.select(F.col("doc_id").alias("node")).distinct()
    links = confirmed(docs, _central_pairs(members), how)
    components = saved(connected_components(nodes, links), "components")
    more = confirmed(docs, _cross_pairs(docs, members, components, how), how)
    if not more.isEmpty():
        components = connected_components(nodes, links.unionByName(more))
    groups = sets.join(components, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 percent of three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame, how: Linking = Linking(shingle=5, percent=80, bands=24)) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest id.

    By default documents are linked at 80 percent of their five-word shingles.
    Rows that repeat an id are one document and stay or go together.
    """
    gone = near_duplicate_groups(docs, how).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
