"""Benchmark items inside training documents, changed numbers and names included.

Both sides are reduced to templates: numbers, names and units become typed
placeholders, case and punctuation go.  Windows of template words meet in a
hash join.  Where a document covers enough of an item's windows, the values
in the placeholders decide: a question asked again with other numbers
replaces each value by one other value throughout, chance matches do not.

A template that is little but placeholders fits any table of numbers, so such
items are matched by their literal words, and items shorter than a window by
whole sentences and lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import saved, words
from aerolake.operators.enrich import sized_broadcast

UNITS = (
    "mm cm m km in ft yd mi miles inches feet yards meters metres kilometers kilometres "
    "mg g kg lb lbs oz grams kilograms pounds ounces tons ml l liters litres gallons cups "
    "s sec min h hr hrs seconds minutes hours days weeks months years mph kmh "
    "dollars cents euros usd eur degrees percent watts volts joules hz gb mb kb"
).split()
# Words that open a sentence without naming anyone; they tell questions from statements.
OPENERS = (
    "The An This That These Those It Its He She They We You His Her Their Our Your My There Here "
    "What Which Who Whom Whose When Where Why How If In On At By For From To Of With Without As After Before During "
    "And Or But So Then Each Every All Some Both Is Are Was Were Do Does Did Has Have Had Can Could Should Would"
).split()
# A number, its unit, and a capitalised word, which counts alike wherever it stands in a sentence.
NUMBER = r"(?<![\p{L}\p{N}])[$€£]?([0-9](?:[0-9.,]*[0-9])?)%?(?![\p{L}\p{N}])"
UNIT = rf"(?i)(?<=[0-9]\x20)({'|'.join(UNITS)})(?!\p{{L}})"
NAME = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}])(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))(\p{{Lu}}\p{{Ll}}+)"
INSIDE = r"(?<=[\p{L}\p{N},;]\x20)\p{Lu}\p{Ll}+"
SLOT = "^(numberslot|unitslot|nameslot)(.*)$"
# Literal words that a template window needs to tell one text from another.
TELLING = 2
SENTENCE_GAP = r"(?<=[.!?])\s+|\n+"


@dataclass(frozen=True)
class Matching:
    """A document holds an item when at least ``share`` of the item's windows
    of ``window`` template words occur in it."""

    window: int = 5
    share: float = 0.8


def template(text: Column, values: bool = False) -> Column:
    """Template words of a text; with ``values`` each placeholder carries what it stands for."""
    keep = "$1" if values else ""
    marked = F.regexp_replace(text, UNIT, f"unitslot{keep}")
    marked = F.regexp_replace(marked, NAME, f"nameslot{keep}")
    marked = F.regexp_replace(marked, NUMBER, f"numberslot{keep}")
    return words(F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}\s]+", ""))


def literal(text: Column) -> Column:
    """The words of a text without case and punctuation."""
    return words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", ""))


def _windows(rows: DataFrame, key: str, size: int, reading: Callable[[Column], Column]) -> DataFrame:
    """``key``, ``place`` and ``hash`` of every window of the words that ``reading`` gives."""
    following = ", ".join(f"get(__h, i + {k})" for k in range(1, size))
    return (
        rows.select(key, F.transform(reading(F.col("text")), lambda w: F.xxhash64(w)).alias("__h"))
        .select(key, F.posexplode(F.expr(
            f"slice(transform(__h, (x, i) -> xxhash64(x, {following})), 1, greatest(size(__h) - {size - 1}, 0))"
        )).alias("place", "hash"))
    )


def _telling_windows(items: DataFrame, size: int) -> DataFrame:
    """Template windows of the items with enough literal words, and whether
    these are at least half of the item's windows (``templated``)."""
    slots = items.select("item_id", F.posexplode(template(F.col("text"))).alias("at", "word")).where(F.col("word").rlike(SLOT))
    within = slots.select("item_id", F.explode(F.sequence(F.col("at") - (size - 1), F.col("at"))).alias("place"))
    filled = within.groupBy("item_id", "place").agg(F.count(F.lit(1)).alias("filled"))
    windows = _windows(items, "item_id", size, template).join(filled, ["item_id", "place"], "left")
    tells = F.coalesce("filled", F.lit(0)) <= size - TELLING
    share = windows.groupBy("item_id").agg((2 * F.count_if(tells) >= F.count(F.lit(1))).alias("templated"))
    return windows.where(tells).join(share, "item_id").select("item_id", "place", "hash", "templated")


def _slots(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``place``, ``kind`` and ``value`` of every placeholder."""
    word = rows.select(key, F.posexplode(template(F.col("text"), values=True)).alias("place", "word")).where(F.col("word").rlike(SLOT))
    return word.select(key, "place", F.regexp_extract("word", SLOT, 1).alias("kind"), F.regexp_extract("word", SLOT, 2).alias("value"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows by id and text, so that repeated or missing ids don't mix texts."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def _held(keyed: DataFrame, item_windows: DataFrame, how: Matching, reading: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents that hold enough of an item's windows, repeated ones as often
    as the item has them; the documents' hits, and each item's different windows."""
    different = saved(
        item_windows.groupBy("item_id", "hash").agg(F.min("place").alias("item_place"), F.count(F.lit(1)).alias("times")), "benchmark-windows"
    )
    sizes = different.groupBy("item_id").agg(F.sum("times").alias("places"), F.count(F.lit(1)).alias("windows"))
    known, _ = sized_broadcast(different.select("hash").distinct())
    hits = saved(_windows(keyed, "row", how.window, reading).join(known, "hash", "left_semi").distinct(), "benchmark-hits")
    covered = (
        hits.groupBy("row", "hash").agg(F.count(F.lit(1)).alias("found")).join(different, "hash")
        .groupBy("row", "item_id").agg(F.sum(F.least("found", "times")).alias("found"))
    )
    held = (
        covered.join(sizes, "item_id").where(F.col("found") >= how.share * F.col("places"))
        .select("row", "item_id", "windows", (F.col("found") / F.col("places")).alias("share"))
    )
    return saved(held, "benchmark-held"), hits, different


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, how: Matching = Matching()) -> DataFrame:
    """``row, doc_id, item_id, share, same_values`` for every document and item it holds.

    ``benchmark`` has ``item_id`` and ``text``.  Items shorter than one window
    are found where they are a whole sentence, line or text.  Items of a single
    word and texts that are NULL match nothing; items given twice count once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    keyed = _keyed(docs.select("doc_id", "text"))
    telling = saved(_telling_windows(items, how.window), "benchmark-templates")
    held, hits, different = _held(keyed, telling.where("templated").drop("templated"), how, template)
    rows, _ = sized_broadcast(held.select("row").distinct())
    texts = saved(keyed.join(rows, "row", "left_semi"), "benchmark-documents")
    values = _consistency(hits.join(different, "hash"), held, items, texts)
    found = [
        held.join(values, ["row", "item_id"], "left").where(F.coalesce("consistent", F.lit(True)))
        .select("row", "item_id", "share", F.coalesce("same_values", F.lit(True)).alias("same_values"))
    ]
    others = saved(items.join(telling.where("templated"), "item_id", "left_anti").withColumn("size", F.size(literal(F.col("text")))), "benchmark-literal")
    plain, short = others.where(F.col("size") >= how.window), others.where(F.col("size").between(2, how.window - 1))
    if not plain.isEmpty():
        found.append(_held(keyed, _windows(plain, "item_id", how.window, literal), how, literal)[0].select("row", "item_id", "share", F.lit(True)))
    if not short.isEmpty():
        found.append(_whole_sentences(keyed, short).select("row", "item_id", F.lit(1.0), F.lit(True)))
    matched = saved(reduce(DataFrame.union, found), "benchmark-matches")
    if len(found) > 1:
        rows, _ = sized_broadcast(matched.select("row").distinct())
        texts = keyed.join(rows, "row", "left_semi")
    return matched.join(texts.select("row", "doc_id").distinct(), "row").select("row", "doc_id", "item_id", "share", "same_values")


def _whole_sentences(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """``row`` and ``item_id`` where an item is a sentence, a line or all of a text."""
    joined = F.concat_ws(" ", literal(F.col("text")))
    known, _ = sized_broadcast(items.select("item_id", joined.alias("words")))
    parts = F.concat(F.split("text", SENTENCE_GAP), F.split("text", r"\n+"), F.array("text"))
    return keyed.select("row", F.explode(parts).alias("text")).select("row", joined.alias("words")).join(known, "words").select("row", "item_id").distinct()


def _consistency(hits: DataFrame, held: DataFrame, items: DataFrame, texts: DataFrame) -> DataFrame:
    """Whether each item value stands for one document value and back, per kind
    of placeholder, at the shift where most windows line up."""
    shifts = hits.join(held, ["row", "item_id"], "left_semi").groupBy("row", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).count()
    best = (
        shifts.groupBy("row", "item_id").agg(F.max_by("shift", F.struct("count", -F.col("shift"))).alias("shift"), F.max("count").alias("aligned"))
        .join(held, ["row", "item_id"]).select("row", "item_id", "shift", (F.col("aligned") >= F.col("windows")).alias("whole"))
    )
    # A word that is capitalised only where a sentence opens may be no name, so its value proves nothing.
    names = items.select("item_id", F.transform(F.regexp_extract_all("text", F.lit(INSIDE), F.lit(0)), F.lower).alias("names"))
    asked = (
        _slots(items, "item_id").join(names, "item_id").where("kind != 'nameslot' OR exists(names, n -> startswith(value, n))")
        .select("item_id", "place", "kind", F.col("value").alias("item_value"))
    )
    given = _slots(texts.select("row", "text").distinct(), "row")
    pairs = (
        best.join(asked, "item_id").withColumn("place", F.col("place") + F.col("shift")).join(given, ["row", "place", "kind"])
        .groupBy("row", "item_id", "whole", "kind", "item_value", "value").count()
    )
    # A few slips are allowed for: most placeholders must follow the mapping.  Where the whole
    # template lines up, different values may become equal, and few placeholders prove nothing.
    forth = pairs.groupBy("row", "item_id", "whole", "kind", "item_value").agg(F.max("count").alias("kept"), F.sum("count").alias("all"),
                                                                   F.sum(F.when(F.col("item_value") == F.col("value"), F.col("count")).otherwise(0)).alias("same"))
    back = pairs.groupBy("row", "item_id", "kind", "value").agg(F.max("count").alias("kept"))
    most = 0.8 * F.col("all")
    consistent = (F.least("forth", "back") >= most) | (F.col("whole") & ((F.col("forth") >= most) | (F.col("all") < 5)))
    return (
        forth.groupBy("row", "item_id", "whole").agg(F.sum("kept").alias("forth"), F.sum("all").alias("all"), F.sum("same").alias("same"))
        .join(back.groupBy("row", "item_id").agg(F.sum("kept").alias("back")), ["row", "item_id"])
        .select("row", "item_id", consistent.alias("consistent"), (F.col("same") == F.col("all")).alias("same_values"))
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = benchmark_matches(docs, benchmark).select(F.col("row").alias("__row")).distinct()
    gone, _ = sized_broadcast(found)
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return marked.join(gone, "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
