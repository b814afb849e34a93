"""Words of a corpus that differ by one letter, and the usual form of each.

The vocabulary is a trie whose edges are a distributed table.  A search is a
set of states ``(word, node, rest, edits)`` that moves down one level per join:
it starts where another word leaves the word's own path, spends its one edit
there, and from then on follows only edges that spell the rest.  States that
end on a word are neighbours.

Of two neighbours' common start and common end one covers half the word.  So a
trie of the words and one of the reversed words are searched from the middle
on, where few words share a node, and no neighbour is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.text import saved

# Latin-1 letters (and the two signs among them), A-Z in lower case; other characters separate words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 192 else 32 for b in bytes(range(256)).lower())
# Words of this much text are summed before they leave a task.
STRETCH = 32 << 20


def latin_words(text: str) -> list[bytes]:
    """The longest runs of letters ``A-Za-z`` and U+00C0 to U+00FF, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its count ``n`` over all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        counts, size = Counter(), 0
        for batch in batches:
            for text in batch.column("text"):
                if text := text.as_py():
                    counts.update(latin_words(text))
                    size += len(text)
                    if size > STRETCH:
                        yield rows()
                        counts, size = Counter(), 0
        yield rows()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges ``node, label, child, found`` and the places ``word, node, rest``
    where another word leaves the path of ``word``.

    A node is the hash of its prefix.  Only nodes where words part or end are
    kept, so a long word costs a few edges.
    """
    spelled = words.select("word", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("letters")),
                                                     F.struct(F.lit(1).alias("side"), F.reverse("word").alias("letters")))).alias("s")).select("word", "s.*")
    size = F.length("letters")
    places = spelled.withColumn("at", F.explode(F.sequence(F.floor((size - 1) / 2).cast("int"), size)))
    places = saved(places.select("word", "side", "at", F.xxhash64("side", F.expr("left(letters, at)")).alias("node"), F.expr("substr(letters, at + 1)").alias("rest")), "trie-places")
    first = F.expr("left(rest, 1)")
    parting = places.groupBy("node").agg(F.min(first).alias("a"), F.max(first).alias("b")).where("a != b").select("node", F.lit(True).alias("parts"))
    kept = places.join(parting, "node", "left").where("parts OR rest = ''")
    path = Window.partitionBy("word", "side").orderBy("at")
    steps = saved(kept.withColumn("child", F.lead("node").over(path)).withColumn("left", F.lead(F.length("rest")).over(path)), "trie-steps")
    label = F.expr("left(rest, length(rest) - left)")
    edges = steps.where("child IS NOT NULL").groupBy("node", label.alias("label"), "child").agg(F.max(F.when(F.col("left") == 0, F.col("word"))).alias("found"))
    starts = steps.where("parts AND at >= floor((at + length(rest)) / 2)").select("word", "node", "rest")
    return saved(edges, "trie-edges"), starts


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs that one inserted, deleted or replaced letter
    tells apart, in both directions.  ``words`` has distinct ``word``."""
    edges, starts = _trie(words)
    # The edit: the other word has another letter here, or one more.  The pair's
    # other direction follows from this one.
    replaced = F.when((F.col("rest") != "") & (F.expr("left(label, 1) > left(rest, 1)")), F.expr("substr(rest, 2)"))
    tries = starts.join(edges, "node").where("left(label, 1) != left(rest, 1)").select(
        "word", "child", "found", F.expr("substr(label, 2)").alias("label"), F.explode(F.array(replaced, F.col("rest"))).alias("rest")
    )
    levels, states = [], tries
    while True:
        moved = states.where("startswith(rest, label)").select("word", F.col("child").alias("node"), F.expr("substr(rest, length(label) + 1)").alias("rest"), "found")
        moved = saved(moved.where("rest != '' OR found IS NOT NULL"), "trie-frontier")
        levels.append(moved.where("rest = ''").select("word", F.col("found").alias("near")))
        open_states = moved.where("rest != ''").drop("found")
        if open_states.isEmpty():
            break
        states = open_states.withColumn("first", F.expr("left(rest, 1)")).join(edges.withColumn("first", F.expr("left(label, 1)")), ["node", "first"])
    # Two prefixes may share a hash; the words themselves decide.
    found = reduce(DataFrame.unionByName, levels).where("levenshtein(word, near) = 1").distinct()
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form reached from each word of ``word, form``.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so no chain is longer than 64 steps.
    """
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every frequent word of ``docs``.

    ``form`` is the most frequent neighbour (of equals the first in code-point
    order) if at least twice as frequent as the word, ``root`` the last form
    reached from it, or the word itself.  NULL and empty texts have no words;
    repeated rows count each time.
    """
    words = saved(word_counts(docs, min_length, min_count), "vocabulary")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("form_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), F.col("near"))).alias("best"))
    linked = words.join(best, "word", "left")
    usual = -F.col("best.n") >= 2 * F.col("n")
    formed = saved(linked.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    ), "usual-forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
