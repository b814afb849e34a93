"""Learned quality rules: an ordered list of threshold conjunctions.

Each document gets a handful of counts (words, symbols, repeats, ...) from
built-in Spark expressions.  Sequential covering learns from labelled
documents which combinations of thresholds mark bad text: a rule grows one
threshold at a time, is pruned on rows held back from growing, and the rows
it covers leave before the next rule is learned.  The result is a readable
list that runs as one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import WORD_GAP, saved, words
from aerolake.operators.enrich import sized_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations"]

# What the rules may test: shares of the counts, so that a rule means the same for short and long texts.
# Name: (scale, count, divided by).
FEATURES = {
    "symbols_per_100_chars": (100, "n_symbols", "word_chars"),
    "capitals_per_100_chars": (100, "n_capitals", "word_chars"),
    "exclamations_per_100_words": (100, "n_exclamations", "n_words"),
    "repeated_per_100_words": (100, "n_repeat_words", "n_words"),
    "repeated_lines": (1, "n_dup_lines", None),
    "chars_per_word": (1, "word_chars", "n_words"),
    "words": (1, "n_words", None),
}


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` when ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, prefix: str = "") -> Column:
        value = F.col(prefix + self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """Documents that meet every condition are rejected."""

    conditions: tuple[Condition, ...]

    def column(self, prefix: str = "") -> Column:
        return reduce(and_, (c.column(prefix) for c in self.conditions))

    def __str__(self) -> str:
        return "reject when " + " and ".join(map(str, self.conditions))


def with_counts(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the counts of ``COUNTS`` (long) for one text column.

    * ``word_chars``: code points in words; ``n_symbols``: ``# * $ % & | < >``.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words inside a three-word window that occurs more
      than once in the text.  Windows are compared by 64-bit hash.

    A NULL, empty or blank text counts as zero everywhere.  ``prefix`` keeps
    the new columns apart from columns the input already has.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    w, h, g = (f"{prefix}_{n}" for n in ("words", "hashes", "windows"))
    size_without = lambda pattern: F.length(F.regexp_replace(body, pattern, "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    s = f"{prefix}_sorted"
    windows = f"transform({h}, (x, i) -> xxhash64(x, get({h}, i + 1), get({h}, i + 2)))"
    out = (
        docs.withColumn(w, words(F.col(text)))
        .withColumn(h, F.transform(w, lambda x: F.xxhash64(x)))
        .withColumn(g, F.expr(f"slice({windows}, 1, greatest(size({h}) - 2, 0))"))
        # Most texts repeat nothing; only the others pay for sorting their windows.
        .withColumn(s, F.expr(
            f"CASE WHEN size({g}) > size(array_distinct({g})) "
            f"THEN sort_array(transform({g}, (x, i) -> named_struct('x', x, 'i', i))) END"
        ))
    )
    starts = f"transform(filter({s}, (a, j) -> a.x <=> get({s}, j - 1).x OR a.x <=> get({s}, j + 1).x), a -> a.i)"
    return out.withColumns({
        f"{prefix}n_words": F.size(w).cast("long"),
        f"{prefix}word_chars": size_without(WORD_GAP),
        f"{prefix}n_symbols": size_without(r"[^#*$%&|<>]+"),
        f"{prefix}n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        f"{prefix}n_repeat_words": F.expr(
            f"greatest(coalesce(size(array_distinct(flatten(transform({starts}, i -> array(i, i + 1, i + 2))))), 0), 0)"
        ).cast("long"),
        f"{prefix}n_capitals": size_without(r"[^\p{Lu}]+"),
        f"{prefix}n_exclamations": size_without(r"[^!]+"),
    }).drop(w, h, g, s)


def base_failed(prefix: str = "") -> Column:
    """Too short, or more than half of the words repeat."""
    n, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def with_features(counts: DataFrame, prefix: str = "") -> DataFrame:
    """Add the ``FEATURES`` (double, 0 where a text has no words)."""
    return counts.withColumns({
        prefix + name: F.coalesce(
            F.try_divide(F.col(prefix + count) * float(scale), F.col(prefix + per) if per else F.lit(1.0)), F.lit(0.0)
        )
        for name, (scale, count, per) in FEATURES.items()
    })


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 3,
    n_thresholds: int = 64,
    min_precision: float = 0.9,
    min_covered: int = 8,
) -> list[Rule]:
    """Learn rejection rules from ``labelled``: the ``FEATURES``, ``doc_id``
    and ``bad`` (boolean).

    Every step is one aggregation over all labelled rows; the driver sees only
    counts per feature and threshold (features x ``n_thresholds`` rows).
    Two thirds of the rows grow rules, one third prunes them.  Rows without a
    label are ignored; without any bad row the list is empty.
    """
    rows = labelled.where(F.col("bad").isNotNull()).withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0)
    cuts = _thresholds(rows, n_thresholds)
    rules: list[Rule] = []
    while cuts and len(rules) < max_rules:
        left = reduce(lambda df, r: df.where(~r.column()), rules, rows)
        grown = _grow(left.where("grow"), cuts, max_conditions)
        rule = _prune(left.where("NOT grow"), grown, min_precision, min_covered) if grown else None
        if rule is None:
            break
        rules.append(rule)
    return rules


def _thresholds(rows: DataFrame, n: int) -> dict[str, list[float]]:
    """Candidate thresholds: halfway between neighbouring quantiles of each
    feature.  Quantiles are taken per label, so that a small bad class gets as
    many as the good one."""
    shares = [i / (n // 2) for i in range(n // 2)]
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES)).collect()
    if len(quantiles) < 2:
        return {}
    values = {f: sorted({v for q in quantiles for v in q[f]}) for f in FEATURES}
    return {f: [(a + b) / 2 for a, b in pairwise(vs)] for f, vs in values.items() if len(vs) > 1}


def _bin(feature: str, thresholds: list[float]) -> Column:
    """How many thresholds lie below the feature's value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: F.col(feature) > t))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the condition with the highest information gain until no good
    document is covered any more."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        covered = reduce(lambda df, c: df.where(c.column()), conditions, rows)
        bins = F.explode(F.array(*(
            F.struct(F.lit(f).alias("feature"), _bin(f, ts).alias("bin")) for f, ts in cuts.items()
        )))
        counts = (
            covered.select("bad", bins.alias("b")).groupBy("b.feature", "b.bin")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        )
        best = _best_condition(counts, cuts)
        if best is None:
            break
        condition, good = best
        conditions.append(condition)
        if not good:
            break
    return conditions


def _best_condition(counts: list, cuts: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The condition of highest gain and how many good rows it still covers."""
    first = next(iter(cuts))
    bad_all = sum(r.bad for r in counts if r.feature == first)
    good_all = sum(r.good for r in counts if r.feature == first)
    if not bad_all or not good_all:
        return None
    information = lambda bad, good: math.log2((bad + 1) / (bad + good + 2))
    before, best = information(bad_all, good_all), (0.0, None)
    for feature, thresholds in cuts.items():
        of = {r.bin: r for r in counts if r.feature == feature}
        bad_below = good_below = 0
        for i, threshold in enumerate(thresholds):
            if i in of:
                bad_below, good_below = bad_below + of[i].bad, good_below + of[i].good
            for above, bad, good in ((True, bad_all - bad_below, good_all - good_below), (False, bad_below, good_below)):
                gain = bad * (information(bad, good) - before)
                if good < good_all and gain > best[0]:
                    best = (gain, (Condition(feature, above, threshold), good))
    return best[1]


def _prune(rows: DataFrame, grown: list[Condition], min_precision: float, min_covered: int) -> Rule | None:
    """The prefix of the grown rule that serves best on rows it has not seen."""
    prefixes = [Rule(tuple(grown[: i + 1])) for i in range(len(grown))]
    seen = rows.agg(*(
        F.count_if(r.column() & (F.col("bad") if bad else ~F.col("bad"))).alias(f"{'bad' if bad else 'good'}{i}")
        for i, r in enumerate(prefixes) for bad in (True, False)
    )).first()
    scored = [(seen[f"bad{i}"], seen[f"good{i}"], r) for i, r in enumerate(prefixes)]
    fit = [(bad - 9 * good, bad, r) for bad, good, r in scored
           if bad + good >= min_covered / 2 and bad >= min_precision * (bad + good)]
    return max(fit, key=lambda x: x[:2])[2] if fit else None


def rejected(rules: list[Rule], prefix: str = "") -> Column:
    """The ordered list as one conditional expression."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.column(prefix), True)
    return verdict.otherwise(False) if rules else F.lit(False)


def bad_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document: bad when any of its labels says 0."""
    return labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))


def judged_counts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Counts and features of every document (``row`` for its text), saved once, and
    the rules learned from those that ``labels`` covers."""
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    counts = saved(with_features(with_counts(rows)).drop("text"), "quality-counts")
    # Documents that the fixed limits reject teach the rules nothing.
    return counts, learn_rules(counts.where(~base_failed()).join(bad_labels(labels), "doc_id"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document, rules learned from ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    counts, rules = judged_counts(docs, labels)
    failed = base_failed()
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected(rules)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail the limits or a learned rule.

    Rows, columns and repeated ids are kept as they are.  A document without
    text fails.
    """
    counts, rules = judged_counts(docs, labels)
    # Joined rather than computed again: a filter on the counts would be pushed into the expressions that make them.
    gone, _ = sized_broadcast(counts.where(base_failed() | rejected(rules)).select(F.col("row").alias("__row")).distinct())
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return marked.join(gone, "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
