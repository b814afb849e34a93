"""Toxic passages as maximum-scoring segments of a text.

Every token carries the log-odds of toxic against clean documents, shrunk by
a Dirichlet prior; tokens without evidence carry a small negative score.  One
linear scan finds all maximal segments (Ruzzo and Tompa, 1999), so an insult
inside pages of harmless prose stands out.  Longer texts reach higher maxima
by chance: the best segment of a clean text follows an extreme-value
distribution (Karlin and Altschul, 1990), fitted to the clean labelled texts.
Passages that chance explains are not listed, and how unlikely the best one
is decides about the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import saved

TOKEN = re.compile(r"\w+")
# Word beginnings stand in for inflected forms that no labelled document holds.
STEM_LENGTHS = (6, 5, 4)
RESULT = "score double, passages array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the distribution of segments in clean texts and the
    logistic curve from a text's evidence to its score."""

    odds: dict[str, float]
    step: float  # what a token without evidence takes from a segment
    least: float  # no segment scores less
    rate: float  # segments per token of clean text
    decay: float  # how fast they get rarer with their score
    slope: float = 1.0
    offset: float = 0.0

    def weight(self, token: str) -> float:
        for unit in (token, *(token[:n] + "~" for n in STEM_LENGTHS)):
            if unit in self.odds:
                return self.odds[unit]
        return -self.step

    def evidence(self, score: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Minus the log of the chance that a clean text of this length holds
        a segment of this score; 0 without a segment."""
        expected = self.rate * np.maximum(tokens, 1) * np.exp(-self.decay * np.maximum(score - self.least, 0))
        return np.where(score > 0, -np.log(-np.expm1(-np.maximum(expected, 1e-300))), 0.0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -50, 50)))


def maximal_segments(scored: list[tuple[int, float]], step: float) -> list[tuple[int, int, float]]:
    """All maximal segments as (first token, end, score).

    ``scored`` lists the tokens of positive score with their positions, in
    order; every token between them scores ``-step``.
    """
    # Each entry: start, end, sum before it, sum including it, and the nearest
    # earlier entry with a smaller sum before it, which keeps the search linear.
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, 0
    for at, score in scored:
        total -= step * (at - before)
        start, left = at, total
        total += score
        before = at + 1
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, at + 1, left, total, j))
                break
            start, _, left, _, smaller = found[j]
            del found[j:]
            j = smaller
    return [(start, end, right - left) for start, end, left, right, _ in found]


def scan(text: str | None, model: ToxicityModel, first_letters: frozenset[str]) -> tuple[list[tuple[int, int, float]], int]:
    """The toxic segments of a text and its number of tokens."""
    tokens = TOKEN.findall(text.lower()) if text else []
    listed = [(i, t) for i, t in enumerate(tokens) if t[:4] in first_letters]
    scored = [(i, w) for i, t in listed if (w := model.weight(t)) > 0]
    return maximal_segments(scored, model.step), len(tokens)


def _listed(segments: list[tuple[int, int, float]], significant: np.ndarray) -> list[dict]:
    return [{"start": a, "end": b, "score": s} for (a, b, s), keep in zip(segments, significant, strict=True) if keep]


def with_toxicity(docs: DataFrame, model: ToxicityModel, chance: float = 0.05, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a struct of ``score`` (0 to 1) and ``passages`` (token positions,
    end exclusive): the maximal segments that a clean text of the same length
    holds with a probability of at most ``chance``.  NULL counts as an empty text."""
    letters = frozenset(unit.rstrip("~")[:4] for unit in model.odds)

    @F.pandas_udf(RESULT)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [scan(t, model, letters) for t in batch]
            best = np.array([max((s[2] for s in segments), default=0.0) for segments, _ in found])
            least = -np.log(chance)
            yield pd.DataFrame({
                "score": model.probability(model.evidence(best, np.array([n for _, n in found], dtype=float))),
                "passages": [_listed(segments, model.evidence(np.array([s[2] for s in segments]), np.array(n)) >= least) for segments, n in found],
            })

    return docs.withColumn(name, judge(F.col(text)))


def _units(text: str) -> set[str]:
    tokens = set(TOKEN.findall(text.lower()))
    return tokens | {t[:n] + "~" for t in tokens for n in STEM_LENGTHS if len(t) >= n}


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per unit and class, summed within each batch."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            counts = Counter(u for t in texts for u in _units(t))
            yield pd.DataFrame({"unit": list(counts), "toxic": toxic, "n": list(counts.values())})


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Up to ``max_labelled`` labelled texts, half of them from each class,
    picked by a hash of their id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    half = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
    # At most max_labelled pairs of numbers, whatever the size of the corpus.
    picked = F.broadcast(half(1).unionByName(half(0)))
    # Copies of one text would pass as independent evidence for its words.
    return (
        docs.where("text IS NOT NULL").select("doc_id", "text").join(picked, "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic"))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    prior: float = 0.05,
    min_odds: float = 3.0,
    step: float = 0.05,
) -> ToxicityModel:
    """Learn the token log-odds and the calibration from labelled documents.

    The Dirichlet prior expects each token as often in toxic as in clean
    texts and weighs ``prior`` times the sample.  A token counts as evidence
    when its log-likelihood ratio exceeds the log of the number of tokens
    tested, so that about one is listed by chance, and its log-odds reach
    ``min_odds``: many weak hints in a long text must not add up to an insult.
    Without documents of both classes every text scores 0.
    """
    sample = labelled_sample(docs, labels, max_labelled)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, step, 0.0, 0.0, 1.0, 0.0, -50.0)
    toxic, clean = float(sizes[1]), float(sizes[0])
    counts = saved(
        sample.mapInPandas(_count_units, "unit string, toxic int, n long").groupBy("unit")
        .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
             F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")),
        "toxicity-counts",
    )
    a, b, every = F.col("a"), F.col("b"), toxic + clean
    expected = prior * (a + b)
    odds = F.log((a + expected) / ((1 + prior) * toxic - a + 1)) - F.log((b + expected) / ((1 + prior) * clean - b + 1))
    part = lambda n, size: F.when(n > 0, n * F.log(n * every / ((a + b) * size))).otherwise(0)
    evidence = part(a, toxic) + part(b, clean)
    listed = counts.where((a > 0) & (odds >= min_odds) & (evidence > math.log(max(counts.count(), 2)))).select("unit", odds.alias("odds"))
    # Before the fit every segment counts as significant.
    model = ToxicityModel({r.unit: r.odds for r in listed.collect()}, step, min_odds, 0.0, 1.0)
    best = F.coalesce(F.array_max("toxicity.passages.score"), F.lit(0.0))
    scored = saved(
        with_toxicity(sample, model).select(
            "toxic", best.alias("best"), F.size(F.split("text", r"\W+")).alias("tokens"), F.col("toxicity.passages.score").alias("segments")
        ), "toxicity-segments",
    )
    chance = scored.where("toxic = 0").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.size("segments")).alias("n"),
        F.sum(F.aggregate("segments", F.lit(0.0), lambda total, s: total + s - min_odds)).alias("excess"),
    ).first()
    # One more segment of typical excess keeps both rates known where clean texts hold none.
    model = replace(model, rate=(chance.n + 1) / chance.tokens, decay=(chance.n + 1) / (chance.excess + 1))
    return _calibrated(model, scored.select("toxic", "best", "tokens").toPandas())


def _calibrated(model: ToxicityModel, scored: pd.DataFrame) -> ToxicityModel:
    """Logistic fit of the class to the evidence, both classes weighing the same."""
    y = scored["toxic"].to_numpy(float)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    x = np.column_stack([model.evidence(scored["best"].to_numpy(), scored["tokens"].to_numpy(float)), np.ones(len(y))])
    beta, ridge = np.zeros(2), np.diag([1.0, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x.T * (weight * p * (1 - p))) @ x + ridge
        move = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge @ beta)
        beta = beta + move
        if np.abs(move).max() < 1e-8:
            break
    return replace(model, slope=float(beta[0]), offset=float(beta[1]))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    score = F.col("toxicity.score")
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"),
    )
