"""Personal data and credentials: wide candidate search, learned selection.

Generators propose spans generously.  Four kinds have checks that settle
them (e-mail and IP addresses, payment cards, international phone numbers).
For every other token with digits, and every value assigned to a name such as
``password``, gradient-boosted trees judge format and context.  They learn
from tokens that say what they are: values assigned to such names and access
keys are private, the numbers, versions and codes of ordinary prose are not.
A threshold calibrated by cross-validation decides what else to redact.
Features have few levels, so Spark counts equal tokens of all documents, and
the trees learn from these counts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.boosting import BoostedTrees, fit_boosted_trees

KINDS = ("email", "ip", "card", "phone", "secret")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind keeps very long runs of digits linear; a match never starts inside a run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY = re.compile(r"[0-9@]")
DIGIT = re.compile(r"[0-9]")
VALUE = re.compile(r"[A-Za-z0-9_+/.-]+")
# Names that assign a credential, and the documented form of cloud access keys.
SECRET = r"(?:passw(?:or)?d|pwd|token|secret|api_?key|access_?key)\s*[=:]"
SECRET_NAME = re.compile(rf"(?i){SECRET}\s*[\"']?$")
SECRET_VALUE = re.compile(rf"(?i){SECRET}\s*[\"']?([A-Za-z0-9_+/.-]+)")
ANY_VALUE = re.compile(r"[=:]\s*[\"']?([A-Za-z0-9_+/.-]+)")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
SPANS = "array<struct<kind: string, start: int, stop: int>>"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, ``@`` and a domain with a dot; linear in
    the text, whatever precedes an ``@``."""
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        # Whatever lies before this @ can't belong to a later address.
        last = domain.end() if domain else at + 1
        if domain:
            yield "email", start, last
        at = text.find("@", last)


def checked_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, cards and phone numbers that pass their check,
    each kind found from left to right without overlap."""
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _candidates(text: str, assigned: re.Pattern) -> list[tuple[int, int]]:
    """Every run of letters, digits and joining characters that holds a digit
    or is a value that ``assigned`` finds."""
    spans, digit, last = [], DIGIT.search(text), 0
    while digit:
        start = digit.start()
        while start > last and VALUE.match(text[start - 1]):
            start -= 1
        last = VALUE.match(text, digit.start()).end()
        spans.append((start, last))
        digit = DIGIT.search(text, last)
    return sorted({*spans, *(m.span(1) for m in assigned.finditer(text))})


def _level(share: float) -> int:
    """None, up to a quarter, a half, three quarters, nearly all or all."""
    return math.ceil(4 * share) + (share == 1)


def _features(text: str, start: int, stop: int) -> tuple[int, ...]:
    """Format of a span and what stands around it, in a few levels each."""
    value = text[start:stop]
    n, counts = len(value), Counter(value)
    digits, upper, lower = (sum(map(t, value)) for t in (str.isdecimal, str.isupper, str.islower))
    return (
        min(12, round(2 * math.log2(n))), _level(digits / n), _level(upper / n), _level(lower / n),
        _level(sum(c in "abcdefABCDEF" for c in value) / max(1, upper + lower)),
        round(-sum(k / n * math.log2(k / n) for k in counts.values())),
        _level(sum(a.isdecimal() != b.isdecimal() for a, b in zip(value, value[1:])) / n),
        min(4, value.count(".")), min(4, value.count("-")),
        int(start > 0 and text[start - 1] in "=:\"'"),
        int(text[stop : stop + 1] in ('"', "'")),
    )


@dataclass(frozen=True)
class PrivateDataModel:
    trees: BoostedTrees | None
    threshold: float


def _free_candidates(text: str, checked: list[Span], assigned: re.Pattern = SECRET_VALUE) -> list[tuple[int, int]]:
    """Candidates that touch no checked span."""
    taken, free, i, reach = sorted((a, b) for _, a, b in checked), [], 0, 0
    for start, stop in _candidates(text, assigned):
        while i < len(taken) and taken[i][0] < stop:
            reach, i = max(reach, taken[i][1]), i + 1
        if start >= reach:
            free.append((start, stop))
    return free


def find_private(text: str | None, model: PrivateDataModel) -> list[Span]:
    """All spans by start, then kind.  Learned spans never overlap checked ones."""
    if not text or not (ANY.search(text) or SECRET_VALUE.search(text)):
        return []
    found = checked_spans(text)
    free = _free_candidates(text, found) if model.trees is not None else []
    if free:
        chance = model.trees.probability(np.array([_features(text, a, b) for a, b in free]))
        found += [("secret", a, b) for (a, b), p in zip(free, chance, strict=True) if p >= model.threshold]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """How many tokens of all texts share their ``features`` and are ``private`` or not.

    Values of other names are among the ordinary ones, so that the trees also
    learn which words without digits are none.  The texts are dealt into four ``parts``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                part = zlib.crc32(text.encode()) % 4
                for a, b in _free_candidates(text, checked_spans(text), ANY_VALUE):
                    private = bool(SECRET_NAME.search(text[max(0, a - 24) : a]) or ACCESS_KEY.fullmatch(text, a, b))
                    found[_features(text, a, b), private, part] += 1
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["features", "private", "part", "n"])

    counted = docs.where("text IS NOT NULL").select("text").mapInPandas(count, "features array<int>, private boolean, part int, n long")
    return counted.groupBy("features", "private", "part").agg(F.sum("n").alias("n"))


def fit_private_data(docs: DataFrame, min_precision: float = 0.98) -> PrivateDataModel:
    """Fit trees and threshold on the tokens of all documents.

    For the threshold, each part of the texts is judged by trees that learned
    from the other parts.  Without both private and ordinary tokens only the
    checked kinds are found.
    """
    # One row per combination of levels, however many documents there are.
    cells = labelled_tokens(docs).orderBy("features", "private", "part").toPandas()
    private, part, n = (cells[c].to_numpy(t) for c, t in (("private", bool), ("part", int), ("n", float)))
    if private.all() or not private.any():
        return PrivateDataModel(None, 1.0)
    x = np.array(cells["features"].tolist(), float)

    def fit(known: np.ndarray) -> BoostedTrees:
        for label in (private, ~private):
            if not (known & label).any():
                known = known | label
        # Few private tokens count several times, or the trees would pass over them.
        more = max(1.0, n[known & ~private].sum() / (10 * n[known & private].sum()))
        return fit_boosted_trees(x[known], private[known].astype(float), np.where(private, more * n, n)[known])

    chance = np.zeros(len(n))
    for judged in (part == p for p in np.unique(part)):
        chance[judged] = fit(~judged).probability(x[judged])
    above = lambda t, label: n[label & (chance >= t)].sum()
    precise = lambda t: (1 - min_precision) * above(t, private) >= min_precision * above(t, ~private)
    threshold = next((t for t in np.arange(0.5, 1, 0.05) if precise(t)), 0.95)
    return PrivateDataModel(fit(np.full(len(n), True)), float(threshold))


def private_spans(text: Column, model: PrivateDataModel) -> Column:
    """The spans of a text: kind, start and stop in code points, end exclusive."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "stop": b} for k, a, b in find_private(t, model)] for t in texts])

    return find(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of private data replaced by its kind: ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first.
    ``n_chars``, where there is such a column, follows the new text.  NULL
    stays NULL.
    """
    model = fit_private_data(docs)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for kind, start, stop in find_private(text, model):
                if start >= at:
                    parts += [text[at:start], f"<{kind.upper()}>"]
                at = max(at, stop)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    redacted = docs.withColumn("text", redact("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of private data in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", private_spans(F.col("text"), fit_private_data(docs)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    checked = F.filter("found", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(checked), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
