"""Licence notices and licence expressions in documents.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words.  Where it meets the tag ``SPDX-License-Identifier``, a shunting-yard
parser evaluates the expression that follows: of licences joined by ``or`` the
reader may take the freest, ``and`` binds to all of them, and an exception
after ``with`` loosens a copyleft licence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How much each licence restricts reuse, from 0 (nothing) to 1 (everything).
RESTRICTION = {
    "public-domain": 0.05, "cc0": 0.05, "unlicense": 0.05, "0bsd": 0.05, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.15,
    "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.8, "cc-by-nc": 0.8, "other": 0.9, "reserved": 1.0,
}
# Phrases that always count, with the licence they name.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICE_PHRASES = {
    "apache license": "apache", "apache 2 0": "apache", "mit license": "mit", "isc license": "isc", "bsd license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu gpl": "gpl", "gplv2": "gpl", "gplv3": "gpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl",
    "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "attribution sharealike": "cc-by-sa", "attribution share alike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc", "attribution non commercial": "cc-by-nc", "attribution noderivatives": "cc-by-nd",
    "creative commons zero": "cc0", "cc0 1 0": "cc0", "the unlicense": "unlicense",
    "released into the public domain": "public-domain", "dedicated to the public domain": "public-domain",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier[ \t]*:", re.IGNORECASE)
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+-]+)")
BINDING = {"or": 1, "and": 2, "with": 3}
# Lower-case ASCII letters, digits and all other characters' bytes; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

Terms = tuple[frozenset[str], float]


def licence_of(identifier: str) -> str | None:
    """The licence family of an identifier such as ``GPL-2.0-or-later``; None if it is none."""
    name = identifier.lower().rstrip("+")
    if name.startswith("licenseref-"):
        return "other"
    families = [f for f in RESTRICTION if name == f or name.startswith(f"{f}-")]
    return max(families, key=len, default=None)


def _joined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return left[0], min(left[1], RESTRICTION["lgpl"])
    return left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])


def expression_terms(text: str, start: int = 0) -> tuple[frozenset[str], float, int] | None:
    """Licences, restriction and end of the expression at ``start``; None without one.

    The expression ends where the text stops reading like one.  Brackets left
    open close there.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def settle(strength: int) -> None:
        while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= strength:
            right = values.pop()
            values.append(_joined(waiting.pop(), values.pop(), right))

    end, place, operand_next = start, start, True
    while token := TOKEN.match(text, place):
        word = token.group(1).lower()
        if operand_next:
            if word == "(":
                waiting.append("(")
            elif waiting and waiting[-1] == "with":
                values.append((frozenset(), 0.0))
                operand_next = False
            elif licence := licence_of(word.rstrip(".")):
                values.append((frozenset([licence]), RESTRICTION[licence]))
                operand_next = False
            else:
                break
        elif word == ")" and "(" in waiting:
            settle(1)
            waiting.pop()
        elif word in BINDING:
            settle(BINDING[word])
            waiting.append(word)
            operand_next = True
        else:
            break
        place = token.end()
        end = end if operand_next else place
    while operand_next and waiting:
        # An operator or bracket without anything after it belongs to the text that follows.
        waiting.pop()
        operand_next = bool(waiting) and waiting[-1] == "("
    if not values:
        return None
    while waiting:
        settle(1)
        if waiting:
            waiting.pop()
    return *values[0], end


def phrase_finder(phrases: dict[str, str]) -> Callable[[str], tuple[int, list[tuple[int, str]]]]:
    """A function that gives a text's word count and every ``(first word, phrase)`` in it."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()

    def find(text: str) -> tuple[int, list[tuple[int, str]]]:
        words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
        # One character per byte: phrases are ASCII, and other bytes only have to differ from it.
        line = f" {b' '.join(words).decode('latin-1')} "
        found, place, seen = [], 0, 0
        for end, (phrase, length) in automaton.iter(line):
            seen += line.count(" ", place, end)
            place = end
            found.append((seen - length, phrase))
        return len(words), found

    return find


def licence_notices(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``notices`` and ``expressions`` of every row.

    A notice has the place of its first word, its ``phrase``, ``licence`` and
    ``restriction``; an expression its text, ``licences`` and ``restriction``.
    NULL and empty texts have none, repeated rows give repeated results, and
    other columns are ignored.
    """
    phrases = phrases or {**NOTICE_PHRASES, **BASE_PHRASES}
    notice = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("licence", pa.string()), ("restriction", pa.float64())])
    expression = pa.struct([("expression", pa.string()), ("licences", pa.list_(pa.string())), ("restriction", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = phrase_finder({**phrases, TAG_WORDS: ""})
        for batch in batches:
            counts, notices, expressions = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                n, found = find(text)
                counts.append(n)
                notices.append([(w, p, phrases[p], RESTRICTION[phrases[p]]) for w, p in found if p != TAG_WORDS])
                tags = TAG.finditer(text) if any(p == TAG_WORDS for _, p in found) else ()
                terms = [(tag.end(), expression_terms(text, tag.end())) for tag in tags]
                expressions.append([(text[start : t[2]].strip(), sorted(t[0]), t[1]) for start, t in terms if t])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), _structs(notices, notice), _structs(expressions, expression)],
                ["doc_id", "n_words", "notices", "expressions"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan,
        "doc_id long, n_words long, notices array<struct<word: long, phrase: string, licence: string, restriction: double>>, "
        "expressions array<struct<expression: string, licences: array<string>, restriction: double>>",
    )


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    names = [field.name for field in kind]
    return pa.array([[dict(zip(names, row, strict=True)) for row in found] for found in rows], pa.list_(kind))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences of every document, and a score of how far they restrict its use.

    The score is that of the strictest notice or expression, 0 without any.
    """
    found = licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
    base = F.filter("notices", lambda n: n["phrase"].isin(*BASE_PHRASES))
    named = F.concat("notices.licence", F.flatten("expressions.licences"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        joined(F.col("base.licence")).alias("base_labels"), joined(named).alias("labels"),
        F.coalesce(F.array_max(F.concat("notices.restriction", "expressions.restriction")), F.lit(0.0)).alias("score"),
        F.col("expressions.expression").alias("expressions"),
    )
