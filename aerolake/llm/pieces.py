"""SentencePiece ids of documents of any length, and back to text.

A byte-pair model merges by rank, so its segmentation is not the one of
highest total score, and a search for that gives other ids.  What makes long
documents divisible is a property of the vocabulary: no piece continues past
the start of a space.  Documents longer than a chunk are cut at such places
into rows of their own, which any task can encode; the chunks' ids, in order,
are the document's ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.word_codes import WORD_START, piece_codes

MODEL = "piece_bpe_32k.model"
# Chunks handed back to Spark at a time.
ROWS = 256


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def divided(text: str, size: int) -> list[str]:
    """The text in parts of at least ``size`` characters, but for the last;
    each part but the first starts with a space after another character."""
    starts, place = [0], WORD_START.search(text, size)
    while place:
        starts.append(place.start())
        place = WORD_START.search(text, place.start() + size)
    return [text[a:b] for a, b in pairwise([*starts, len(text)])]


def _long_in_parts(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Rows with ``chunk`` and ``text``; texts longer than ``size`` are divided
    and their parts spread over the tasks."""

    @F.pandas_udf("array<string>")
    def divide(texts: pd.Series) -> pd.Series:
        return pd.Series([divided(t, size) for t in texts], dtype=object)

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    short = docs.where(F.length(text) <= size).select(*others, F.lit(0).alias("chunk"), text)
    parts = F.posexplode(divide(F.col(text))).alias("chunk", text)
    return short.unionByName(docs.where(F.length(text) > size).select(*others, parts).hint("rebalance"))


def with_piece_ids(docs: DataFrame, model: str, chunk: int = 1_000_000, text: str = "text") -> DataFrame:
    """One row per chunk of each document: its columns without the text,
    ``chunk`` (from 0), ``ids`` and ``round_trip``.

    ``round_trip`` says whether the ids decode to exactly the chunk's text; it
    is false only for texts with U+2581, the model's own mark for a space.  A
    NULL or empty text has one chunk without ids.  Columns of ``docs`` with
    one of the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "chunk", "ids", "round_trip")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, decode = piece_codes(model), piece_decoder(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids, same = [], []
                for part, t in zip(rows.column("chunk").to_pylist(), rows.column("__text").to_pylist(), strict=True):
                    # The library puts a space before a text; later chunks bring their own.
                    ids.append(codes(t if part or not t else " " + t))
                    same.append(decode(ids[-1], part) == t)
                columns = [*rows.columns[:-1], pa.array(ids, pa.list_(pa.int32())), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "chunk", "ids", "round_trip"])

    chunks = _long_in_parts(docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(text), F.lit("")).alias("__text")), "__text", chunk)
    schema = T.StructType([*chunks.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    return chunks.mapInArrow(encode, schema)


def piece_decoder(model: str) -> Callable[[np.ndarray, int], str]:
    """Turns the ids of a chunk back into its text."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    # Decoding drops the space before a text; a space put first keeps that of later chunks.
    space = [pieces.piece_to_id("\u2581")]
    return lambda ids, chunk: pieces.decode((space if chunk else []) + ids.tolist())


def encoded_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, chunk, ids, round_trip, n_tokens`` of every document's chunks."""
    coded = with_piece_ids(docs.select("doc_id", "text"), model or model_path())
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, decoded again to prove them."""
    return encoded_documents(spark.read.parquet(f"{tables}/documents.parquet"))
