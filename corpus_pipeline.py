"""From raw documents to token ids: the corpus operators in their order of work.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes every result to the shared scratch folder and reads
it back, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import contamination, near_duplicates, pieces, private_data, quality_rules
from aerolake.llm.text import saved


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the limits and the rules learned from ``labels``."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redact_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, personal data and credentials replaced by their kind."""
    return private_data.redact_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return pieces.encoded_documents(docs)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("private data", redact_private_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
