"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import scratch_dir

# A word is a longest run without space, tab, line feed, vertical tab, form feed or carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order; a NULL or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``saved``, for tables that nobody reads after the ``with`` block.

    They lie in a new folder of the shared scratch space, which the block
    removes at its end: large intermediate tables don't add up on disk.
    """
    root = scratch_dir(spark, purpose)
    names = iter(range(1 << 30))

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}-{next(names)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
