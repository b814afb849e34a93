"""Reading the airport reference file.

The file is headerless CSV with 14 fields (see ``aerolake.schemas.AIRPORT``):
strings double-quoted with doubled quotes inside, numbers bare, and ``\\N``
for a missing value.  A number that does not parse becomes NULL without
dropping the line.  Parsing is Spark's CSV reader (``from_csv``), applied to
lines so that the raw text stays available for data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schemas import AIRPORT

CSV_OPTIONS = {"nullValue": "\\N", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

AIRPORT_COLUMNS = [f.name for f in AIRPORT.fields]
NUMERIC_COLUMNS = ["Airport ID", "Latitude", "Longitude", "Altitude", "Timezone"]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


AIRPORT_DDL = _ddl(AIRPORT)
AIRPORT_TEXT_DDL = _ddl(T.StructType([T.StructField(f.name, T.StringType()) for f in AIRPORT.fields]))


def parse_airport_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed airport rows from CSV text lines; other input columns are kept."""
    parsed = F.from_csv(F.col(line_col), AIRPORT_DDL, CSV_OPTIONS)
    keep = [c for c in lines.columns]
    return lines.select(*keep, parsed.alias("_airport")).select(*keep, "_airport.*")


def parse_airport_text_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The 14 fields of each line as raw text (``\\N`` becomes NULL)."""
    parsed = F.from_csv(F.col(line_col), AIRPORT_TEXT_DDL, CSV_OPTIONS)
    keep = [c for c in lines.columns]
    return lines.select(*keep, parsed.alias("_raw")).select(*keep, "_raw.*")


def airports_from_lines(airport_lines: DataFrame) -> DataFrame:
    """The airports table as loaded from a table of text lines (``line_no, line``)."""
    return parse_airport_lines(airport_lines).select(*[F.col(f"`{c}`") for c in AIRPORT_COLUMNS])


def airport_by_iata(airports: DataFrame) -> DataFrame:
    """One airport per IATA code: the one with the lowest Airport ID.

    NULL codes are dropped (they match no flight).  Ties on the ID, such as a
    line repeated verbatim, keep any one of the equal rows; the remaining
    columns break the tie so the choice is deterministic.  Result columns:
    ``IATA, airport_id, Country, Timezone, TZ``.
    """
    rank = Window.partitionBy("IATA").orderBy(
        F.col("airport_id").asc_nulls_last(),
        F.col("Country").asc_nulls_last(),
        F.col("Timezone").asc_nulls_last(),
        F.col("TZ").asc_nulls_last(),
    )
    return (
        airports.where(F.col("IATA").isNotNull())
        .select("IATA", F.col("`Airport ID`").alias("airport_id"), "Country", "Timezone", "TZ")
        .withColumn("_rank", F.row_number().over(rank))
        .where("_rank = 1")
        .drop("_rank")
    )


def read_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Airport file lines (``line_no, line``) from every file under ``path``."""
    from aerolake.sources.bookings import read_text_lines

    return read_text_lines(spark, path).select("line_no", F.col("value").alias("line"))
