"""The airport reference data and the parsed booking events as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.sources.airports import airport_by_iata as pick_airport_per_code
from aerolake.sources.airports import airports_from_lines
from aerolake.sources.bookings import valid_events
from aerolake.sources.tables import Tables


def load_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airports table read from the airport file lines (14 typed fields)."""
    return airports_from_lines(Tables(spark, tables_dir).airport_lines)


def airport_by_iata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One airport per IATA code, the one with the lowest Airport ID."""
    return pick_airport_per_code(airports_from_lines(Tables(spark, tables_dir).airport_lines))


def scan_bookings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid booking event with its parsed time and raw lists."""
    return valid_events(Tables(spark, tables_dir).booking_lines)
