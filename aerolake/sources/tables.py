"""Reading named tables from a folder of Parquet tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files).  The stores a
pipeline writes use the same layout, so the jobs read delivered tables and
their own outputs the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import use_utc

AIRPORT_LINES = "airport_csv"
BOOKING_LINES = "booking_lines"
FLIGHT_STORE = "flight_store"
PASSENGER_STORE = "passenger_store"
STATUS_HISTORY = "status_history"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the tables folder ``base``."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


class Tables:
    """The delivered tables and stores of one tables folder.

    Each property reads lazily; nothing is scanned until an action runs, and
    column pruning and filters reach the Parquet scans.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        use_utc(spark)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def history(self) -> DataFrame:
        return self.read(STATUS_HISTORY)

    @property
    def flights(self) -> DataFrame:
        return self.read(FLIGHT_STORE)

    @property
    def passengers(self) -> DataFrame:
        return self.read(PASSENGER_STORE)

    @property
    def booking_lines(self) -> DataFrame:
        return self.read(BOOKING_LINES)

    @property
    def airport_lines(self) -> DataFrame:
        return self.read(AIRPORT_LINES)

    @property
    def airports(self) -> DataFrame:
        """Airports parsed from the airport file lines."""
        from aerolake.sources.airports import airports_from_lines

        return airports_from_lines(self.airport_lines)

    @property
    def airport_codes(self) -> DataFrame:
        """One airport per IATA code (lowest Airport ID)."""
        from aerolake.sources.airports import airport_by_iata

        return airport_by_iata(self.airports)
