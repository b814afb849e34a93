"""Attaching airport attributes to flights, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import planned_size

# Dimensions at or below this many rows are broadcast to every task; larger
# ones are joined by shuffle.  Airport files hold a few thousand rows.
BROADCAST_ROW_LIMIT = 2_000_000
# Inputs whose planned size (compressed scan bytes of the projected columns)
# is below this are broadcast without counting.
BROADCAST_ESTIMATE_BYTES = 8 * 1024 * 1024


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` is provably small.

    Small means a planned size under ``BROADCAST_ESTIMATE_BYTES`` (free), or
    else at most ``max_rows`` rows (default ``BROADCAST_ROW_LIMIT``) by an
    actual count over the pruned input.  Otherwise returns ``(df, False)``
    and the caller's join shuffles instead.
    """
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    small = planned_size(df) <= BROADCAST_ESTIMATE_BYTES or (
        limit > 0 and df.limit(limit + 1).count() <= limit
    )
    return (F.broadcast(df) if small else df), small


def enrich_with_airports(flights: DataFrame, airports_by_code: DataFrame) -> DataFrame:
    """Add origin and destination country and UTC offset from an airport lookup.

    ``airports_by_code`` has one row per IATA code (``IATA, Country,
    Timezone``).  The joins are left joins on exact codes, so flights are
    never dropped or duplicated; a NULL or unknown code gives NULLs.
    """
    lookup, _ = sized_broadcast(airports_by_code.select("IATA", "Country", "Timezone"))
    origin = lookup.select(
        F.col("IATA").alias("_o_code"),
        F.col("Country").alias("originCountry"),
        F.col("Timezone").alias("originTimezone"),
    )
    destination = lookup.select(
        F.col("IATA").alias("_d_code"),
        F.col("Country").alias("destinationCountry"),
        F.col("Timezone").alias("destinationTimezone"),
    )
    return (
        flights.join(origin, F.col("originAirport") == F.col("_o_code"), "left")
        .join(destination, F.col("destinationAirport") == F.col("_d_code"), "left")
        .drop("_o_code", "_d_code")
    )
