"""Normalizing booking events into passengers, flights and status events.

Input is the frame of :func:`aerolake.sources.bookings.valid_events`: one row
per valid line with ``passengers`` and ``products`` arrays.  Every passenger
of an event holds every product of that event, so a passenger-leg is a
(product, passenger) pair of one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.keys import flight_key
from aerolake.functions.timeparse import parse_flight_time
from aerolake.schemas import FLIGHT_FIELDS, PASSENGER_FIELDS, STATUS_COLUMNS


def explode_passengers(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per passenger entry, with its 1-based ``passenger_pos``.

    Events without products still give their passengers; an absent, NULL or
    empty passenger list gives none.  Repeated lines give repeated rows.
    Columns named in ``also`` are kept from the event.
    """
    return events.select(
        *also,
        "file_name",
        "line_no",
        "event_ts",
        F.posexplode("passengers").alias("_pos", "_p"),
    ).select(
        *also,
        "file_name",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("passenger_pos"),
        *[F.col("_p").getField(name).alias(name) for name in PASSENGER_FIELDS],
        "event_ts",
    )


def product_flights(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per product: flight key and parsed departure and arrival.

    The key hashes the raw strings, so it is stable whether or not the times
    parse.  Events without passengers still give their products.
    """
    flight = F.col("_product").getField("flight")
    return events.select(
        *also,
        "file_name",
        "line_no",
        "event_ts",
        F.size("passengers").alias("_passenger_count"),
        F.posexplode("products").alias("_pos", "_product"),
    ).select(
        *also,
        "file_name",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("product_pos"),
        flight_key(flight).alias("flight_id"),
        parse_flight_time(flight.getField("departureDate")).alias("departureDate"),
        parse_flight_time(flight.getField("arrivalDate")).alias("arrivalDate"),
        F.col("_product").getField("bookingStatus").alias("bookingStatus"),
        *[
            flight.getField(name).alias(f"_raw_{name}")
            for name in FLIGHT_FIELDS
            if name not in ("departureDate", "arrivalDate")
        ],
        "event_ts",
        "_passenger_count",
    )


def explode_passenger_legs(
    events: DataFrame, flight_fields: tuple[str, ...] = (), also: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (product, passenger) pair of each event.

    Columns: ``file_name, line_no, product_pos, passenger_pos, uci,
    bookingStatus, flight_id, event_ts`` plus any raw ``flight_fields``.
    Only the passenger id is carried through the pairing, so the fan-out
    stays narrow.
    """
    flight = F.col("_product").getField("flight")
    products = events.select(
        *also,
        "file_name",
        "line_no",
        "event_ts",
        F.transform("passengers", lambda p: p.getField("uci")).alias("_ucis"),
        F.posexplode("products").alias("_product_pos", "_product"),
    )
    return products.select(
        *also,
        "file_name",
        "line_no",
        (F.col("_product_pos") + 1).cast("int").alias("product_pos"),
        F.col("_product").getField("bookingStatus").alias("bookingStatus"),
        flight_key(flight).alias("flight_id"),
        "event_ts",
        *[flight.getField(name).alias(name) for name in flight_fields],
        F.posexplode("_ucis").alias("_passenger_pos", "uci"),
    ).select(
        *also,
        "file_name",
        "line_no",
        "product_pos",
        (F.col("_passenger_pos") + 1).cast("int").alias("passenger_pos"),
        "uci",
        "bookingStatus",
        "flight_id",
        "event_ts",
        *flight_fields,
    )


def staged_status_events(events: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(uci, bookingStatus, flight_id, event_ts)`` of all passenger-legs.

    With event columns ``per``, those of each of their values apart.
    """
    return explode_passenger_legs(events, also=per).select(*per, *STATUS_COLUMNS).distinct()


def _newest_first(*tie_columns: str):
    return [F.col("event_ts").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in tie_columns
    ]


def staged_passengers(events: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per passenger id (NULL ids together): the entry of the newest event.

    Among entries with the same event time the greatest
    ``(age, passengerType, category, crid, tattoo, weight)`` wins, each
    descending with NULL last.  Ranking keeps only the top row per id on both
    sides of the shuffle, so a frequent passenger does not load one task.
    """
    candidates = explode_passengers(events, per)
    rank = Window.partitionBy(*per, "uci").orderBy(*_newest_first(*PASSENGER_FIELDS[1:]))
    return (
        candidates.withColumn("_rank", F.row_number().over(rank))
        .where("_rank = 1")
        .select(*per, *PASSENGER_FIELDS)
    )


STAGED_FLIGHT_COLUMNS = ["flight_id"] + FLIGHT_FIELDS


def staged_flights(events: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per flight key from products of events with at least one passenger.

    The product of the newest event wins; among equal event times the
    greatest remaining columns in output order, each descending, NULL last.
    """
    products = product_flights(events, per).where(F.col("_passenger_count") > 0)
    candidates = products.select(
        *per,
        "flight_id",
        *[
            F.col(name) if name in ("departureDate", "arrivalDate") else F.col(f"_raw_{name}").alias(name)
            for name in FLIGHT_FIELDS
        ],
        "event_ts",
    )
    rank = Window.partitionBy(*per, "flight_id").orderBy(*_newest_first(*FLIGHT_FIELDS))
    return (
        candidates.withColumn("_rank", F.row_number().over(rank))
        .where("_rank = 1")
        .select(*per, *STAGED_FLIGHT_COLUMNS)
    )
