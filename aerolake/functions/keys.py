"""The flight surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw flight fields hashed into the key, in key order.
FLIGHT_KEY_PARTS = [
    "arrivalDate",
    "departureDate",
    "originAirport",
    "destinationAirport",
    "operatingAirline",
]


def flight_key(flight: Column) -> Column:
    """Lower-case hex MD5 of the '|'-joined raw key strings, NULL parts skipped.

    ``flight`` is the raw flight struct of a product.  The key hashes the
    strings as delivered, before any time parsing, so a time that does not
    parse still distinguishes flights.  A product without a flight hashes the
    empty string.
    """
    parts = [flight.getField(name) for name in FLIGHT_KEY_PARTS]
    return F.md5(F.concat_ws("|", *parts))
