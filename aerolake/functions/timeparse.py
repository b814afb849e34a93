"""Strict parsing of the feed's UTC time strings.

Only the documented layouts are accepted; anything else, including a valid
time in another layout, becomes NULL.  The layout is checked with a regular
expression first because Spark's fraction pattern also accepts fewer digits.
The trailing ``Z`` is parsed as a zone offset, so the instant does not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time layout: yyyy-MM-ddTHH:mm:ss.SSSZ
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Flight time layout: yyyy-MM-ddTHH:mm:ssZ
FLIGHT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
FLIGHT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def _strict(text: Column, shape: str, pattern: str) -> Column:
    return F.when(
        text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern))
    ).cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """Event time in exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ``, else NULL."""
    return _strict(text, EVENT_TIME_SHAPE, EVENT_TIME_PATTERN)


def parse_flight_time(text: Column) -> Column:
    """Departure or arrival in exactly ``yyyy-MM-ddTHH:mm:ssZ``, else NULL."""
    return _strict(text, FLIGHT_TIME_SHAPE, FLIGHT_TIME_PATTERN)


def period_bound(day: str) -> Column:
    """A ``yyyy-MM-dd`` period bound as the instant 00:00 UTC of that day."""
    return F.to_timestamp(F.lit(f"{day} 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX")
