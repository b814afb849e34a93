"""Column expressions shared by the jobs (all built-in Spark SQL functions)."""

from aerolake.functions.calendar import (
    day_of_week,
    local_departure,
    season,
)
from aerolake.functions.keys import flight_key
from aerolake.functions.matching import matches
from aerolake.functions.timeparse import parse_event_time, parse_flight_time

__all__ = [
    "day_of_week",
    "flight_key",
    "local_departure",
    "matches",
    "parse_event_time",
    "parse_flight_time",
    "season",
]
