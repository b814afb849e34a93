"""Confirmed passenger-legs: the input of every demand report.

A confirmed leg is a passenger-flight pair whose *current* status (the newest
event over the whole history) is confirmed, on a flight of the chosen
operating carrier leaving the chosen origin country, joined to the stored
passenger.  Ranking happens before the status and period tests, so a later
cancellation removes a leg even when the period would have kept the earlier
confirmation.

Plan shape (checked with ``explain``):

* the carrier's flights are filtered at the Parquet scan (pushed filters);
* when that flight set is provably small it is broadcast, and the history is
  semi-joined to it *before* ranking -- safe because ``flight_id`` is part of
  the ranking key -- so only relevant history rows are shuffled;
* otherwise the history is ranked first and joined by shuffle, where adaptive
  execution splits the partition of a very busy flight;
* passengers are joined by shuffle on ``uci`` (NULL ids are filtered out
  before the exchange).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.calendar import (
    IANA,
    WHOLE_HOURS,
    day_of_week,
    local_departure,
    season,
)
from aerolake.functions.matching import matches
from aerolake.functions.timeparse import period_bound
from aerolake.operators.enrich import sized_broadcast
from aerolake.operators.latest import in_period, latest_per_pair, lower_bound
from aerolake.session import use_utc

# Flights of this many rows or fewer are broadcast to the history scan.
FLIGHT_BROADCAST_ROWS = 200_000


def flight_broadcast_rows() -> int:
    return FLIGHT_BROADCAST_ROWS


@dataclass(frozen=True)
class LegOptions:
    """Which legs count.  Defaults reproduce the standard report."""

    carrier: str | None = "KL"
    origin_country: str | None = "Netherlands"
    status: str | None = "CONFIRMED"
    start: str | None = None
    end: str | None = None
    include_end_day: bool = False
    ignore_case: bool = False
    local_time: str = WHOLE_HOURS

    def with_period(self, start: str | None, end: str | None) -> "LegOptions":
        return replace(self, start=start, end=end)


def select_flights(
    flights: DataFrame,
    options: LegOptions,
    origin_zones: DataFrame | None = None,
) -> DataFrame:
    """Flights of the carrier from the origin country, with local calendar columns.

    Adds ``localDeparture``, ``dayOfWeek`` and ``season``.  With local time
    mode ``iana``, ``origin_zones`` (``IATA, TZ``, one row per code) supplies
    the origin's zone name.
    """
    spark = flights.sparkSession
    use_utc(spark)
    cond = F.lit(True)
    if options.carrier is not None:
        cond = cond & matches(F.col("operatingAirline"), options.carrier, options.ignore_case)
    if options.origin_country is not None:
        cond = cond & matches(F.col("originCountry"), options.origin_country, options.ignore_case)
    selected = flights.where(cond)
    zone = None
    if options.local_time == IANA:
        if origin_zones is None:
            raise ValueError("local time mode 'iana' needs the airport zones")
        zones, _ = sized_broadcast(
            origin_zones.select(F.col("IATA").alias("_zone_code"), F.col("TZ").alias("_origin_zone"))
        )
        selected = selected.join(zones, F.col("originAirport") == F.col("_zone_code"), "left")
        zone = F.col("_origin_zone")
    local = local_departure(
        F.col("departureDate"), F.col("originTimezone"), options.local_time, zone, spark
    )
    selected = (
        selected.withColumn("localDeparture", local)
        .withColumn("dayOfWeek", day_of_week(F.col("localDeparture")))
        .withColumn("season", season(F.col("localDeparture")))
    )
    return selected.drop("_zone_code", "_origin_zone")


def current_status(history: DataFrame, options: LegOptions) -> DataFrame:
    """Current status rows of the wanted status (any when None) inside the period.

    A history stored by ``event_date`` is read from the period's first day on.
    """
    bound = lower_bound(options.start, options.end)
    if bound is not None:
        history = history.where(bound)
        if "event_date" in history.columns:
            history = history.where(F.col("event_date") >= F.to_date(period_bound(options.start)))
    history = history.drop("event_date")
    kept = latest_per_pair(history)
    if options.status is not None:
        kept = kept.where(matches(F.col("bookingStatus"), options.status, options.ignore_case))
    period = in_period(options.start, options.end, options.include_end_day)
    return kept.where(period) if period is not None else kept


def flight_legs(
    history: DataFrame,
    flights: DataFrame,
    options: LegOptions,
    origin_zones: DataFrame | None = None,
) -> DataFrame:
    """Current legs of the wanted status on the selected flights (no passenger join).

    Columns: the four history columns plus every selected-flight column and
    the calendar columns.
    """
    selected = select_flights(flights, options, origin_zones)
    flight_side, small = sized_broadcast(selected, flight_broadcast_rows())
    if small:
        history = history.join(flight_side.select("flight_id"), "flight_id", "left_semi")
    current = current_status(history, options)
    return current.join(flight_side, "flight_id", "inner")


def confirmed_legs(
    history: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    options: LegOptions = LegOptions(),
    origin_zones: DataFrame | None = None,
) -> DataFrame:
    """Current confirmed legs joined to their flight and stored passenger.

    One row per kept pair and matching passenger row; a NULL ``uci`` matches
    nothing.
    """
    legs = flight_legs(history, flights, options, origin_zones)
    people = passengers.select("uci", "age", "passengerType", "category", "crid", "tattoo", "weight")
    return legs.join(people, "uci", "inner")


CONFIRMED_LEG_COLUMNS = [
    "uci",
    "flight_id",
    "event_ts",
    "destinationCountry",
    "dayOfWeek",
    "season",
    "age",
    "passengerType",
]
