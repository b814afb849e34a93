"""Current booking status, status at a past instant, and the legs behind reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.calendar import day_of_week, local_departure, season
from aerolake.operators.latest import in_period, latest_per_pair, status_as_of
from aerolake.plans.legs import CONFIRMED_LEG_COLUMNS, LegOptions, confirmed_legs
from aerolake.schemas import FLIGHT_STORE_COLUMNS, STATUS_COLUMNS
from aerolake.sources.tables import Tables


def latest_booking_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest status row of every (uci, flight_id) over the whole history."""
    return latest_per_pair(Tables(spark, tables_dir).history).select(*STATUS_COLUMNS)


def confirmed_bookings(spark: SparkSession, tables_dir: str, status: str = "CONFIRMED") -> DataFrame:
    """Pairs whose current status is exactly ``status``."""
    latest = latest_per_pair(Tables(spark, tables_dir).history)
    return latest.where(F.col("bookingStatus") == F.lit(status)).select(*STATUS_COLUMNS)


def bookings_in_period(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = "2019-04-01",
    end: str | None = "2019-06-30",
) -> DataFrame:
    """Current status rows whose newest event lies in [start, end] (00:00 UTC bounds).

    Any status is kept.  Without both bounds every current row is kept.
    """
    latest = latest_per_pair(Tables(spark, tables_dir).history).select(*STATUS_COLUMNS)
    period = in_period(start, end)
    return latest.where(period) if period is not None else latest


def booking_status_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2019-06-01 00:00:00"
) -> DataFrame:
    """Each pair's status as it stood at ``as_of``, ignoring later events."""
    return status_as_of(Tables(spark, tables_dir).history, as_of).select(*STATUS_COLUMNS)


def carrier_departures_from_country(
    spark: SparkSession, tables_dir: str, carrier: str = "KL", origin_country: str = "Netherlands"
) -> DataFrame:
    """Stored flights of the operating carrier leaving the country (exact match)."""
    flights = Tables(spark, tables_dir).flights
    return flights.where(
        (F.col("operatingAirline") == F.lit(carrier)) & (F.col("originCountry") == F.lit(origin_country))
    ).select(*FLIGHT_STORE_COLUMNS)


def departure_calendar(flights: DataFrame) -> DataFrame:
    """Local departure (whole-hour offset, no daylight saving), weekday and season."""
    local = local_departure(F.col("departureDate"), F.col("originTimezone"))
    return flights.select(
        "flight_id",
        local.alias("localDeparture"),
        day_of_week(local).alias("dayOfWeek"),
        season(local).alias("season"),
    )


def local_departure_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored flight's local departure time, weekday and northern season."""
    return departure_calendar(Tables(spark, tables_dir).flights)


def confirmed_passenger_legs(
    spark: SparkSession, tables_dir: str, carrier: str = "KL", origin_country: str = "Netherlands"
) -> DataFrame:
    """Confirmed legs of the carrier's departures from the country, with passenger details."""
    t = Tables(spark, tables_dir)
    options = LegOptions(carrier=carrier, origin_country=origin_country)
    return confirmed_legs(t.history, t.flights, t.passengers, options).select(*CONFIRMED_LEG_COLUMNS)

