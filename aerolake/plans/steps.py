"""Single steps of the jobs, each runnable on its own over the stored tables.

The end-to-end jobs chain these steps; exposing each one lets a user inspect
an intermediate result (say, the flights after only the origin lookup) and
lets tests pin every step separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.calendar import day_of_week, local_departure, season
from aerolake.functions.timeparse import period_bound
from aerolake.operators import normalize
from aerolake.operators.enrich import sized_broadcast
from aerolake.plans.legs import CONFIRMED_LEG_COLUMNS, LegOptions, current_status, flight_legs
from aerolake.plans.reports import COUNTRY_KEYS, WEEKDAY_SEASON_KEYS, finish, report_partials, weekday_season_report
from aerolake.schemas import FLIGHT_FIELDS, PASSENGER_FIELDS, STATUS_COLUMNS
from aerolake.session import scratch_dir
from aerolake.sources.bookings import valid_events
from aerolake.sources.sinks import report_order, write_report_csv
from aerolake.sources.tables import Tables

REPORT_CSV_SCHEMA = (
    "destinationCountry string, dayOfWeek int, season string, number_of_passengers bigint, "
    "number_of_adults bigint, number_of_children bigint, average_age double"
)


# -- parsing and flattening ----------------------------------------------------


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger-legs with every passenger and flight field lifted to a column."""
    events = valid_events(Tables(spark, tables_dir).booking_lines)
    pairs = events.select(
        "file_name",
        "line_no",
        "event_ts",
        F.posexplode("products").alias("_i", "_product"),
    ).select(
        "file_name",
        "line_no",
        "event_ts",
        (F.col("_i") + 1).alias("product_pos"),
        F.col("_product.bookingStatus").alias("bookingStatus"),
        F.col("_product.flight.*"),
    )
    people = events.select("file_name", "line_no", F.posexplode("passengers").alias("_j", "_p")).select(
        "file_name", "line_no", (F.col("_j") + 1).alias("passenger_pos"), F.col("_p.*")
    )
    return pairs.join(people, ["file_name", "line_no"]).select(
        "file_name", "line_no", "product_pos", "passenger_pos", *PASSENGER_FIELDS, "bookingStatus", *FLIGHT_FIELDS, "event_ts"
    )


def project_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger-legs split into the status-event columns and the flight key."""
    legs = normalize.explode_passenger_legs(valid_events(Tables(spark, tables_dir).booking_lines))
    return legs.select(*STATUS_COLUMNS)


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and parsed event time of every valid event."""
    events = valid_events(Tables(spark, tables_dir).booking_lines)
    return events.select("file_name", "line_no", "timestamp", "event_ts")


def parse_flight_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight key and parsed departure and arrival of every product."""
    events = valid_events(Tables(spark, tables_dir).booking_lines)
    return normalize.product_flights(events).select(
        "file_name", "line_no", "product_pos", "flight_id", "departureDate", "arrivalDate"
    )


def parse_period_bounds(
    spark: SparkSession, tables_dir: str, start: str = "2019-04-01", end: str = "2019-06-30"
) -> DataFrame:
    """Current status rows with the period bounds they were tested against."""
    history = Tables(spark, tables_dir).history
    current = current_status(history, LegOptions(carrier=None, origin_country=None, status=None))
    return current.select(
        *STATUS_COLUMNS,
        period_bound(start).alias("period_start"),
        period_bound(end).alias("period_end"),
        F.col("event_ts").between(period_bound(start), period_bound(end)).alias("in_period"),
    )


# -- lookups and joins ----------------------------------------------------------


def _airport_side(spark: SparkSession, tables_dir: str, role: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    flights = normalize.staged_flights(valid_events(t.booking_lines))
    lookup, _ = sized_broadcast(t.airport_codes.select("IATA", "Country", "Timezone"))
    side = lookup.select(
        F.col("IATA").alias("_code"),
        F.col("Country").alias(f"{role}Country"),
        F.col("Timezone").alias(f"{role}Timezone"),
    )
    return flights, side


def join_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with the origin airport's country and UTC offset."""
    flights, side = _airport_side(spark, tables_dir, "origin")
    return flights.join(side, F.col("originAirport") == F.col("_code"), "left").drop("_code")


def join_destination_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with the destination airport's country and UTC offset."""
    flights, side = _airport_side(spark, tables_dir, "destination")
    return flights.join(side, F.col("destinationAirport") == F.col("_code"), "left").drop("_code")


def join_flights_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current confirmed pairs attached to the carrier's flights from the country."""
    t = Tables(spark, tables_dir)
    legs = flight_legs(t.history, t.flights, LegOptions())
    return legs.select(*STATUS_COLUMNS, "destinationCountry", "departureDate", "localDeparture", "dayOfWeek", "season")


def join_passenger_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Those legs with the stored passenger's age and type (NULL ids drop out)."""
    from aerolake.plans.legs import confirmed_legs

    t = Tables(spark, tables_dir)
    return confirmed_legs(t.history, t.flights, t.passengers, LegOptions()).select(*CONFIRMED_LEG_COLUMNS)


# -- calendar ----------------------------------------------------------------------


def local_departure_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure plus the origin's UTC offset truncated to whole hours."""
    flights = Tables(spark, tables_dir).flights
    return flights.select(
        "flight_id",
        "departureDate",
        "originTimezone",
        local_departure(F.col("departureDate"), F.col("originTimezone")).alias("localDeparture"),
    )


def local_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local weekday of every departure, 1 = Sunday ... 7 = Saturday."""
    local = local_departure(F.col("departureDate"), F.col("originTimezone"))
    return Tables(spark, tables_dir).flights.select("flight_id", day_of_week(local).alias("dayOfWeek"))


def local_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local month of every departure (the input of the season)."""
    local = local_departure(F.col("departureDate"), F.col("originTimezone"))
    return Tables(spark, tables_dir).flights.select("flight_id", F.month(local).alias("month"))


def season_of_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Northern season of every local departure (unknown time: Winter)."""
    local = local_departure(F.col("departureDate"), F.col("originTimezone"))
    return Tables(spark, tables_dir).flights.select("flight_id", season(local).alias("season"))


# -- measures ------------------------------------------------------------------------


def _country_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerolake.plans.legs import confirmed_legs

    t = Tables(spark, tables_dir)
    return report_partials(confirmed_legs(t.history, t.flights, t.passengers, LegOptions()), COUNTRY_KEYS)


def count_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed passenger-legs per destination country (NULL a group)."""
    return _country_partials(spark, tables_dir).select("destinationCountry", "number_of_passengers")


def count_adults_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adults (ADT) and children (CHD) among them; 0 when there are none."""
    return _country_partials(spark, tables_dir).select(
        "destinationCountry", "number_of_adults", "number_of_children"
    )


def average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean known age per destination country, rounded half-up to 2 decimals."""
    return finish(_country_partials(spark, tables_dir), COUNTRY_KEYS).select("destinationCountry", "average_age")


def sort_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday-and-season report in report order: most passengers first."""
    t = Tables(spark, tables_dir)
    return weekday_season_report(t.history, t.flights, t.passengers)


# -- sinks, read back ------------------------------------------------------------------


def sink_report_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The weekday-and-season report written as one CSV file, read back.

    The file goes to ``target`` (default: a new folder under the session's
    checkpoint root); reading it back with the report schema gives the same
    rows in the same order.
    """
    t = Tables(spark, tables_dir)
    path = target or scratch_dir(spark, "report-csv")
    write_report_csv(
        weekday_season_report(t.history, t.flights, t.passengers), path, report_order(WEEKDAY_SEASON_KEYS)
    )
    return spark.read.schema(REPORT_CSV_SCHEMA).option("header", "true").csv(path)
