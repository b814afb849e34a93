"""Capacity planning: demand by week, booking pace, missing routes, double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.operators.enrich import sized_broadcast
from aerolake.operators.latest import latest_per_pair
from aerolake.plans.insights import ANY_FLIGHT, itineraries_of
from aerolake.plans.legs import LegOptions, confirmed_legs, select_flights
from aerolake.sources.tables import Tables

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def route_demand_by_week_of(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Confirmed legs and their flights per route, carrier, local departure week and season."""
    legs = confirmed_legs(history, flights, passengers, ANY_FLIGHT)
    week = F.to_date(F.date_trunc("week", "localDeparture")).alias("week")
    return legs.groupBy("originAirport", "destinationAirport", "operatingAirline", week, "season").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_distinct("flight_id").alias("flights")
    )


def overlapping_legs_of(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Pairs of confirmed legs of one passenger that are in the air together."""
    confirmed = latest_per_pair(history).where("bookingStatus = 'CONFIRMED' AND uci IS NOT NULL").select("uci", "flight_id")
    legs = confirmed.join(
        flights.where("departureDate < arrivalDate").select("flight_id", "departureDate", "arrivalDate"), "flight_id"
    )
    one, other = legs.alias("one"), legs.alias("other")
    together = (
        (F.col("one.uci") == F.col("other.uci"))
        & (F.col("one.flight_id") < F.col("other.flight_id"))
        & (F.col("one.departureDate") < F.col("other.arrivalDate"))
        & (F.col("other.departureDate") < F.col("one.arrivalDate"))
    )
    return one.join(other, together).select(
        "one.uci",
        "one.flight_id",
        F.col("other.flight_id").alias("other_flight_id"),
        F.greatest("one.departureDate", "other.departureDate").alias("overlap_start"),
        F.least("one.arrivalDate", "other.arrivalDate").alias("overlap_end"),
    )


def new_route_candidates_of(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Airport pairs joined by connecting trips but by no stored flight."""
    places = ["originAirport", "destinationAirport", "originCountry", "destinationCountry"]
    legs = itineraries_of(history, flights).join(flights.select("flight_id", *places), "flight_id")
    trips = legs.groupBy("uci", "trip_no").agg(
        F.min_by(F.struct("originAirport", "originCountry"), "leg_no").alias("first"),
        F.max_by(F.struct("destinationAirport", "destinationCountry"), "leg_no").alias("last"),
        F.count(F.lit(1)).alias("legs"),
    ).where("legs > 1")
    direct = flights.select("originAirport", "destinationAirport").distinct()
    return (
        trips.select("uci", "first.*", "last.*")
        .where("originAirport != destinationAirport")
        .join(direct, ["originAirport", "destinationAirport"], "left_anti")
        .groupBy("originAirport", "destinationAirport")
        .agg(
            F.min("originCountry").alias("originCountry"),
            F.min("destinationCountry").alias("destinationCountry"),
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("uci").alias("passengers"),
        )
    )


def booking_curve_of(history: DataFrame, flights: DataFrame, options: LegOptions = LegOptions()) -> DataFrame:
    """Passengers held each whole week before departure, over departed flights.

    A status holds from its event to the pair's next one, so each confirmed
    stretch covers a run of weeks and no instant is looked up on its own.
    """
    newest = history.agg(F.max("event_ts").alias("newest"))
    departed = select_flights(flights, options).crossJoin(F.broadcast(newest)).where("departureDate <= newest")
    departed, _ = sized_broadcast(departed.select("flight_id", "departureDate", "destinationCountry"))
    # At equal times the first status in code-point order counts, NULL last.
    status = F.min(F.struct(F.col("bookingStatus").isNull().alias("unknown"), "bookingStatus"))["bookingStatus"]
    events = (
        history.where("uci IS NOT NULL AND event_ts IS NOT NULL")
        .join(departed, "flight_id")
        .groupBy("uci", "flight_id", "event_ts", "departureDate", "destinationCountry")
        .agg(status.alias("status"))
    )
    following = F.lead("event_ts").over(Window.partitionBy("uci", "flight_id").orderBy("event_ts"))
    weeks_to_departure = lambda ts: F.floor((F.unix_micros("departureDate") - F.unix_micros(ts)) / WEEK_MICROS).cast("int")
    held = events.withColumn("until", following).where("status = 'CONFIRMED'").select(
        "destinationCountry",
        F.coalesce(F.greatest(weeks_to_departure(F.col("until")) + 1, F.lit(0)), F.lit(0)).alias("last"),
        weeks_to_departure(F.col("event_ts")).alias("first"),
    )
    return (
        held.where("first >= last")
        .select("destinationCountry", F.explode(F.sequence("last", "first")).alias("weeks_before"))
        .groupBy("destinationCountry", "weeks_before")
        .agg(F.count(F.lit(1)).alias("passengers"))
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def route_demand_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed passenger-legs per route, carrier and departure week."""
    t = Tables(spark, tables_dir)
    return route_demand_by_week_of(t.history, t.flights, t.passengers)


def overlapping_confirmed_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers confirmed on two flights that are in the air at the same time."""
    t = Tables(spark, tables_dir)
    return overlapping_legs_of(t.history, t.flights)


def new_route_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pairs travelled only by connecting, with their demand."""
    t = Tables(spark, tables_dir)
    return new_route_candidates_of(t.history, t.flights)


def booking_curve_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed passengers each week before departure, per destination country."""
    t = Tables(spark, tables_dir)
    return booking_curve_of(t.history, t.flights)
