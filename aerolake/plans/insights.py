"""Network and demand analytics over the stores.

These answer planning questions beyond the two standard reports: demand per
route and flight, booking pace and lead time, status movements, travellers
and trips, and sketch-based estimates for quick answers at scale.  All of them
start from the current status per passenger and flight
(``aerolake.operators.latest``), so a later cancellation always withdraws a
leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import null_safe_join
from aerolake.operators.latest import latest_per_pair
from aerolake.operators.quantiles import lower_median
from aerolake.plans.legs import LegOptions, confirmed_legs, flight_legs
from aerolake.plans.reports import WEEKDAY_SEASON_KEYS, finish
from aerolake.schemas import STATUS_COLUMNS
from aerolake.session import checkpoint_root
from aerolake.sources.tables import Tables

ANY_FLIGHT = LegOptions(carrier=None, origin_country=None)


def _confirmed_pairs(history: DataFrame) -> DataFrame:
    latest = latest_per_pair(history)
    return latest.where((F.col("bookingStatus") == "CONFIRMED") & F.col("uci").isNotNull())


def _top_k(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its own
    k best); the final ranking runs on those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns).orderBy("rank")


# ---------------------------------------------------------------------------
# Routes, flights, carriers


def route_demand_of(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    route = ["originAirport", "destinationAirport", "operatingAirline"]
    legs = confirmed_legs(history, flights, passengers, ANY_FLIGHT)
    return legs.groupBy(*route).agg(
        F.min("originCountry").alias("originCountry"),
        F.min("destinationCountry").alias("destinationCountry"),
        F.count(F.lit(1)).alias("passengers"),
        F.count_distinct("flight_id").alias("flights"),
    )


def manifest_counts_of(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Confirmed passengers per stored flight, split by type.

    Legs are aggregated per flight before the flight details are joined, so a
    busy flight becomes one row before any join.
    """
    legs = _confirmed_pairs(history).select("uci", "flight_id").join(
        passengers.select("uci", "age", "passengerType"), "uci", "inner"
    )
    ptype = F.col("passengerType")
    per_flight = legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(ptype == "ADT").alias("adults"),
        F.count_if(ptype == "CHD").alias("children"),
        F.count_if(ptype == "INF").alias("infants"),
        F.count_if(F.col("age").isNull()).alias("unknown_age"),
    )
    details = flights.select("flight_id", "departureDate", "originAirport", "destinationAirport", "operatingAirline")
    return details.join(per_flight, "flight_id", "inner").select(
        "flight_id",
        "departureDate",
        "originAirport",
        "destinationAirport",
        "operatingAirline",
        "passengers",
        "adults",
        "children",
        "infants",
        "unknown_age",
    )


def codeshares_of(flights: DataFrame) -> DataFrame:
    op, mk = F.col("operatingAirline"), F.col("marketingAirline")
    return (
        flights.where(op.isNotNull() & mk.isNotNull() & (op != mk))
        .groupBy("operatingAirline", "marketingAirline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


# ---------------------------------------------------------------------------
# Status dynamics


def cancellation_rates_of(history: DataFrame, flights: DataFrame, options: LegOptions) -> DataFrame:
    legs = flight_legs(history, flights, LegOptions(
        carrier=options.carrier, origin_country=options.origin_country, status=None
    ))
    status = F.col("bookingStatus")
    return (
        legs.groupBy("destinationCountry")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(status == "CONFIRMED").alias("confirmed"),
            F.count_if(status == "CANCELLED").alias("cancelled"),
        )
        .select(
            "destinationCountry",
            "pairs",
            "confirmed",
            "cancelled",
            (F.col("cancelled") / F.col("pairs")).cast("double").alias("cancel_rate"),
        )
    )


def transitions_of(history: DataFrame) -> DataFrame:
    """Consecutive status pairs per passenger and flight (exact repeats once).

    Rows of a pair are ordered by time (NULL last), then status (NULL last).
    Previous-row lookups run within (pair, UTC day) slices, so one pair with
    very many events is spread over its days instead of sorted in one task;
    the transition into each slice's first row comes from the previous
    non-empty slice, found on the much smaller per-slice summary.
    """
    rows = history.select(*STATUS_COLUMNS).distinct().withColumn("_day", F.to_date("event_ts"))
    step_order = [F.col("event_ts").asc_nulls_last(), F.col("bookingStatus").asc_nulls_last()]
    in_slice = Window.partitionBy("uci", "flight_id", "_day").orderBy(*step_order)
    ranked = rows.withColumn("_pos", F.row_number().over(in_slice)).withColumn(
        "from_status", F.lag("bookingStatus").over(in_slice)
    )
    inner = ranked.where(F.col("_pos") > 1).select(
        "uci", "flight_id", "from_status", F.col("bookingStatus").alias("to_status")
    )
    order_key = F.struct(F.col("event_ts").isNull(), "event_ts", F.col("bookingStatus").isNull(), "bookingStatus")
    slices = rows.groupBy("uci", "flight_id", "_day").agg(
        F.min(order_key).alias("_first"), F.max(order_key).alias("_last")
    )
    across = Window.partitionBy("uci", "flight_id").orderBy(F.col("_day").asc_nulls_last())
    boundary = (
        slices.withColumn("_prev_last", F.lag("_last").over(across))
        .where(F.col("_prev_last").isNotNull())
        .select(
            "uci",
            "flight_id",
            F.col("_prev_last.bookingStatus").alias("from_status"),
            F.col("_first.bookingStatus").alias("to_status"),
        )
    )
    steps = inner.unionByName(boundary)
    per_pair = steps.groupBy("from_status", "to_status", "uci", "flight_id").agg(
        F.count(F.lit(1)).alias("_t")
    )
    return per_pair.groupBy("from_status", "to_status").agg(
        F.sum("_t").cast("long").alias("transitions"), F.count(F.lit(1)).alias("pairs")
    )


def weekly_bookings_of(history: DataFrame, flights: DataFrame, options: LegOptions) -> DataFrame:
    selected = flights.where(
        (F.col("operatingAirline") == F.lit(options.carrier))
        & (F.col("originCountry") == F.lit(options.origin_country))
    ).select("flight_id", "destinationCountry")
    rows = history.select(*STATUS_COLUMNS).where(F.col("event_ts").isNotNull()).join(
        selected.select("flight_id"), "flight_id", "left_semi"
    ).distinct()
    status = F.col("bookingStatus")
    return (
        rows.join(selected, "flight_id", "inner")
        .withColumn("week", F.to_date(F.date_trunc("week", F.col("event_ts"))))
        .groupBy("destinationCountry", "week")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(status == "CONFIRMED").alias("confirmations"),
            F.count_if(status == "CANCELLED").alias("cancellations"),
        )
    )


def lead_times_of(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Days from a pair's first known event to departure, per destination country."""
    legs = confirmed_legs(history, flights, passengers, LegOptions()).where(
        F.col("departureDate").isNotNull()
    )
    first_event = (
        history.where(F.col("event_ts").isNotNull() & F.col("uci").isNotNull())
        .join(legs.select("flight_id").distinct(), "flight_id", "left_semi")
        .groupBy("uci", "flight_id")
        .agg(F.min("event_ts").alias("_first"))
    )
    timed = legs.join(first_event, ["uci", "flight_id"], "inner").select(
        "destinationCountry",
        ((F.unix_micros("departureDate") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)).alias("lead_days"),
    )
    # The statistics and the two median passes all read these rows; a
    # reliable checkpoint computes the ranking and joins once.
    checkpoint_root(timed.sparkSession)
    timed = timed.checkpoint(eager=True)
    stats = timed.groupBy("destinationCountry").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )
    median = lower_median(timed, ["destinationCountry"], "lead_days", "median_lead_days")
    return null_safe_join(stats, median, ["destinationCountry"], "left")


# ---------------------------------------------------------------------------
# Passengers and days


AGE_BANDS = [
    ("0-1", 0, 1),
    ("2-11", 2, 11),
    ("12-17", 12, 17),
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-64", 45, 64),
    ("65-120", 65, 120),
]


def age_band(age) -> F.Column:
    band = F.when(age.isNull(), F.lit("unknown")).when((age < 0) | (age > 120), F.lit("invalid"))
    for name, lo, hi in AGE_BANDS:
        band = band.when(age.between(lo, hi), F.lit(name))
    return band


def age_distribution_of(legs: DataFrame) -> DataFrame:
    per_band = legs.groupBy("destinationCountry", age_band(F.col("age")).alias("band")).agg(
        F.count(F.lit(1)).alias("legs")
    )
    country_total = F.sum("legs").over(Window.partitionBy("destinationCountry"))
    return per_band.withColumn("share", (F.col("legs") / country_total).cast("double"))


def top_country_by_day_of(legs: DataFrame) -> DataFrame:
    per_day = (
        legs.where(F.col("event_ts").isNotNull() & F.col("destinationCountry").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "destinationCountry")
        .agg(F.count(F.lit(1)).alias("number_of_passengers"))
    )
    best = Window.partitionBy("day").orderBy(
        F.col("number_of_passengers").desc(), F.col("destinationCountry").asc()
    )
    return (
        per_day.withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select("day", "destinationCountry", "number_of_passengers")
        .orderBy("day")
    )


def itineraries_of(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Chain each passenger's confirmed legs into trips.

    A leg continues the trip when it leaves from where the previous leg
    landed, no earlier than that arrival and at most 24 hours after it.
    """
    legs = _confirmed_pairs(history).select("uci", "flight_id").join(
        flights.select("flight_id", "originAirport", "destinationAirport", "departureDate", "arrivalDate"),
        "flight_id",
    ).where(F.col("departureDate").isNotNull())
    order = Window.partitionBy("uci").orderBy("departureDate", "flight_id")
    prev_dest = F.lag("destinationAirport").over(order)
    prev_arr = F.lag("arrivalDate").over(order)
    continues = (
        (F.col("originAirport") == prev_dest)
        & prev_arr.isNotNull()
        & (F.col("departureDate") >= prev_arr)
        & (F.col("departureDate") <= F.timestamp_add("HOUR", F.lit(24), prev_arr))
    )
    marked = legs.withColumn(
        "_new_trip", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)
    ).withColumn("trip_no", F.sum("_new_trip").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    in_trip = Window.partitionBy("uci", "trip_no").orderBy("departureDate", "flight_id")
    return marked.select(
        "uci",
        "flight_id",
        F.col("trip_no").cast("int").alias("trip_no"),
        F.row_number().over(in_trip).cast("int").alias("leg_no"),
    )


# ---------------------------------------------------------------------------
# Estimates


def approx_distinct_passengers_of(legs: DataFrame) -> DataFrame:
    """Estimated distinct passengers per country (about 1% error).

    The sketch counts small groups almost exactly, where one passenger more or
    less would already be several percent.
    """
    return legs.groupBy("destinationCountry").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uci", 14)).cast("double").alias("approx_passengers"),
        F.count(F.lit(1)).alias("legs"),
    )


def approx_age_quantiles_of(legs: DataFrame) -> DataFrame:
    """Sketch-based median and 90th percentile of known ages per country."""
    q = F.percentile_approx("age", F.array(F.lit(0.5), F.lit(0.9)), 10_000)
    return legs.groupBy("destinationCountry").agg(
        F.count("age").alias("n"), q.alias("_q")
    ).select(
        "destinationCountry",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def top_destinations_of(history: DataFrame, flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` destination airports with the most confirmed legs.

    Counts are exact (map-side combined per airport, a bounded set), which is
    well inside the allowed error and cheaper than a sketch here.
    """
    per_airport = (
        _confirmed_pairs(history)
        .select("flight_id")
        .join(flights.select("flight_id", "destinationAirport"), "flight_id")
        .where(F.col("destinationAirport").isNotNull())
        .groupBy("destinationAirport")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_legs"))
    )
    return per_airport.orderBy(F.col("approx_legs").desc(), "destinationAirport").limit(k)


def pair_sample(history: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """History rows of a seeded random share of the (uci, flight_id) pairs.

    A pair is kept when a seeded hash of the pair, scaled to [0, 1), falls
    below ``fraction``; every row of a kept pair stays, so its current status
    is exact.  The test is a per-row expression, applied before any shuffle.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    positive = F.xxhash64(F.lit(seed), "uci", "flight_id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    unit = positive / F.lit(float(0x7FFFFFFFFFFFFFFF))
    return history.where(unit < F.lit(fraction))


def sampled_report_of(
    history: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """The weekday-and-season report from a sample of passenger-flight pairs.

    Sampling is by pair, not by row: a pair is kept when a seeded hash of
    ``(uci, flight_id)`` falls below ``fraction``, so all events of a kept
    pair stay together and its current status is exact.  The filter runs
    before any shuffle.  Counts are scaled by ``1 / fraction`` and rounded;
    the mean age is that of the sample.
    """
    sample = pair_sample(history, fraction, seed)
    legs = confirmed_legs(sample, flights, passengers, LegOptions())
    from aerolake.plans.reports import report_partials

    partials = report_partials(legs, WEEKDAY_SEASON_KEYS)
    scale = 1.0 / fraction
    scaled = partials.select(
        *WEEKDAY_SEASON_KEYS,
        *[
            F.round(F.col(c) * scale).cast("long").alias(c)
            for c in ("number_of_passengers", "number_of_adults", "number_of_children")
        ],
        "age_sum",
        "age_count",
    )
    return finish(scaled, WEEKDAY_SEASON_KEYS).withColumn("sample_fraction", F.lit(fraction))


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def route_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed passenger-legs per route and operating carrier."""
    t = Tables(spark, tables_dir)
    return route_demand_of(t.history, t.flights, t.passengers)


def flight_manifest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed passengers per stored flight by passenger type."""
    t = Tables(spark, tables_dir)
    return manifest_counts_of(t.history, t.flights, t.passengers)


def busiest_flights_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k flights with the most confirmed passengers."""
    counts = flight_manifest_counts(spark, tables_dir)
    return _top_k(counts, k, [F.col("passengers").desc(), F.col("flight_id").asc()], ["flight_id", "passengers"])


def codeshare_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flights per (operating, marketing) carrier pair that differ."""
    return codeshares_of(Tables(spark, tables_dir).flights)


def cancellation_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current pairs that are cancelled, per destination country."""
    t = Tables(spark, tables_dir)
    return cancellation_rates_of(t.history, t.flights, LegOptions())


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs over the whole history."""
    return transitions_of(Tables(spark, tables_dir).history)


def weekly_bookings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmations and cancellations per destination country and event week."""
    t = Tables(spark, tables_dir)
    return weekly_bookings_of(t.history, t.flights, LegOptions())


def booking_lead_time_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between first status event and departure for confirmed legs."""
    t = Tables(spark, tables_dir)
    return lead_times_of(t.history, t.flights, t.passengers)


def _default_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return confirmed_legs(t.history, t.flights, t.passengers, LegOptions())


def monthly_demand_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed legs per destination country and local departure month."""
    legs = _default_legs(spark, tables_dir)
    return legs.groupBy(
        "destinationCountry", F.trunc("localDeparture", "month").alias("departure_month")
    ).agg(
        F.count(F.lit(1)).alias("number_of_passengers"),
        F.count_if(F.col("passengerType") == "CHD").alias("number_of_children"),
    )


def frequent_travellers_top_k(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k passengers with the most confirmed flights on the carrier's departures."""
    legs = _default_legs(spark, tables_dir)
    per_uci = legs.groupBy("uci").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count_distinct("destinationCountry").alias("countries"),
    )
    return _top_k(per_uci, k, [F.col("flights").desc(), F.col("uci").asc()], ["uci", "flights", "countries"])


def age_distribution_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed legs per destination country and age band, with shares."""
    return age_distribution_of(_default_legs(spark, tables_dir))


def top_country_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking day, the destination country with the most current confirmed legs."""
    return top_country_by_day_of(_default_legs(spark, tables_dir))


def passenger_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's confirmed legs chained into numbered trips."""
    t = Tables(spark, tables_dir)
    return itineraries_of(t.history, t.flights)


def approx_distinct_passengers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct passengers per destination country."""
    return approx_distinct_passengers_of(_default_legs(spark, tables_dir))


def approx_age_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile age per destination country."""
    return approx_age_quantiles_of(_default_legs(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty busiest destination airports by confirmed legs."""
    t = Tables(spark, tables_dir)
    return top_destinations_of(t.history, t.flights, k)


def sampled_report(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """The weekday-and-season report estimated from a pair sample."""
    t = Tables(spark, tables_dir)
    return sampled_report_of(t.history, t.flights, t.passengers, fraction)
