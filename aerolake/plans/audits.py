"""Data-quality audits of the reference data and the stores.

Each audit points at rows the reports would silently drop or misread.  The
large-table audits aggregate before they join (per flight, per passenger, per
distinct row), so a busy flight or a common NULL key is combined map-side
instead of being routed to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.calendar import is_valid_zone
from aerolake.operators.joins import null_safe_join
from aerolake.schemas import STATUS_COLUMNS
from aerolake.sources.airports import parse_airport_lines, parse_airport_text_fields
from aerolake.sources.tables import Tables

BAD_NUMBER_COLUMNS = ["Airport ID", "Latitude", "Longitude", "Altitude"]


def airport_issues(airport_lines: DataFrame) -> DataFrame:
    """One row per (line_no, issue) for airport lines that would mislead enrichment.

    Issues: ``missing_iata``, ``shared_iata`` (the code is on another line
    with a different Airport ID; verbatim repeats do not count),
    ``missing_offset``, ``missing_zone``, ``invalid_zone`` and ``bad_number``
    (an Airport ID, Latitude, Longitude or Altitude present but unreadable).
    """
    spark = airport_lines.sparkSession
    typed = parse_airport_lines(airport_lines)
    raw = parse_airport_text_fields(airport_lines.select("line_no", "line")).select(
        "line_no", *[F.col(f"`{c}`").alias(f"raw_{c}") for c in BAD_NUMBER_COLUMNS]
    )
    lines = typed.join(raw, "line_no")
    id_key = F.coalesce(F.col("`Airport ID`").cast("string"), F.lit("<none>"))
    shared_codes = (
        lines.where(F.col("IATA").isNotNull())
        .select("IATA", id_key.alias("_id"))
        .distinct()
        .groupBy("IATA")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .where("_ids > 1")
        .select("IATA", F.lit(True).alias("_shared"))
    )
    lines = lines.join(shared_codes, "IATA", "left")
    bad_number = None
    for c in BAD_NUMBER_COLUMNS:
        cond = F.col(f"raw_{c}").isNotNull() & F.col(f"`{c}`").isNull()
        bad_number = cond if bad_number is None else bad_number | cond
    flags = [
        ("missing_iata", F.col("IATA").isNull()),
        ("shared_iata", F.coalesce(F.col("_shared"), F.lit(False))),
        ("missing_offset", F.col("Timezone").isNull()),
        ("missing_zone", F.col("TZ").isNull()),
        ("invalid_zone", F.col("TZ").isNotNull() & ~is_valid_zone(F.col("TZ"), spark)),
        ("bad_number", bad_number),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return (
        lines.select("line_no", F.col("line").alias("value"), F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select("line_no", "issue", "value")
    )


def unknown_codes(flights: DataFrame, history: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Flights and legs per (role, code) whose airport code has no airport."""
    roles = flights.select(
        "flight_id",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("originAirport").alias("code")),
                F.struct(F.lit("destination").alias("role"), F.col("destinationAirport").alias("code")),
            )
        ).alias("_r"),
    ).select("flight_id", "_r.role", "_r.code")
    unknown = roles.where(F.col("code").isNotNull()).join(
        airport_codes.select(F.col("IATA").alias("code")), "code", "left_anti"
    )
    legs_per_flight = history.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_legs"))
    return (
        unknown.join(legs_per_flight, "flight_id", "left")
        .groupBy("role", "code")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum("_legs"), F.lit(0)).cast("long").alias("legs"),
        )
    )


def orphans(history: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """History rows without a stored flight, and without a stored passenger."""
    per_flight = history.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_n"))
    no_flight = (
        per_flight.join(flights.select("flight_id").distinct(), "flight_id", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("no_flight").alias("kind"), "rows")
    )
    per_uci = history.groupBy("uci").agg(F.count(F.lit(1)).alias("_n"))
    stored = passengers.where(F.col("uci").isNotNull()).select("uci").distinct()
    no_passenger = (
        per_uci.join(stored, "uci", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("no_passenger").alias("kind"), "rows")
    )
    return no_flight.unionByName(no_passenger)


def time_ties(history: DataFrame) -> DataFrame:
    """Pairs whose newest known time holds two or more different statuses.

    The newest time per pair is a map-side combined maximum joined back to
    the per-time groups, so even a pair with very many events is never
    sorted in one task.
    """
    timed = history.where(F.col("event_ts").isNotNull())
    at_time = timed.groupBy("uci", "flight_id", "event_ts").agg(
        (
            F.count_distinct("bookingStatus")
            + F.max(F.when(F.col("bookingStatus").isNull(), 1).otherwise(0))
        ).alias("statuses"),
        F.min("bookingStatus").alias("chosen"),
    )
    newest = timed.groupBy("uci", "flight_id").agg(F.max("event_ts").alias("event_ts"))
    return (
        null_safe_join(at_time, newest, ["uci", "flight_id", "event_ts"])
        .where(F.col("statuses") >= 2)
        .select("uci", "flight_id", "event_ts", F.col("statuses").cast("long"), "chosen")
    )


def null_key_patterns(history: DataFrame) -> DataFrame:
    """Rows and distinct rows per pattern of NULL key parts."""
    distinct_rows = history.groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(
        F.col("uci").isNull().alias("null_uci"),
        F.col("bookingStatus").isNull().alias("null_status"),
        F.col("flight_id").isNull().alias("null_flight"),
        F.col("event_ts").isNull().alias("null_time"),
    ).agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def type_age_conflicts(passengers: DataFrame) -> DataFrame:
    """Stored passengers whose age is implausible or contradicts their type."""
    age, ptype = F.col("age"), F.col("passengerType")
    implausible = (age < 0) | (age > 120)
    mismatch = (
        ((ptype == "ADT") & (age < 12))
        | ((ptype == "CHD") & ((age < 2) | (age > 11)))
        | ((ptype == "INF") & (age > 1))
    )
    reason = F.when(implausible, F.lit("implausible_age")).when(
        F.coalesce(mismatch, F.lit(False)), F.lit("type_age_mismatch")
    )
    return (
        passengers.where(age.isNotNull())
        .select("uci", "age", "passengerType", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def airport_data_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport lines with missing or shared codes, bad offsets, zones or numbers."""
    return airport_issues(Tables(spark, tables_dir).airport_lines)


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight and leg counts per airport code that has no airport."""
    t = Tables(spark, tables_dir)
    return unknown_codes(t.flights, t.history, t.airport_codes)


def orphan_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose flight or passenger is not stored."""
    t = Tables(spark, tables_dir)
    return orphans(t.history, t.flights, t.passengers)


def status_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose newest events share a time but disagree on the status."""
    return time_ties(Tables(spark, tables_dir).history)


def null_key_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per pattern of NULL key parts, with distinct counts."""
    return null_key_patterns(Tables(spark, tables_dir).history)


def passenger_type_age_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored passengers whose type contradicts their age."""
    return type_age_conflicts(Tables(spark, tables_dir).passengers)
