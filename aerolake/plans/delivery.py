"""Queries over one delivery of booking lines: staging, merges and change reports.

Every function here reads the delivery as a frame of lines
``(file_name, line_no, received_at, value)``; validity and parsing follow
``aerolake.sources.bookings``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import parse_event_time
from aerolake.operators import normalize
from aerolake.operators.enrich import enrich_with_airports
from aerolake.operators.merge import upsert
from aerolake.schemas import FLIGHT_STORE_COLUMNS, PASSENGER_COLUMNS, STATUS_COLUMNS
from aerolake.sources.bookings import BLANK, NOT_JSON, WRONG_TYPE, classify_lines, rejected_lines, valid_events
from aerolake.sources.tables import Tables


# ---------------------------------------------------------------------------
# DataFrame-level steps


def status_events_of(lines: DataFrame) -> DataFrame:
    """Distinct staged status events of a delivery."""
    return normalize.staged_status_events(valid_events(lines))


def enrich_with_airports_of(staged: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Staged flights with origin and destination country and offset, in store columns."""
    return enrich_with_airports(staged, airport_codes).select(*FLIGHT_STORE_COLUMNS)


def enriched_flights_of(lines: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Staged flights of a delivery with origin and destination country and offset."""
    return enrich_with_airports_of(normalize.staged_flights(valid_events(lines)), airport_codes)


def merged_flight_store(flight_store: DataFrame, batch_flights: DataFrame) -> DataFrame:
    """Flight store after upserting enriched batch flights by ``flight_id``."""
    return upsert(flight_store.select(*FLIGHT_STORE_COLUMNS), batch_flights, ["flight_id"])


def merged_passenger_store(passenger_store: DataFrame, batch_passengers: DataFrame) -> DataFrame:
    """Passenger store after upserting batch passengers by ``uci``."""
    return upsert(passenger_store.select(*PASSENGER_COLUMNS), batch_passengers, ["uci"])


def all_not_null(cols: list[str]) -> Column:
    """Whether every one of ``cols`` has a value."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def merged_status_history(history: DataFrame, batch_events: DataFrame) -> DataFrame:
    """History plus batch events that are not stored yet (insert-if-absent)."""
    return history.select(*STATUS_COLUMNS).unionByName(new_status_events(history, batch_events))


def new_status_events(history: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Batch events with no stored row equal in all four columns.

    A batch row with a NULL key part matches nothing and is always new.
    Only fully keyed rows take part in the anti join, so NULL-key rows never
    pile up in one shuffle partition.  When the history carries the
    ``event_date`` partition column, the join also matches on it, which lets
    dynamic partition pruning read only the batch's days.
    """
    keys = list(STATUS_COLUMNS)
    batch = batch_events.select(*keys)
    keyed = batch.where(all_not_null(keys))
    unkeyed = batch.where(~all_not_null(keys))
    stored = history.where(all_not_null(keys))
    if "event_date" in history.columns:
        keyed = keyed.withColumn("event_date", F.to_date("event_ts"))
        # Semi-joining the history to the batch's days lets dynamic partition
        # pruning skip every other day folder of the history.
        days = keyed.select("event_date").distinct()
        candidates = stored.select(*keys, "event_date").join(days, "event_date", "left_semi")
        fresh = keyed.join(candidates, keys + ["event_date"], "left_anti").drop("event_date")
    else:
        fresh = keyed.join(stored.select(*keys), keys, "left_anti")
    return fresh.unionByName(unkeyed)


def quality_by_file(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per delivered file: lines, valid, rejects by reason, repeated, late, untimed.

    ``repeated`` counts lines whose exact value occurred on an earlier line
    of the whole delivery, ordered by (received_at, file_name, line_no).  It
    is computed without a window: the first occurrence of every value is
    found by a (map-side combined) aggregation, and a file's repeats are its
    lines minus the first occurrences it holds, so a very common value never
    lands in one task.
    """
    return quality_of(judged_lines(lines), lines.withColumn("digest", line_digest()), late_hours)


def judged_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``digest``, ``reason`` and ``event_ts``; only rejected ones keep their text."""
    text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    event_ts = parse_event_time(F.col("event.timestamp")).alias("event_ts")
    kept = [c for c in lines.columns if c != "value"]
    return classify_lines(lines).select(*kept, text, line_digest().alias("digest"), "reason", event_ts)


def quality_of(judged: DataFrame, digests: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """The counts of :func:`quality_by_file` from judged lines and the ``digests`` of the same lines."""
    valid = F.col("reason").isNull()
    late = valid & F.col("event_ts").isNotNull() & (
        F.unix_micros("received_at") - F.unix_micros("event_ts") > int(late_hours * 3600 * 1_000_000)
    )
    per_file = judged.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("reason") == BLANK).alias("blank"),
        F.count_if(F.col("reason") == NOT_JSON).alias("not_json"),
        F.count_if(F.col("reason") == WRONG_TYPE).alias("wrong_type"),
        F.count_if(late).alias("late"),
        F.count_if(valid & F.col("event_ts").isNull()).alias("no_time"),
    )
    firsts = (
        digests.groupBy("digest")
        .agg(F.min(F.struct("received_at", "file_name")).alias("_first"))
        .groupBy(F.col("_first.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return (
        per_file.join(firsts, "file_name", "left")
        .select(
            "file_name",
            "received_at",
            "lines",
            "valid",
            "blank",
            "not_json",
            "wrong_type",
            (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated"),
            "late",
            "no_time",
        )
        .orderBy("received_at", "file_name")
    )


def late_events(lines: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Valid events that arrived more than ``threshold_hours`` after they happened."""
    events = valid_events(lines).where(F.col("event_ts").isNotNull())
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return events.where(delay_micros > int(threshold_hours * 3600 * 1_000_000)).select(
        "file_name",
        "line_no",
        "event_ts",
        "received_at",
        (delay_micros / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def line_digest() -> Column:
    """MD5 of a line's UTF-8 bytes (16 bytes), the key lines are compared by.

    Grouping by the digest instead of the text moves 16 bytes per line
    through the shuffle instead of the whole line.
    """
    return F.unhex(F.md5(F.col("value")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Byte-identical non-blank lines delivered more than once.

    Two map-side combined aggregations -- per (line digest, file), then per
    digest -- give copies, distinct files and first and last arrival without
    ever gathering one value's lines in a task.
    """
    order = F.struct("received_at", "file_name", "line_no")
    per_file = (
        lines.where(~F.col("value").rlike(r"^\s*$"))
        .groupBy(line_digest().alias("_digest"), "file_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    )
    return (
        per_file.groupBy("_digest")
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.lower(F.hex("_digest")).alias("value_md5"),
            "copies",
            "files",
            F.col("_first.file_name").alias("first_file"),
            F.col("_last.file_name").alias("last_file"),
        )
    )


def _changed_fields(old_prefix: str, new_prefix: str, fields: list[str]) -> Column:
    names = [
        F.when(~F.col(f"{old_prefix}{f}").eqNullSafe(F.col(f"{new_prefix}{f}")), F.lit(f))
        for f in fields
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def describe_changes(
    batch: DataFrame, store: DataFrame, key: str, fields: list[str]
) -> DataFrame:
    """Per batch key: 'new', 'changed' (with the differing fields) or 'same'.

    Fields compare exactly, NULL equal to NULL.  When a key is stored more
    than once, the stored row compared is the first by its field values.
    """
    pick = Window.partitionBy(key).orderBy(*[F.col(f).asc_nulls_last() for f in fields])
    stored = (
        store.where(F.col(key).isNotNull())
        .select(key, *fields)
        .withColumn("_rank", F.row_number().over(pick))
        .where("_rank = 1")
        .select(key, F.lit(True).alias("_stored"), *[F.col(f).alias(f"old_{f}") for f in fields])
    )
    joined = batch.select(key, *[F.col(f).alias(f"new_{f}") for f in fields]).join(stored, key, "left")
    diff = _changed_fields("old_", "new_", fields)
    change = (
        F.when(F.col("_stored").isNull(), F.lit("new"))
        .when(F.size(diff) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        key,
        change.alias("change"),
        F.when(F.col("_stored").isNull(), empty).otherwise(diff).alias("changed_fields"),
        *[c for c in joined.columns if c.startswith(("old_", "new_"))],
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder


def extract_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged status events of the delivery: one row per distinct event."""
    return status_events_of(Tables(spark, tables_dir).booking_lines)


def explode_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passenger entry of every valid booking event."""
    events = valid_events(Tables(spark, tables_dir).booking_lines)
    return normalize.explode_passengers(events).drop("event_ts")


def staged_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per passenger id, from the newest event."""
    return normalize.staged_passengers(valid_events(Tables(spark, tables_dir).booking_lines))


def explode_passenger_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (product, passenger) pair of every valid booking event."""
    return normalize.explode_passenger_legs(valid_events(Tables(spark, tables_dir).booking_lines))


def product_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight key and parsed times of every product of every valid event."""
    events = valid_events(Tables(spark, tables_dir).booking_lines)
    return normalize.product_flights(events).select(
        "file_name", "line_no", "product_pos", "flight_id", "departureDate", "arrivalDate"
    )


def staged_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight key of the delivery."""
    return normalize.staged_flights(valid_events(Tables(spark, tables_dir).booking_lines))


def enrich_flights_with_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flights with airport country and offset attached."""
    t = Tables(spark, tables_dir)
    return enriched_flights_of(t.booking_lines, t.airport_codes)


def quarantine_malformed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a valid event, with the reason."""
    return rejected_lines(Tables(spark, tables_dir).booking_lines)


def load_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight store after upserting the delivery's enriched flights."""
    t = Tables(spark, tables_dir)
    return merged_flight_store(t.flights, enriched_flights_of(t.booking_lines, t.airport_codes))


def load_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger store after upserting the delivery's staged passengers."""
    t = Tables(spark, tables_dir)
    batch = normalize.staged_passengers(valid_events(t.booking_lines))
    return merged_passenger_store(t.passengers, batch)


def load_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status history after inserting the delivery's new status events."""
    t = Tables(spark, tables_dir)
    return merged_status_history(t.history, status_events_of(t.booking_lines))


def delivery_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: line counts by outcome, repeats and late events."""
    return quality_by_file(Tables(spark, tables_dir).booking_lines)


def late_event_audit(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Valid events delivered more than the threshold after they happened."""
    return late_events(Tables(spark, tables_dir).booking_lines, threshold_hours)


def repeated_booking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines delivered more than once, with first and last file."""
    return repeated_lines(Tables(spark, tables_dir).booking_lines)


def passenger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the delivery changes in the passenger store."""
    t = Tables(spark, tables_dir)
    batch = normalize.staged_passengers(valid_events(t.booking_lines)).where(F.col("uci").isNotNull())
    fields = PASSENGER_COLUMNS[1:]
    changes = describe_changes(batch, t.passengers, "uci", fields)
    return changes.select("uci", "change", "changed_fields", "old_age", "new_age")


def flight_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the delivery changes in the flight store."""
    t = Tables(spark, tables_dir)
    batch = enriched_flights_of(t.booking_lines, t.airport_codes)
    fields = FLIGHT_STORE_COLUMNS[1:]
    return describe_changes(batch, t.flights, "flight_id", fields).select(
        "flight_id", "change", "changed_fields"
    )


def new_routes_in_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of the delivery's flights that no stored flight serves yet."""
    t = Tables(spark, tables_dir)
    route = ["originAirport", "destinationAirport", "operatingAirline"]
    batch = enriched_flights_of(t.booking_lines, t.airport_codes).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in route])
    )
    stored_routes = t.flights.select(*route).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in route])
    ).distinct()
    fresh = batch.join(stored_routes, route, "left_anti")
    legs = (
        status_events_of(t.booking_lines)
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("_legs"))
    )
    return (
        fresh.join(legs, "flight_id", "left")
        .groupBy(*route)
        .agg(
            F.min("originCountry").alias("originCountry"),
            F.min("destinationCountry").alias("destinationCountry"),
            F.count(F.lit(1)).alias("flights"),
            F.min("departureDate").alias("first_departure"),
            F.coalesce(F.sum("_legs"), F.lit(0)).cast("long").alias("legs"),
        )
        .select(*route, "originCountry", "destinationCountry", "flights", "first_departure", "legs")
    )
