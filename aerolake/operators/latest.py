"""Current booking status per passenger and flight.

The status history is a change log: the current status of a pair
``(uci, flight_id)`` is its newest event.  Ordering is by ``event_ts``
descending with NULL times last, then ``bookingStatus`` ascending in code-point
order with NULL last, so a cancellation at the same instant as a confirmation
wins.  NULL ``uci`` values form one group per flight.

``row_number() ... = 1`` lets Spark insert a group limit before and after the
shuffle, so a pair with many events (or the NULL-passenger pair of a busy
flight) reaches the final sort as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import period_bound

PAIR = ("uci", "flight_id")


def latest_order() -> list[Column]:
    return [F.col("event_ts").desc_nulls_last(), F.col("bookingStatus").asc_nulls_last()]


def latest_per_pair(history: DataFrame, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """The newest status row of every pair; other columns ride along unchanged."""
    rank = Window.partitionBy(*keys).orderBy(*latest_order())
    return (
        history.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def status_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Each pair's status at the instant ``as_of`` (UTC, ``yyyy-MM-dd HH:mm:ss``).

    Only rows with a known time at or before ``as_of`` count.
    """
    cutoff = F.to_timestamp(F.lit(f"{as_of}Z"), "yyyy-MM-dd HH:mm:ssX")
    return latest_per_pair(history.where(F.col("event_ts") <= cutoff))


def in_period(
    start: str | None, end: str | None, include_end_day: bool = False
) -> Column | None:
    """Predicate ``start <= event_ts <= end`` (bounds at 00:00 UTC), or None.

    The period applies only when both bounds are given.  With
    ``include_end_day`` the end bound becomes ``< end + 1 day``.
    """
    if not start or not end:
        return None
    lower = F.col("event_ts") >= period_bound(start)
    if include_end_day:
        upper = F.col("event_ts") < F.timestamp_add("DAY", F.lit(1), period_bound(end))
    else:
        upper = F.col("event_ts") <= period_bound(end)
    return lower & upper


def lower_bound(start: str | None, end: str | None) -> Column | None:
    """Rows older than the period start can never be a kept latest row.

    Dropping them before ranking is safe: a pair whose newest event precedes
    the start is left out either way, and for every other pair the newest
    event survives.  This lets a day-partitioned history prune partitions.
    """
    if not start or not end:
        return None
    return F.col("event_ts") >= period_bound(start)
