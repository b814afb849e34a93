"""Local departure time, weekday and northern season.

All functions expect the session time zone to be UTC (``aerolake.session.
use_utc``): a local time is represented as the instant whose UTC wall clock
equals the local wall clock, so ``dayofweek`` and ``month`` read it directly.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a departure's UTC time becomes local time at the origin.
WHOLE_HOURS = "whole_hours"  # add the UTC offset truncated toward zero to hours
EXACT_OFFSET = "exact_offset"  # add the full offset, fractions as minutes
IANA = "iana"  # wall clock in the origin's named zone, daylight saving included
LOCAL_TIME_MODES = (WHOLE_HOURS, EXACT_OFFSET, IANA)


def shift_whole_hours(ts: Column, offset_hours: Column) -> Column:
    """``ts`` plus the offset truncated toward zero to whole hours (+5.5 -> +5h)."""
    return F.timestamp_add("HOUR", offset_hours.cast("int"), ts)


def shift_exact_offset(ts: Column, offset_hours: Column) -> Column:
    """``ts`` plus the full offset, fractional hours kept as minutes."""
    return F.timestamp_add("MINUTE", F.round(offset_hours * 60).cast("int"), ts)


_ZONE_NAMES: list[tuple[str, ...]] = []


def known_zone_names(spark: SparkSession) -> tuple[str, ...]:
    """Region zone names of the time zone database the JVM ships (a few hundred)."""
    if not _ZONE_NAMES:
        ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        _ZONE_NAMES.append(tuple(sorted(str(z) for z in ids if not str(z).startswith("SystemV/"))))
    return _ZONE_NAMES[0]


def is_valid_zone(zone: Column, spark: SparkSession) -> Column:
    """True when ``zone`` names a zone of the time zone database."""
    return zone.isin(list(known_zone_names(spark)))


def shift_to_zone(ts: Column, zone: Column, spark: SparkSession) -> Column:
    """Wall clock of ``ts`` in the named zone; NULL for a missing or unknown zone."""
    return F.when(is_valid_zone(zone, spark), F.from_utc_timestamp(ts, zone))


def local_departure(
    departure: Column,
    offset_hours: Column,
    mode: str = WHOLE_HOURS,
    zone: Column | None = None,
    spark: SparkSession | None = None,
) -> Column:
    """Local departure time at the origin, by one of ``LOCAL_TIME_MODES``."""
    if mode == WHOLE_HOURS:
        return shift_whole_hours(departure, offset_hours)
    if mode == EXACT_OFFSET:
        return shift_exact_offset(departure, offset_hours)
    if mode == IANA:
        if zone is None or spark is None:
            raise ValueError("mode 'iana' needs the origin zone column and the session")
        return shift_to_zone(departure, zone, spark)
    raise ValueError(f"unknown local time mode {mode!r}; expected one of {LOCAL_TIME_MODES}")


def day_of_week(local_time: Column) -> Column:
    """1 = Sunday ... 7 = Saturday; NULL when the time is unknown."""
    return F.dayofweek(local_time)


def season(local_time: Column) -> Column:
    """Northern season by month: 3-5 Spring, 6-8 Summer, 9-11 Autumn, else Winter.

    An unknown time falls in Winter, as the month test fails for NULL.
    """
    month = F.month(local_time)
    return (
        F.when(month.between(3, 5), F.lit("Spring"))
        .when(month.between(6, 8), F.lit("Summer"))
        .when(month.between(9, 11), F.lit("Autumn"))
        .otherwise(F.lit("Winter"))
    )
