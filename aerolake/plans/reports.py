"""Demand reports over confirmed passenger-legs.

The weekday-and-season report counts confirmed legs of the carrier's flights
from the origin country by destination country, local weekday and northern
season; the demographics report counts them by destination country alone.
Both give adults, children and the mean age.

Aggregates keep the sum and count of known ages next to each group
(``age_sum``, ``age_count``), so reports can be rolled up or refreshed
incrementally without averaging averages; :func:`finish` turns them into
``average_age`` (half-up to two decimals) at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.calendar import EXACT_OFFSET, IANA
from aerolake.functions.matching import matches
from aerolake.plans.legs import LegOptions, confirmed_legs
from aerolake.sources.tables import Tables

WEEKDAY_SEASON_KEYS = ["destinationCountry", "dayOfWeek", "season"]
COUNTRY_KEYS = ["destinationCountry"]
MEASURES = ["number_of_passengers", "number_of_adults", "number_of_children", "average_age"]
PARTIALS = ["number_of_passengers", "number_of_adults", "number_of_children", "age_sum", "age_count"]

ADULT = "ADT"
CHILD = "CHD"


def partial_measures(ignore_case: bool = False) -> list[Column]:
    """Additive aggregates of a group of legs."""
    ptype = F.col("passengerType")
    return [
        F.count(F.lit(1)).alias("number_of_passengers"),
        F.count_if(F.coalesce(matches(ptype, ADULT, ignore_case), F.lit(False))).alias("number_of_adults"),
        F.count_if(F.coalesce(matches(ptype, CHILD, ignore_case), F.lit(False))).alias("number_of_children"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_count"),
    ]


def combine_partials() -> list[Column]:
    """Aggregates that merge groups of :func:`partial_measures` rows."""
    return [F.sum(c).alias(c) for c in PARTIALS]


def mean_age(age_sum: Column, age_count: Column) -> Column:
    """Exact mean rounded half-up to two decimals; NULL when no age is known.

    The division is done in decimal so that means such as 1.005 round up as
    written rather than by their binary approximation.
    """
    exact = F.try_divide(age_sum.cast("decimal(20,0)"), age_count.cast("decimal(20,0)"))
    return F.when(age_count > 0, F.round(exact, 2).cast("double"))


def order_report(df: DataFrame, keys: list[str], by_group: bool = False) -> DataFrame:
    """Most passengers first, then the keys ascending with NULLs last.

    With ``by_group`` the rows are grouped instead: keys first (NULLs last),
    most passengers first within each group.
    """
    keyed = [F.col(k).asc_nulls_last() for k in keys]
    popular = F.col("number_of_passengers").desc()
    return df.orderBy(*keyed, popular) if by_group else df.orderBy(popular, *keyed)


def finish(partials: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Report columns from partial aggregates, in report order."""
    extra = extra or []
    return order_report(
        partials.select(
            *keys,
            F.col("number_of_passengers").cast("long").alias("number_of_passengers"),
            F.col("number_of_adults").cast("long").alias("number_of_adults"),
            F.col("number_of_children").cast("long").alias("number_of_children"),
            mean_age(F.col("age_sum"), F.col("age_count")).alias("average_age"),
            *extra,
        ),
        keys,
    )


def report_partials(legs: DataFrame, keys: list[str], ignore_case: bool = False) -> DataFrame:
    """Per-group additive measures of confirmed legs."""
    return legs.groupBy(*keys).agg(*partial_measures(ignore_case))


def weekday_season_report(
    history: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    options: LegOptions = LegOptions(),
    origin_zones: DataFrame | None = None,
) -> DataFrame:
    """Confirmed legs by destination country, local weekday and season."""
    legs = confirmed_legs(history, flights, passengers, options, origin_zones)
    return finish(report_partials(legs, WEEKDAY_SEASON_KEYS, options.ignore_case), WEEKDAY_SEASON_KEYS)


def demographics_report(
    history: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    options: LegOptions = LegOptions(),
) -> DataFrame:
    """Confirmed legs by destination country."""
    legs = confirmed_legs(history, flights, passengers, options)
    return finish(report_partials(legs, COUNTRY_KEYS, options.ignore_case), COUNTRY_KEYS)


def rollup_report(legs: DataFrame) -> DataFrame:
    """Country, country+season and country+season+weekday groups plus a grand total.

    ``level`` is 3, 2, 1, 0 from the finest grouping to the total; a NULL in
    a rolled-up column is told apart from a NULL group by ``level``.  Measures
    are computed from the legs of each group, never from averages.
    """
    grouped = legs.rollup("destinationCountry", "season", "dayOfWeek").agg(
        *partial_measures(), F.grouping_id().alias("_gid")
    )
    level = (
        F.lit(3)
        - F.expr("bit_count(_gid)").cast("int")
    ).alias("level")
    out = finish(grouped, WEEKDAY_SEASON_KEYS, extra=[level])
    return out.orderBy("level", *[F.col(k).asc_nulls_last() for k in ("destinationCountry", "season", "dayOfWeek")])


WEEKDAY_COLUMNS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def weekday_pivot(legs: DataFrame) -> DataFrame:
    """Legs per (country, season) with one column per local weekday.

    ``unknown`` counts legs whose weekday is NULL; ``total`` sums all.
    """
    dow = F.col("dayOfWeek")
    cells = [F.count_if(dow == i + 1).alias(name) for i, name in enumerate(WEEKDAY_COLUMNS)]
    return (
        legs.groupBy("destinationCountry", "season")
        .agg(*cells, F.count_if(dow.isNull()).alias("unknown"), F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("destinationCountry").asc_nulls_last(), F.col("season").asc_nulls_last())
    )


def rank_countries(report: DataFrame) -> DataFrame:
    """Dense rank of countries by passengers within each (season, weekday)."""
    within = Window.partitionBy("season", "dayOfWeek").orderBy(F.col("number_of_passengers").desc())
    return report.withColumn("rank", F.dense_rank().over(within).cast("int")).orderBy(
        F.col("season").asc_nulls_last(),
        F.col("dayOfWeek").asc_nulls_last(),
        "rank",
        F.col("destinationCountry").asc_nulls_last(),
    )


def top_country(report: DataFrame) -> DataFrame:
    """The leading known country per (season, weekday); ties to the first name."""
    within = Window.partitionBy("season", "dayOfWeek").orderBy(
        F.col("number_of_passengers").desc(), F.col("destinationCountry").asc()
    )
    return (
        report.where(F.col("destinationCountry").isNotNull())
        .withColumn("_rank", F.row_number().over(within))
        .where("_rank = 1")
        .select("season", "dayOfWeek", "destinationCountry", "number_of_passengers")
        .orderBy(F.col("season").asc_nulls_last(), F.col("dayOfWeek").asc_nulls_last())
    )


def monthly_reports(
    history: DataFrame,
    flights: DataFrame,
    passengers: DataFrame,
    options: LegOptions = LegOptions(),
) -> DataFrame:
    """The weekday-and-season report for every month of booking activity, in one pass.

    Month ``m`` uses the period from its first day to the first day of the
    next month, both at 00:00 UTC and both inclusive, so an event exactly at
    midnight on the first of a month belongs to two periods.  Instead of one
    job per month, each confirmed leg is tagged with the (one or two) months
    whose period holds its latest event, and a single aggregation groups by
    month too.  Months run from the earliest to the latest month of any known
    event time in the history.
    """
    bounds = history.agg(
        F.trunc(F.min("event_ts"), "month").alias("first_month"),
        F.trunc(F.max("event_ts"), "month").alias("last_month"),
    ).first()
    legs = confirmed_legs(history, flights, passengers, options.with_period(None, None))
    legs = legs.where(F.col("event_ts").isNotNull())
    month = F.trunc(F.col("event_ts"), "month")
    at_month_start = F.col("event_ts") == F.to_timestamp(month)
    periods = F.when(
        at_month_start, F.array(month, F.add_months(month, -1))
    ).otherwise(F.array(month))
    tagged = legs.withColumn("period_start", F.explode(periods))
    if bounds["first_month"] is not None:
        tagged = tagged.where(
            F.col("period_start").between(F.lit(bounds["first_month"]), F.lit(bounds["last_month"]))
        )
    keys = ["period_start"] + WEEKDAY_SEASON_KEYS
    out = finish(report_partials(tagged, keys, options.ignore_case), keys)
    return out.orderBy(
        "period_start",
        F.col("number_of_passengers").desc(),
        *[F.col(k).asc_nulls_last() for k in WEEKDAY_SEASON_KEYS],
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder.  Each takes the session and the folder holding
# status_history, flight_store, passenger_store (and airport_csv) as Parquet.


def report_country_weekday_season(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    carrier: str = "KL",
    origin_country: str = "Netherlands",
) -> DataFrame:
    """The weekday-and-season report over the stored tables."""
    t = Tables(spark, tables_dir)
    options = LegOptions(carrier=carrier, origin_country=origin_country, start=start, end=end)
    return weekday_season_report(t.history, t.flights, t.passengers, options)


def report_country_demographics(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    carrier: str = "KL",
    origin_country: str = "Netherlands",
) -> DataFrame:
    """The destination-country report over the stored tables."""
    t = Tables(spark, tables_dir)
    options = LegOptions(carrier=carrier, origin_country=origin_country, start=start, end=end)
    return demographics_report(t.history, t.flights, t.passengers, options)


def report_country_weekday_season_iana(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-and-season report with local time in the origin's named zone."""
    t = Tables(spark, tables_dir)
    options = LegOptions(local_time=IANA)
    return weekday_season_report(t.history, t.flights, t.passengers, options, t.airport_codes)


def report_country_weekday_season_exact_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-and-season report with the origin's full (fractional) UTC offset."""
    t = Tables(spark, tables_dir)
    options = LegOptions(local_time=EXACT_OFFSET)
    return weekday_season_report(t.history, t.flights, t.passengers, options)


def report_period_include_end_day(
    spark: SparkSession, tables_dir: str, start: str = "2019-04-01", end: str = "2019-06-30"
) -> DataFrame:
    """Weekday-and-season report for a booking period that includes its end day."""
    t = Tables(spark, tables_dir)
    options = LegOptions(start=start, end=end, include_end_day=True)
    return weekday_season_report(t.history, t.flights, t.passengers, options)


def report_case_insensitive_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-and-season report matching codes regardless of case and spacing."""
    t = Tables(spark, tables_dir)
    options = LegOptions(ignore_case=True)
    return weekday_season_report(t.history, t.flights, t.passengers, options)


def _default_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return confirmed_legs(t.history, t.flights, t.passengers, LegOptions())


def report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers at country, season and weekday levels with subtotals and total."""
    return rollup_report(_default_legs(spark, tables_dir))


def report_pivot_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per country and season with a column per local weekday."""
    return weekday_pivot(_default_legs(spark, tables_dir))


def country_rank_by_season_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by passengers within each season and weekday."""
    return rank_countries(report_country_weekday_season(spark, tables_dir))


def top_country_per_season_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most popular destination country per season and weekday."""
    return top_country(report_country_weekday_season(spark, tables_dir))


def monthly_period_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday-and-season report for each calendar month of activity."""
    t = Tables(spark, tables_dir)
    return monthly_reports(t.history, t.flights, t.passengers)
