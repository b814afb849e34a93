"""Single job steps agree with the jobs that chain them."""

import datetime as dt
from collections import defaultdict

import brute
from aerolake.plans import delivery, insights, reports, steps
from aerolake.plans.status import confirmed_passenger_legs
from aerolake.sources.tables import Tables
from compare import assert_same, rows_of


def test_report_csv_round_trip_keeps_rows_and_order(spark, sf001, scratch):
    back = [tuple(r) for r in steps.sink_report_csv(spark, sf001, scratch).collect()]
    direct = [tuple(r) for r in reports.report_country_weekday_season(spark, sf001).collect()]
    assert back == direct


def test_origin_and_destination_lookups_compose_the_enrichment(spark, sf001):
    origin = steps.join_origin_airport(spark, sf001)
    dest = steps.join_destination_airport(spark, sf001).select("flight_id", "destinationCountry", "destinationTimezone")
    both = origin.join(dest, "flight_id")
    assert_same(rows_of(both.select(*delivery.enrich_flights_with_airports(spark, sf001).columns)),
                rows_of(delivery.enrich_flights_with_airports(spark, sf001)))


def test_measures_match_the_country_report(spark, sf001):
    report = {r.destinationCountry: r for r in reports.report_country_demographics(spark, sf001).collect()}
    counts = {r.destinationCountry: r.number_of_passengers for r in steps.count_passengers(spark, sf001).collect()}
    ages = {r.destinationCountry: r.average_age for r in steps.average_age(spark, sf001).collect()}
    assert counts == {k: v.number_of_passengers for k, v in report.items()}
    assert ages == {k: v.average_age for k, v in report.items()}


def test_flattened_legs_are_the_exploded_legs(spark, sf001):
    flat = steps.flatten_structs(spark, sf001).select("file_name", "line_no", "product_pos", "passenger_pos", "uci", "bookingStatus")
    legs = delivery.explode_passenger_legs(spark, sf001).select(*flat.columns)
    assert_same(rows_of(flat), rows_of(legs))


def test_projected_entities_equal_plain_python(spark, sf0001):
    rows = [r.asDict() for r in Tables(spark, sf0001).booking_lines.collect()]
    expected = [leg[4:] for leg in brute.legs(rows)]
    key = lambda r: tuple(map(str, r))
    got = [(r.uci, r.bookingStatus, r.flight_id, r.event_ts) for r in steps.project_entities(spark, sf0001).collect()]
    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_period_bounds_are_midnights_and_inclusive(spark, sf0001):
    first, last = dt.datetime(2019, 4, 1), dt.datetime(2019, 6, 30)
    rows = steps.parse_period_bounds(spark, sf0001).collect()
    assert len(rows) > 100
    for r in rows:
        assert (r.period_start, r.period_end) == (first, last)
        assert r.in_period == (None if r.event_ts is None else first <= r.event_ts <= last)


def test_local_month_follows_the_whole_hour_offset(spark, sf0001):
    flights = {r.flight_id: r for r in Tables(spark, sf0001).flights.collect()}
    for r in steps.local_month(spark, sf0001).collect():
        f = flights[r.flight_id]
        known = f.departureDate is not None and f.originTimezone is not None
        assert r.month == ((f.departureDate + dt.timedelta(hours=int(f.originTimezone))).month if known else None)


def test_estimates_stay_within_their_error(spark, sf001):
    people, ages, legs = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in confirmed_passenger_legs(spark, sf001).collect():
        people[r.destinationCountry].add(r.uci)
        legs[r.destinationCountry] += 1
        ages[r.destinationCountry] += [r.age] if r.age is not None else []
    for r in insights.approx_distinct_passengers_by_country(spark, sf001).collect():
        exact = len(people.pop(r.destinationCountry))
        assert r.legs == legs[r.destinationCountry] and abs(r.approx_passengers - exact) <= 0.05 * exact
    assert not people
    for r in insights.approx_age_quantiles_by_country(spark, sf001).collect():
        known = sorted(ages[r.destinationCountry])
        assert r.n == len(known)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            if known:
                low, high = known.index(value), len(known) - known[::-1].index(value)
                assert low - 1 <= (share + 0.01) * len(known) and high + 1 >= (share - 0.01) * len(known)
