"""With every broadcast ruled out, the shuffle-join plans give the same answers.

This is the plan a very large flight store gets: the history is ranked first
and joined to flights and passengers by shuffle.
"""

import pytest

from aerolake.operators import enrich
from aerolake.plans import delivery, legs, reports
from compare import assert_same, duckdb_rows, rows_of
from test_oracle_sql import QUERIES
from test_plans import formatted


@pytest.fixture()
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(enrich, "BROADCAST_ESTIMATE_BYTES", -1)
    monkeypatch.setattr(enrich, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(legs, "FLIGHT_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_flagship_without_broadcast_has_no_broadcast_join(spark, sf001, no_broadcasts):
    df = reports.report_country_weekday_season(spark, sf001)
    text = formatted(df)
    assert "BroadcastHashJoin" not in text
    assert "SortMergeJoin" in text


@pytest.mark.parametrize(
    "name",
    ["report_country_weekday_season", "confirmed_passenger_legs",
     "route_demand", "cancellation_rate_by_country", "report_case_insensitive_codes"],
)
def test_shuffle_plans_match_sql(spark, sf001, no_broadcasts, name):
    fn, path = QUERIES[name]
    _, expected = duckdb_rows(sf001, path.read_text())
    assert_same(rows_of(fn(spark, sf001)), expected)


def test_enrichment_without_broadcast(spark, sf001, no_broadcasts):
    got = rows_of(delivery.enrich_flights_with_airports(spark, sf001))
    assert sum(got.values()) == delivery.staged_flights(spark, sf001).count()
