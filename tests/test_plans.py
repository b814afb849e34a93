"""The physical plans are the ones intended: pruned, pushed down, no Python."""

import pytest

from aerolake.plans import delivery, reports
from aerolake.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def flagship(spark, sf001):
    return reports.report_country_weekday_season(spark, sf001)


def test_reports_run_without_python(flagship):
    text = formatted(flagship)
    assert not any(node in text for node in PYTHON_NODES)


def test_carrier_filter_reaches_the_flight_scan(flagship):
    text = formatted(flagship)
    assert "EqualTo(operatingAirline,KL)" in text
    assert "EqualTo(originCountry,Netherlands)" in text


def test_history_scan_reads_only_its_four_columns(flagship):
    text = formatted(flagship)
    assert "ReadSchema: struct<uci:string,bookingStatus:string,flight_id:string,event_ts:timestamp>" in text


def test_small_flight_set_is_broadcast_before_ranking(flagship):
    text = formatted(flagship)
    assert "BroadcastHashJoin LeftSemi" in text
    assert "WindowGroupLimit" in text


def test_delivery_parsing_runs_on_the_jvm(spark, sf001):
    text = formatted(delivery.extract_bookings(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_history_load_reads_only_the_batch_days(spark, sf001, scratch):
    from aerolake.sources.tables import Tables

    wh = Warehouse(spark, scratch)
    wh.append_history("initial", Tables(spark, sf001).history)
    batch = delivery.extract_bookings(spark, sf001)
    text = formatted(delivery.new_status_events(wh.read_history(), batch))
    assert "dynamicpruningexpression(event_date" in text


def test_period_report_reads_only_the_days_from_its_start(spark, sf0001, scratch):
    from aerolake.plans.legs import LegOptions
    from aerolake.plans.runs import report_from_warehouse, seed_warehouse
    from aerolake.sources.tables import Tables
    from compare import assert_same, rows_of

    t = Tables(spark, sf0001)
    seed_warehouse(spark, scratch, t.flights, t.passengers, t.history)
    period = LegOptions(start="2019-06-01", end="2019-07-31")
    report = report_from_warehouse(spark, scratch, period)
    assert "PartitionFilters: [isnotnull(event_date" in formatted(report)
    assert_same(rows_of(report), rows_of(reports.weekday_season_report(t.history, t.flights, t.passengers, period)))
