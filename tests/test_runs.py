"""Deliveries in a row, stopped, interleaved and archived."""

import pytest
from pyspark.sql import functions as F
from aerolake.plans.reports import demographics_report, weekday_season_report
from aerolake.plans.runs import (
    REPORT_STATE,
    Delivery,
    archive,
    current_stores,
    delivered_files,
    load_flights,
    load_history,
    load_passengers,
    report_from_warehouse,
    run_delivery,
    seed_warehouse,
)
from aerolake.sources.airports import read_airport_lines
from aerolake.sources.bookings import read_booking_files
from aerolake.sources.tables import Tables
from aerolake.sources.warehouse import Warehouse
from compare import assert_same, rows_of

SPLIT = "2019-10-15 00:00:00"


def test_second_delivery_refreshes_reports_incrementally(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    warehouse = f"{scratch}/warehouse"
    seed_warehouse(spark, warehouse, t.flights, t.passengers, t.history, t.airport_lines)
    cut = F.lit(SPLIT).cast("timestamp")
    first = run_delivery(spark, warehouse, Delivery("early", t.booking_lines.where(F.col("received_at") < cut)))
    second = run_delivery(spark, warehouse, Delivery("late", t.booking_lines.where(F.col("received_at") >= cut)))
    assert not first.incremental_reports  # no saved state from a delivery yet
    assert second.incremental_reports
    history, flights, passengers = current_stores(Warehouse(spark, warehouse))
    full = weekday_season_report(history, flights, passengers)
    written = spark.read.option("header", "true").schema(
        "destinationCountry string, dayOfWeek int, season string, number_of_passengers bigint, "
        "number_of_adults bigint, number_of_children bigint, average_age double"
    ).csv(f"{warehouse}/reports/country_weekday_season")
    assert_same(rows_of(written), rows_of(full))
    countries = spark.read.option("header", "true").schema(
        "destinationCountry string, number_of_passengers bigint, number_of_adults bigint, number_of_children bigint, average_age double"
    ).csv(f"{warehouse}/reports/country_demographics")
    assert_same(rows_of(countries), rows_of(demographics_report(history, flights, passengers)))
    assert_same(rows_of(report_from_warehouse(spark, warehouse)), rows_of(full))


def test_report_comes_from_the_saved_sums_while_the_stores_stay(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    seed_warehouse(spark, scratch, t.flights, t.passengers, t.history, t.airport_lines)
    cut = F.lit(SPLIT).cast("timestamp")
    run_delivery(spark, scratch, Delivery("early", t.booking_lines.where(F.col("received_at") < cut)))
    report = report_from_warehouse(spark, scratch)
    assert all(f"/{REPORT_STATE}/" in f for f in report.inputFiles())
    assert_same(rows_of(report), rows_of(weekday_season_report(*current_stores(Warehouse(spark, scratch)))))
    # Stores that changed since the last reports are read themselves.
    run_delivery(spark, scratch, Delivery("late", t.booking_lines.where(F.col("received_at") >= cut)), stop_after="load_history")
    report = report_from_warehouse(spark, scratch)
    assert not any(f"/{REPORT_STATE}/" in f for f in report.inputFiles())
    assert_same(rows_of(report), rows_of(weekday_season_report(*current_stores(Warehouse(spark, scratch)))))


def _stores(warehouse, spark):
    return [rows_of(df) for df in current_stores(Warehouse(spark, warehouse))]


def test_stops_and_interleaved_deliveries_load_everything_once(spark, odd, scratch):
    t = Tables(spark, odd)
    cut = F.lit(SPLIT).cast("timestamp")
    first = Delivery("first", t.booking_lines.where(F.col("received_at") < cut))
    second = Delivery("second", t.booking_lines.where(F.col("received_at") >= cut))
    plain, stopped = f"{scratch}/plain", f"{scratch}/stopped"
    for warehouse in (plain, stopped):
        seed_warehouse(spark, warehouse, t.flights, t.passengers, t.history, t.airport_lines)
    for delivery in (second, first):
        run_delivery(spark, plain, delivery, stop_after="load_history")
    run_delivery(spark, stopped, first, stop_after="extract")
    # Each load of the second delivery publishes its store but stops before the step is recorded.
    run_delivery(spark, stopped, second, stop_after="extract")
    for load in (load_flights, load_passengers, load_history):
        load(Warehouse(spark, stopped), "second")
    run_delivery(spark, stopped, second, stop_after="load_history")
    run_delivery(spark, stopped, first, stop_after="load_history")
    for got, expected in zip(_stores(stopped, spark), _stores(plain, spark), strict=True):
        assert_same(got, expected)


def test_archive_moves_every_file_and_fails_on_a_clash(spark, tmp_path):
    names = ["in/day=1/a.json", "in/day=2/a.json", "airports/airports.dat"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    wh, files = Warehouse(spark, str(tmp_path / "warehouse")), [str(tmp_path / n) for n in names]
    assert archive(wh, files, str(tmp_path / "archive")) == 3
    assert [(tmp_path / "archive" / n).read_text() for n in names] == names
    assert not any((tmp_path / n).exists() for n in names)
    assert archive(wh, files, str(tmp_path / "archive")) == 0
    (tmp_path / names[0]).write_text("delivered again")
    with pytest.raises(RuntimeError, match="could not archive"):
        archive(wh, files, str(tmp_path / "archive"))


def test_files_read_by_a_delivery_are_archived_by_default(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("{}\n")
    lines = read_booking_files(spark, str(tmp_path / "in"))
    assert [f.rsplit("/", 1)[1] for f in delivered_files(Delivery("d", lines))] == ["a.json"]


def test_deliveries_with_equal_file_names_archive_apart(spark, odd, tmp_path):
    t, root = Tables(spark, odd), str(tmp_path / "warehouse")
    seed_warehouse(spark, root, t.flights, t.passengers, t.history)
    for day in ("one", "two"):
        # Made-up deliveries: the same names every day.
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "airports.dat").write_text('1,"A","B","C","AAA","AAAA",1,2,3,1,"E","Europe/Paris","airport","x"\n')
        (tmp_path / "in" / "bookings.json").write_text("{}\n")
        files = [str(tmp_path / "in" / name) for name in ("airports.dat", "bookings.json")]
        lines = read_booking_files(spark, files[1])
        run_delivery(spark, root, Delivery(day, lines, read_airport_lines(spark, files[0]), files, str(tmp_path / "archive")))
    assert sorted(str(p.relative_to(tmp_path / "archive")) for p in (tmp_path / "archive").rglob("*.*") if p.is_file() and not p.name.startswith(".")) == [
        "one/airports.dat", "one/bookings.json", "two/airports.dat", "two/bookings.json"
    ]


def test_reports_are_computed_once_while_the_stores_stay(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    wh = seed_warehouse(spark, scratch, t.flights, t.passengers, t.history)
    for run_id in ("nothing", "nothing again"):
        assert run_delivery(spark, scratch, Delivery(run_id, None)).steps_run[-1] == "archive" and wh.versions(REPORT_STATE) == [1]
    written = spark.read.option("header", "true").schema(weekday_season_report(t.history, t.flights, t.passengers).schema)
    assert_same(rows_of(written.csv(wh.path("reports", "country_weekday_season"))), rows_of(weekday_season_report(t.history, t.flights, t.passengers)))
