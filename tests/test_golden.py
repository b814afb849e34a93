"""A small delivery run from raw files to both reports.

Every booking, passenger and airport below is made up for the test; the
expected report rows follow from the rules by hand.
"""

import csv
import io
import json
from pathlib import Path

import pytest

from aerolake.functions.calendar import EXACT_OFFSET, IANA
from aerolake.plans.legs import LegOptions
from aerolake.plans.runs import Delivery, current_stores, run_delivery
from aerolake.plans.reports import demographics_report, weekday_season_report
from aerolake.sources.airports import airport_by_iata, read_airport_lines
from aerolake.sources.bookings import read_booking_files
from aerolake.sources.warehouse import Warehouse

AIRPORTS = [
    (1, "AMS", "Netherlands", 1, "Europe/Amsterdam"),
    (2, "RTM", "Netherlands", 1, "Europe/Amsterdam"),
    (3, "CDG", "France", 1, "Europe/Paris"),
    (4, "JFK", "United States", -5, "America/New_York"),
    (5, "DEL", "India", 5.5, "Asia/Kolkata"),
]
PASSENGERS = {"P1": (40, "ADT"), "P2": (8, "CHD"), "P3": (None, "ADT"), "P4": (30, "ADT"), "P5": (1, "INF"), "P6": (55, "ADT")}
FLIGHTS = {
    "L1": ("KL", "AMS", "CDG", "2019-03-18T09:00:00Z", "2019-03-18T10:15:00Z"),
    "L2": ("KL", "AMS", "JFK", "2019-05-31T23:30:00Z", "2019-06-01T00:45:00Z"),
    "L3": ("KL", "RTM", "DEL", "2019-07-01T22:30:00Z", "2019-07-01T23:45:00Z"),
    "L4": ("HV", "AMS", "CDG", "2019-03-18T09:00:00Z", "2019-03-18T10:15:00Z"),
    "L5": ("KL", "DEL", "AMS", "2019-11-30T18:45:00Z", "2019-11-30T20:00:00Z"),
    "L6": ("KL", "AMS", "ZZZ", "2019-12-25T12:00:00Z", "2019-12-25T13:15:00Z"),
    "L7": ("KL", "AMS", "CDG", None, None),
}
EVENTS = [
    ("2019-03-01T10:00:00.000Z", ["P1", "P2"], [("L1", "CONFIRMED"), ("L2", "CONFIRMED")]),
    ("2019-03-02T08:00:00.000Z", ["P3"], [("L1", "CONFIRMED"), ("L4", "CONFIRMED")]),
    ("2019-03-03T09:00:00.000Z", ["P4"], [("L3", "WAITINGLIST")]),
    ("2019-03-04T11:00:00.000Z", ["P6"], []),
    ("2019-03-05T12:00:00.000Z", ["P2"], [("L2", "CANCELLED")]),
    ("2019-03-06T07:00:00.000Z", ["P3"], [("L7", "CONFIRMED")]),
    ("2019-03-10T00:00:00.000Z", ["P1"], [("L6", "CONFIRMED")]),
    ("2019-03-10T15:00:00.000Z", ["P4", "P5"], [("L3", "CONFIRMED"), ("L5", "CONFIRMED")]),
]


def _event(ts, people, products):
    passengers = [
        {k: v for k, v in {"uci": p, "age": PASSENGERS[p][0], "passengerType": PASSENGERS[p][1]}.items() if v is not None}
        for p in people
    ]
    prods = []
    for flight, status in products:
        carrier, origin, dest, dep, arr = FLIGHTS[flight]
        f = {"originAirport": origin, "destinationAirport": dest, "operatingAirline": carrier}
        if dep:
            f.update(departureDate=dep, arrivalDate=arr)
        prods.append({"bookingStatus": status, "flight": f})
    return json.dumps({"timestamp": ts, "event": {"DataElement": {"travelrecord": {"passengersList": passengers, "productsList": prods}}}})


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    lines = [_event(*EVENTS[0]), _event(*EVENTS[0])] + [_event(*e) for e in EVENTS[1:]]
    lines.append(lines[-1][: len(lines[-1]) // 2])  # a truncated line
    (root / "inbox").mkdir()
    (root / "inbox" / "bookings-0001.json").write_text("\n".join(lines) + "\n")
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
    for ident, code, country, offset, zone in AIRPORTS:
        writer.writerow([ident, f"{code} airport", "City", country, code, "XXXX", 0.0, 0.0, 0, offset, "E", zone, "airport", "Test"])
    (root / "airports").mkdir()
    (root / "airports" / "airports.dat").write_text(out.getvalue())
    warehouse = str(root / "warehouse")
    delivery = Delivery(
        run_id="golden",
        booking_lines=read_booking_files(spark, str(root / "inbox")),
        airport_lines=read_airport_lines(spark, str(root / "airports")),
        files=[str(root / "inbox" / "bookings-0001.json")],
        archive_dir=str(root / "archive"),
    )
    result = run_delivery(spark, warehouse, delivery)
    return root, warehouse, result


C6 = [
    ("France", 2, "Spring", 3, 2, 1, 24.0),
    ("India", 2, "Summer", 2, 1, 0, 15.5),
    ("France", None, "Winter", 1, 1, 0, None),
    ("United States", 7, "Summer", 1, 1, 0, 40.0),
    (None, 4, "Winter", 1, 1, 0, 40.0),
]


def _csv_rows(folder: Path):
    (part,) = sorted(folder.glob("part-*.csv"))
    rows = list(csv.reader(part.open()))
    return rows[0], rows[1:]


def test_counts_and_quarantine(spark, golden):
    root, warehouse, result = golden
    assert result.rejected_lines == 1
    history, flights, passengers = current_stores(Warehouse(spark, warehouse))
    assert passengers.count() == 6
    assert flights.count() == 7
    assert history.count() == 14
    assert (root / "archive" / "golden" / "bookings-0001.json").exists()


def test_weekday_season_report_csv(golden):
    root, warehouse, _ = golden
    header, rows = _csv_rows(Path(warehouse) / "reports" / "country_weekday_season")
    assert header == ["destinationCountry", "dayOfWeek", "season", "number_of_passengers",
                      "number_of_adults", "number_of_children", "average_age"]
    expected = [[("" if v is None else str(v)) for v in r] for r in C6]
    assert rows == expected


def test_demographics_report_csv(golden):
    _, warehouse, _ = golden
    _, rows = _csv_rows(Path(warehouse) / "reports" / "country_demographics")
    assert rows == [["France", "4", "3", "1", "24.0"], ["India", "2", "1", "0", "15.5"],
                    ["United States", "1", "1", "0", "40.0"], ["", "1", "1", "0", "40.0"]]


@pytest.mark.parametrize(
    "options, expected",
    [
        (LegOptions(start="2019-03-01", end="2019-03-10"), [C6[0], C6[2], C6[3], C6[4]]),
        (LegOptions(start="2019-03-01", end="2019-03-04"), [C6[0], C6[3]]),
        (LegOptions(origin_country="India"), [("Netherlands", 7, "Autumn", 2, 1, 0, 15.5)]),
        (LegOptions(origin_country="India", local_time=EXACT_OFFSET), [("Netherlands", 1, "Winter", 2, 1, 0, 15.5)]),
    ],
)
def test_report_variants(spark, golden, options, expected):
    _, warehouse, _ = golden
    history, flights, passengers = current_stores(Warehouse(spark, warehouse))
    got = [tuple(r) for r in weekday_season_report(history, flights, passengers, options).collect()]
    assert got == expected


def test_named_zone_moves_the_summer_flight(spark, golden):
    _, warehouse, _ = golden
    wh = Warehouse(spark, warehouse)
    history, flights, passengers = current_stores(wh)
    zones = airport_by_iata(wh.read("airports"))
    got = [tuple(r) for r in weekday_season_report(history, flights, passengers, LegOptions(local_time=IANA), zones).collect()]
    assert ("India", 3, "Summer", 2, 1, 0, 15.5) in got


def test_rerun_changes_nothing(spark, golden):
    root, warehouse, _ = golden
    before = [tuple(r) for r in current_stores(Warehouse(spark, warehouse))[0].collect()]
    again = run_delivery(spark, warehouse, Delivery(run_id="golden", booking_lines=None))
    assert again.steps_run == []
    after = [tuple(r) for r in current_stores(Warehouse(spark, warehouse))[0].collect()]
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_demographics_equal_weekday_sums(spark, golden):
    _, warehouse, _ = golden
    history, flights, passengers = current_stores(Warehouse(spark, warehouse))
    weekly = weekday_season_report(history, flights, passengers).collect()
    countries = demographics_report(history, flights, passengers).collect()
    for c in countries:
        rows = [r for r in weekly if r.destinationCountry == c.destinationCountry]
        assert sum(r.number_of_passengers for r in rows) == c.number_of_passengers
        assert sum(r.number_of_adults for r in rows) == c.number_of_adults
