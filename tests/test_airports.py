"""Airport queries against Python's csv module and zoneinfo."""

import csv
import io
import zoneinfo
from collections import defaultdict

import pytest

from aerolake.plans import audits, reference
from aerolake.sources.tables import Tables
from compare import assert_same, rows_of, tuples

TYPES = [int, str, str, str, str, str, float, float, int, float, str, str, str, str]


def _parse(line):
    fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True))
    out, raw = [], []
    for text, kind in zip(fields, TYPES):
        value = None if text == "\\N" else text
        raw.append(value)
        if value is not None and kind is not str:
            try:
                value = kind(value)
            except ValueError:
                value = None
        out.append(value)
    return out, raw


@pytest.fixture(scope="module")
def airport_lines(spark, sf001):
    return [
        (r.line_no, r.line) for r in Tables(spark, sf001).airport_lines.collect()
    ]


def test_load_airports_matches_csv_module(spark, sf001, airport_lines):
    expected = tuples(_parse(line)[0] for _, line in airport_lines)
    assert_same(rows_of(reference.load_airports(spark, sf001)), expected)


def test_airport_by_iata_keeps_lowest_id(spark, sf001, airport_lines):
    best = {}
    for _, line in airport_lines:
        row = _parse(line)[0]
        if row[4] is None:
            continue
        key = (row[0] is None, row[0] if row[0] is not None else 0)
        if row[4] not in best or key < best[row[4]][0]:
            best[row[4]] = (key, row)
    got = {r.IATA: (r.airport_id, r.Country, r.Timezone) for r in reference.airport_by_iata(spark, sf001).collect()}
    assert got == {k: (v[1][0], v[1][3], v[1][9]) for k, v in best.items()}


def test_airport_data_issues(spark, sf001, airport_lines):
    zones = zoneinfo.available_timezones()
    parsed = {n: _parse(line) for n, line in airport_lines}
    ids = defaultdict(set)
    for n, (row, _) in parsed.items():
        if row[4] is not None:
            ids[row[4]].add(row[0])
    expected = []
    for n, line in airport_lines:
        row, raw = parsed[n]
        issues = []
        if row[4] is None:
            issues.append("missing_iata")
        elif len(ids[row[4]]) > 1:
            issues.append("shared_iata")
        if row[9] is None:
            issues.append("missing_offset")
        if row[11] is None:
            issues.append("missing_zone")
        elif row[11] not in zones:
            issues.append("invalid_zone")
        if any(raw[i] is not None and row[i] is None for i in (0, 6, 7, 8)):
            issues.append("bad_number")
        expected += [(n, issue, line) for issue in issues]
    assert_same(rows_of(audits.airport_data_issues(spark, sf001)), tuples(expected))


def _airport_codes(airport_lines):
    best = {}
    for _, line in airport_lines:
        row = _parse(line)[0]
        if row[4] is None:
            continue
        key = (row[0] is None, row[0] if row[0] is not None else 0, row[3] or "", row[9] or 0, row[11] or "")
        if row[4] not in best or key < best[row[4]][0]:
            best[row[4]] = (key, row)
    return {code: v[1] for code, v in best.items()}


def test_unknown_airport_codes(spark, sf001, airport_lines):
    t = Tables(spark, sf001)
    codes = _airport_codes(airport_lines)
    legs = defaultdict(int)
    for r in t.history.select("flight_id").collect():
        legs[r.flight_id] += 1
    flights, leg_count = defaultdict(int), defaultdict(int)
    for f in t.flights.collect():
        for role, code in (("origin", f.originAirport), ("destination", f.destinationAirport)):
            if code is not None and code not in codes:
                flights[(role, code)] += 1
                leg_count[(role, code)] += legs.get(f.flight_id, 0)
    expected = [(role, code, n, leg_count[(role, code)]) for (role, code), n in flights.items()]
    assert_same(rows_of(audits.unknown_airport_codes(spark, sf001)), tuples(expected))


def test_named_zone_report_matches_zoneinfo(spark, sf001, airport_lines):
    import datetime as dt

    from aerolake.plans import reports

    zones = zoneinfo.available_timezones()
    codes = _airport_codes(airport_lines)
    t = Tables(spark, sf001)
    latest = {}
    for r in t.history.collect():
        key = (r.uci, r.flight_id)
        order = (r.event_ts is not None, r.event_ts or dt.datetime.min,
                 r.bookingStatus is None, tuple(-ord(c) for c in (r.bookingStatus or "")))
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r)
    people = defaultdict(list)
    for p in t.passengers.collect():
        if p.uci is not None:
            people[p.uci].append(p)
    flights = {f.flight_id: f for f in t.flights.collect() if f.operatingAirline == "KL" and f.originCountry == "Netherlands"}
    groups = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (uci, fid), (_, r) in latest.items():
        if r.bookingStatus != "CONFIRMED" or fid not in flights or uci is None:
            continue
        f = flights[fid]
        airport = codes.get(f.originAirport)
        zone = airport[11] if airport else None
        local = None
        if f.departureDate is not None and zone in zones:
            utc = f.departureDate.replace(tzinfo=dt.timezone.utc)
            local = utc.astimezone(zoneinfo.ZoneInfo(zone)).replace(tzinfo=None)
        dow = None if local is None else (local.isoweekday() % 7) + 1
        month = None if local is None else local.month
        season = ("Spring" if month in (3, 4, 5) else "Summer" if month in (6, 7, 8)
                  else "Autumn" if month in (9, 10, 11) else "Winter")
        for p in people.get(uci, []):
            g = groups[(f.destinationCountry, dow, season)]
            g[0] += 1
            g[1] += p.passengerType == "ADT"
            g[2] += p.passengerType == "CHD"
            if p.age is not None:
                g[3] += p.age
                g[4] += 1
    got = {(r.destinationCountry, r.dayOfWeek, r.season): (r.number_of_passengers, r.number_of_adults, r.number_of_children)
           for r in reports.report_country_weekday_season_iana(spark, sf001).collect()}
    assert got == {k: (v[0], v[1], v[2]) for k, v in groups.items()}
