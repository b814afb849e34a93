"""Delivery queries against a plain-Python reading of the raw lines."""

import hashlib
from collections import Counter

import pytest

import brute
from aerolake.plans import delivery
from aerolake.sources.tables import Tables
from compare import assert_same, rows_of, tuples


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw_rows(spark, tables):
    return [r.asDict() for r in Tables(spark, tables).booking_lines.collect()]


def test_explode_passenger_legs(spark, tables, raw_rows):
    expected = tuples(brute.legs(raw_rows))
    assert_same(rows_of(delivery.explode_passenger_legs(spark, tables)), expected)


def test_extract_bookings_is_distinct_legs(spark, tables, raw_rows):
    expected = Counter(set(tuples(l[4:] for l in brute.legs(raw_rows))))
    assert_same(rows_of(delivery.extract_bookings(spark, tables)), expected)


def test_explode_passengers(spark, tables, raw_rows):
    fields = ["uci", "age", "passengerType", "category", "crid", "tattoo", "weight"]
    rows = []
    for f, n, _, doc in brute.valid_events(raw_rows):
        for j, p in enumerate(brute.record(doc).get("passengersList") or []):
            rows.append((f, n, j + 1, *[(p or {}).get(k) for k in fields]))
    assert_same(rows_of(delivery.explode_passengers(spark, tables)), tuples(rows))


def test_product_flights(spark, tables, raw_rows):
    rows = []
    for f, n, _, doc in brute.valid_events(raw_rows):
        for i, prod in enumerate(brute.record(doc).get("productsList") or []):
            fl = (prod or {}).get("flight") or {}
            rows.append((f, n, i + 1, brute.flight_key(fl), brute.flight_time(fl.get("departureDate")),
                         brute.flight_time(fl.get("arrivalDate"))))
    assert_same(rows_of(delivery.product_flights(spark, tables)), tuples(rows))


def _newest_first_key(ts, values):
    # Sort key: newest time first (NULL last), then each value descending (NULL last).
    def desc(v):
        return (0, _Rev(v)) if v is not None else (1, None)
    return ((0, _Rev(ts)) if ts is not None else (1, None), *[desc(v) for v in values])


class _Rev:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def test_staged_passengers(spark, tables, raw_rows):
    fields = ["uci", "age", "passengerType", "category", "crid", "tattoo", "weight"]
    best = {}
    for _, _, _, doc in brute.valid_events(raw_rows):
        ts = brute.event_time(doc.get("timestamp"))
        for p in brute.record(doc).get("passengersList") or []:
            row = tuple((p or {}).get(k) for k in fields)
            key = _newest_first_key(ts, row[1:])
            if row[0] not in best or key < best[row[0]][0]:
                best[row[0]] = (key, row)
    assert_same(rows_of(delivery.staged_passengers(spark, tables)), tuples(v[1] for v in best.values()))


def test_staged_flights(spark, tables, raw_rows):
    names = ["originAirport", "destinationAirport", "departureDate", "arrivalDate", "operatingAirline",
             "operatingFlightNumber", "operatingFlightSuffix", "marketingAirline", "marketingFlightNumber",
             "marketingFlightSuffix"]
    best = {}
    for _, _, _, doc in brute.valid_events(raw_rows):
        rec = brute.record(doc)
        if not rec.get("passengersList"):
            continue
        ts = brute.event_time(doc.get("timestamp"))
        for prod in rec.get("productsList") or []:
            fl = (prod or {}).get("flight") or {}
            vals = [brute.flight_time(fl.get(k)) if k in ("departureDate", "arrivalDate") else fl.get(k) for k in names]
            fid = brute.flight_key(fl)
            key = _newest_first_key(ts, vals)
            if fid not in best or key < best[fid][0]:
                best[fid] = (key, (fid, *vals))
    assert_same(rows_of(delivery.staged_flights(spark, tables)), tuples(v[1] for v in best.values()))


def test_quarantine_covers_every_invalid_line(spark, tables, raw_rows):
    import json_rules

    expected = [(r["file_name"], r["line_no"], r["value"], json_rules.reason(r["value"]))
                for r in raw_rows if json_rules.reason(r["value"]) is not None]
    assert_same(rows_of(delivery.quarantine_malformed_bookings(spark, tables)), tuples(expected))


def test_repeated_lines_and_quality_laws(spark, tables, raw_rows):
    summary = delivery.delivery_quality_summary(spark, tables).collect()
    assert sum(r.lines for r in summary) == len(raw_rows)
    for r in summary:
        assert r.valid + r.blank + r.not_json + r.wrong_type == r.lines
    order = sorted(raw_rows, key=lambda r: (r["received_at"], r["file_name"], r["line_no"]))
    seen, repeated = set(), Counter()
    for r in order:
        if r["value"] in seen:
            repeated[r["file_name"]] += 1
        seen.add(r["value"])
    assert {r.file_name: r.repeated for r in summary if r.repeated} == dict(repeated)
    copies = Counter(r["value"] for r in raw_rows if r["value"].strip())
    got = {r.value_md5: r.copies for r in delivery.repeated_booking_lines(spark, tables).collect()}
    want = {hashlib.md5(v.encode()).hexdigest(): c for v, c in copies.items() if c >= 2}
    assert got == want


def test_late_events(spark, tables, raw_rows):
    rows = []
    for f, n, received, doc in brute.valid_events(raw_rows):
        ts = brute.event_time(doc.get("timestamp"))
        if ts is None:
            continue
        delay = (received.replace(tzinfo=None) - ts).total_seconds() / 3600
        if delay > 24:
            rows.append((f, n, ts, received.replace(tzinfo=None), delay))
    assert_same(rows_of(delivery.late_event_audit(spark, tables)), tuples(rows))


def _staged_passenger_rows(raw_rows):
    fields = ["uci", "age", "passengerType", "category", "crid", "tattoo", "weight"]
    best = {}
    for _, _, _, doc in brute.valid_events(raw_rows):
        ts = brute.event_time(doc.get("timestamp"))
        for p in brute.record(doc).get("passengersList") or []:
            row = tuple((p or {}).get(k) for k in fields)
            key = _newest_first_key(ts, row[1:])
            if row[0] not in best or key < best[row[0]][0]:
                best[row[0]] = (key, row)
    return {k: v[1] for k, v in best.items()}


def test_passenger_changes(spark, tables, raw_rows):
    fields = ["age", "passengerType", "category", "crid", "tattoo", "weight"]
    stored = {}
    for r in Tables(spark, tables).passengers.collect():
        if r.uci is not None:
            row = tuple(r[f] for f in fields)
            stored[r.uci] = min(stored.get(r.uci, row), row, key=lambda t: tuple((v is None, v) for v in t))
    expected = []
    for uci, row in _staged_passenger_rows(raw_rows).items():
        if uci is None:
            continue
        old = stored.get(uci)
        if old is None:
            expected.append((uci, "new", (), None, row[1]))
        else:
            diff = tuple(f for f, a, b in zip(fields, old, row[1:]) if a != b)
            expected.append((uci, "changed" if diff else "same", diff, old[0], row[1]))
    assert_same(rows_of(delivery.passenger_changes(spark, tables)), tuples(expected))


def test_new_routes_in_delivery(spark, tables):
    from collections import defaultdict

    batch = delivery.enrich_flights_with_airports(spark, tables).collect()
    stored = {(f.originAirport, f.destinationAirport, f.operatingAirline) for f in Tables(spark, tables).flights.collect()}
    legs = defaultdict(int)
    for e in delivery.extract_bookings(spark, tables).collect():
        legs[e.flight_id] += 1
    routes = defaultdict(list)
    for f in batch:
        key = (f.originAirport, f.destinationAirport, f.operatingAirline)
        if None not in key and key not in stored:
            routes[key].append(f)
    expected = []
    for key, flights in routes.items():
        def smallest(values):
            known = [v for v in values if v is not None]
            return min(known) if known else None
        expected.append((*key, smallest(f.originCountry for f in flights), smallest(f.destinationCountry for f in flights),
                         len(flights), smallest(f.departureDate for f in flights), sum(legs[f.flight_id] for f in flights)))
    assert_same(rows_of(delivery.new_routes_in_delivery(spark, tables)), tuples(expected))


def test_flight_changes(spark, tables):
    columns = delivery.FLIGHT_STORE_COLUMNS[1:]
    stored = {}
    for f in Tables(spark, tables).flights.collect():
        stored[f.flight_id] = tuple(f[c] for c in columns)
    expected = []
    for f in delivery.enrich_flights_with_airports(spark, tables).collect():
        old = stored.get(f.flight_id)
        new = tuple(f[c] for c in columns)
        if old is None:
            expected.append((f.flight_id, "new", ()))
        else:
            diff = tuple(c for c, a, b in zip(columns, old, new) if a != b)
            expected.append((f.flight_id, "changed" if diff else "same", diff))
    assert_same(rows_of(delivery.flight_changes(spark, tables)), tuples(expected))
