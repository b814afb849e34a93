"""Operators and functions on small rows built here, odd cases included."""

import datetime as dt
import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from aerolake.functions.keys import flight_key
from aerolake.functions.matching import matches
from aerolake.functions.timeparse import parse_event_time, parse_flight_time
from aerolake.operators.latest import in_period, latest_per_pair, status_as_of
from aerolake.operators.merge import upsert
from aerolake.operators.quantiles import lower_median
from aerolake.plans.delivery import new_status_events
from aerolake.plans.reports import mean_age
from aerolake.sources.bookings import classify_lines
from aerolake.functions.calendar import day_of_week, season, shift_whole_hours

HISTORY = "uci string, bookingStatus string, flight_id string, event_ts timestamp"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_latest_status_tie_rules(spark):
    rows = [
        ("P1", "CONFIRMED", "F1", ts("2019-03-01 10:00:00")),
        ("P1", "CANCELLED", "F1", ts("2019-03-01 10:00:00")),  # same time: CANCELLED < CONFIRMED
        ("P1", "CONFIRMED", "F1", ts("2019-02-01 10:00:00")),
        ("P2", None, "F1", ts("2019-03-01 10:00:00")),  # NULL status sorts last at equal time
        ("P2", "WAITINGLIST", "F1", ts("2019-03-01 10:00:00")),
        ("P3", "CONFIRMED", "F1", None),  # NULL time sorts last
        ("P3", "CANCELLED", "F1", ts("2019-01-01 00:00:00")),
        (None, "CONFIRMED", "F1", ts("2019-01-02 00:00:00")),  # NULL passengers form one group
        (None, "CANCELLED", "F1", ts("2019-01-03 00:00:00")),
    ]
    got = {(r.uci, r.flight_id): r.bookingStatus for r in latest_per_pair(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == {("P1", "F1"): "CANCELLED", ("P2", "F1"): "WAITINGLIST", ("P3", "F1"): "CANCELLED", (None, "F1"): "CANCELLED"}


def test_period_bounds_are_midnights(spark):
    rows = [("P", "CONFIRMED", f"F{i}", ts(t)) for i, t in enumerate(
        ["2019-03-01 00:00:00", "2019-03-10 00:00:00", "2019-03-10 00:00:00.001", "2019-02-28 23:59:59.999", None])]
    df = spark.createDataFrame(rows, HISTORY)
    kept = {r.flight_id for r in df.where(in_period("2019-03-01", "2019-03-10")).collect()}
    assert kept == {"F0", "F1"}
    whole_day = {r.flight_id for r in df.where(in_period("2019-03-01", "2019-03-10", include_end_day=True)).collect()}
    assert whole_day == {"F0", "F1", "F2"}
    assert in_period("2019-03-01", None) is None


def test_status_as_of_ignores_later_events(spark):
    rows = [("P", "CONFIRMED", "F", ts("2019-05-01 00:00:00")), ("P", "CANCELLED", "F", ts("2019-06-01 00:00:01")),
            ("Q", "CONFIRMED", "F", None)]
    got = [(r.uci, r.bookingStatus) for r in status_as_of(spark.createDataFrame(rows, HISTORY), "2019-06-01 00:00:00").collect()]
    assert got == [("P", "CONFIRMED")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-09-01T10:06:39.139Z", dt.datetime(2019, 9, 1, 10, 6, 39, 139000)),
        ("2019-09-01T10:06:39Z", None),
        ("2019-09-01 10:06:39.139Z", None),
        ("2019-09-01T10:06:39.139+01:00", None),
        ("2019-13-01T10:06:39.139Z", None),
        ("2019-09-01T10:06:39.1Z", None),
        (None, None),
    ],
)
def test_event_time_layout_is_exact(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("x")).first().x
    assert got == expected


def test_flight_time_layout_is_exact(spark):
    df = spark.createDataFrame([("2019-03-18T09:00:00Z",), ("2019-03-18 09:00:00Z",), ("2019-03-18T09:00:00+00:00",)], "t string")
    got = [r.x for r in df.select(parse_flight_time(F.col("t")).alias("x")).collect()]
    assert got == [dt.datetime(2019, 3, 18, 9, 0), None, None]


def test_flight_key_hashes_raw_parts(spark):
    flight = {"originAirport": "AMS", "destinationAirport": "CDG", "departureDate": "2019-03-18T09:00:00Z",
              "arrivalDate": "2019-03-18T10:15:00Z", "operatingAirline": "KL"}
    schema = "f struct<originAirport string, destinationAirport string, departureDate string, arrivalDate string, operatingAirline string>"
    df = spark.createDataFrame([(flight,), (None,), ({"originAirport": "AMS"},)], schema)
    got = [r.k for r in df.select(flight_key(F.col("f")).alias("k")).collect()]
    assert got[0] == "61169fffbdf807363b78965d80f1a75f"
    assert got[1] == "d41d8cd98f00b204e9800998ecf8427e"  # MD5 of the empty string
    assert got[2] == hashlib.md5(b"AMS").hexdigest()  # NULL parts are skipped, no separators


# Made-up booking lines, each exercising one validity rule.
LINES = [
    ("", "blank"),
    ("   \t", "blank"),
    ("<!-- gateway timeout -->", "not_json"),
    ('{"timestamp":"2019-01-01T00:00:00.000Z"', "not_json"),
    ('{"timestamp":"x"} trailing', "not_json"),
    ('{"timestamp":"x"}}', "not_json"),
    ('{"a":1} {"b":2}', "not_json"),
    ("{'timestamp':'x'}", "not_json"),
    ('{"n":NaN}', "not_json"),
    ("[1, 2]", "not_json"),
    ('"just a string"', "not_json"),
    ('{"event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"P","age":"23 years"}]}}}}', "wrong_type"),
    ('{"event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":"P","age":23.0}]}}}}', "wrong_type"),
    ('{"event":{"DataElement":{"travelrecord":{"passengersList":[{"uci":123}]}}}}', "wrong_type"),
    ('{"event":{"DataElement":{"travelrecord":{"passengersList":[{"u\\u0063i":123}]}}}}', "wrong_type"),
    ('{"event":{"DataElement":{"travelrecord":{"productsList":{"bookingStatus":"CONFIRMED"}}}}}', "wrong_type"),
    ('{"event":{"DataElement":{"travelrecord":{"productsList":[{"flight":{"originAirport":true}}]}}}}', "wrong_type"),
    ('{"timestamp":5}', "wrong_type"),
    ('{"timestamp" :\t5}', "wrong_type"),
    ('{ "event" : { "DataElement" : { "travelrecord" : { "passengersList" : [ { "uci" : 7 } ] } } } }', "wrong_type"),
    ('{ "event" : { "DataElement" : { "travelrecord" : { "passengersList" : [ { "uci" : "7", "age" : 7 } ] } } } }', None),
    ('{"event":"not an object"}', "wrong_type"),
    ("{}", None),
    ('  {"timestamp":null,"event":null}  ', None),
    ('{"event":{"DataElement":{"travelrecord":{"passengersList":[null,{"uci":null,"age":null}],"productsList":[]}}}}', None),
    ('{"extra":{"uci":5,"age":"x"},"timestamp":"2019-01-01T00:00:00.000Z"}', None),
    ('{"timestamp":"a","timestamp":"2019-01-01T00:00:00.000Z"}', None),
]


def test_line_validity_rules(spark):
    rows = [("f", i + 1, dt.datetime(2019, 9, 1), v) for i, (v, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, value string")
    got = {r.line_no: r.reason for r in classify_lines(df).collect()}
    assert [got[i + 1] for i in range(len(LINES))] == [reason for _, reason in LINES]


def test_unknown_field_with_known_name_stays_valid_but_parsed_fields_are_typed(spark):
    value = json.dumps({"timestamp": "2019-01-01T00:00:00.000Z", "note": {"uci": 7},
                        "event": {"DataElement": {"travelrecord": {"passengersList": [{"uci": "P", "age": 40}]}}}})
    df = spark.createDataFrame([("f", 1, dt.datetime(2019, 9, 1), value)], "file_name string, line_no long, received_at timestamp, value string")
    row = classify_lines(df).first()
    assert row.reason is None
    assert row.event.event.DataElement.travelrecord.passengersList[0].age == 40


def test_code_matching(spark):
    df = spark.createDataFrame([("KL",), (" kl\t",), ("KLM",), (None,)], "c string")
    exact = [r.m for r in df.select(matches(F.col("c"), "KL").alias("m")).collect()]
    loose = [r.m for r in df.select(matches(F.col("c"), "KL", ignore_case=True).alias("m")).collect()]
    assert exact == [True, False, False, None]
    assert loose == [True, True, False, None]


def test_mean_age_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (7, 3), (0, 0), (None, 0)], "s long, n long")
    got = [r.m for r in df.select(mean_age(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [1.01, -1.01, 2.33, None, None]


def test_calendar(spark):
    df = spark.createDataFrame(
        [(ts("2019-05-31 23:30:00"), 1.0), (ts("2019-11-30 18:45:00"), 5.5), (ts("2019-03-18 02:00:00"), -3.5), (None, 1.0), (ts("2019-01-01 00:00:00"), None)],
        "d timestamp, o double",
    )
    local = shift_whole_hours(F.col("d"), F.col("o"))
    got = [(r.w, r.s) for r in df.select(day_of_week(local).alias("w"), season(local).alias("s")).collect()]
    assert got == [(7, "Summer"), (7, "Autumn"), (1, "Spring"), (None, "Winter"), (None, "Winter")]


def test_upsert_replaces_all_rows_of_a_key(spark):
    schema = "uci string, age long"
    store = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 3), (None, 3)], schema)
    batch = spark.createDataFrame([("A", None), (None, 9), ("C", 4)], schema)
    got = sorted(map(str, [tuple(r) for r in upsert(store, batch, ["uci"]).collect()]))
    assert got == sorted(map(str, [("A", None), ("B", 2), (None, 3), (None, 3), (None, 9), ("C", 4)]))


def test_insert_if_absent_adds_null_key_rows_each_time(spark):
    stored = spark.createDataFrame([("P", "CONFIRMED", "F", ts("2019-01-01 00:00:00")), (None, "CONFIRMED", "F", ts("2019-01-01 00:00:00"))], HISTORY)
    batch = spark.createDataFrame([("P", "CONFIRMED", "F", ts("2019-01-01 00:00:00")), (None, "CONFIRMED", "F", ts("2019-01-01 00:00:00")),
                                   ("P", "confirmed", "F", ts("2019-01-01 00:00:00"))], HISTORY)
    got = sorted(map(str, [tuple(r) for r in new_status_events(stored, batch).collect()]))
    assert got == sorted(map(str, [(None, "CONFIRMED", "F", ts("2019-01-01 00:00:00")), ("P", "confirmed", "F", ts("2019-01-01 00:00:00"))]))


def test_lower_median_is_exact_with_a_dominant_group(spark):
    rng = random.Random(7)
    rows = [("big", rng.randint(0, 10_000)) for _ in range(20_000)]
    rows += [(None, v) for v in (5, 1, 3, 3)] + [("one", 42), ("two", 1), ("two", 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        expected[g] = values[(len(values) + 1) // 2 - 1]
    assert got == expected


def test_report_order_options(spark):
    from aerolake.plans.reports import order_report

    rows = [("B", 5), ("A", 1), (None, 9), ("A", 7)]
    df = spark.createDataFrame(rows, "destinationCountry string, number_of_passengers long")
    popular = [tuple(r) for r in order_report(df, ["destinationCountry"]).collect()]
    grouped = [tuple(r) for r in order_report(df, ["destinationCountry"], by_group=True).collect()]
    assert popular == [(None, 9), ("A", 7), ("B", 5), ("A", 1)]
    assert grouped == [("A", 7), ("A", 1), ("B", 5), (None, 9)]


def test_merge_into_needs_a_table_format(spark, scratch):
    from aerolake.operators.merge import merge_into_table

    name = "merge_target_parquet"
    spark.createDataFrame([("A", 1)], "uci string, age long").write.mode("overwrite").option(
        "path", f"{scratch}/t"
    ).saveAsTable(name)
    batch = spark.createDataFrame([("A", 2)], "uci string, age long")
    with pytest.raises(Exception):
        merge_into_table(batch, name, ["uci"])
    spark.sql(f"DROP TABLE IF EXISTS {name}")
