"""Plain-Python statements of the delivery rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import json_rules

EVENT_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
FLIGHT_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
KEY_PARTS = ["arrivalDate", "departureDate", "originAirport", "destinationAirport", "operatingAirline"]


def parse_time(text, shape, layout):
    if not isinstance(text, str) or not shape.match(text):
        return None
    try:
        return dt.datetime.strptime(text, layout)
    except ValueError:
        return None


def event_time(text):
    return parse_time(text, EVENT_TIME, "%Y-%m-%dT%H:%M:%S.%fZ")


def flight_time(text):
    return parse_time(text, FLIGHT_TIME, "%Y-%m-%dT%H:%M:%SZ")


def flight_key(flight) -> str:
    flight = flight or {}
    parts = [flight.get(k) for k in KEY_PARTS]
    return hashlib.md5("|".join(p for p in parts if p is not None).encode("utf-8")).hexdigest()


def valid_events(rows):
    """(file_name, line_no, received_at, doc) for each valid line."""
    for r in rows:
        if json_rules.reason(r["value"]) is None:
            yield r["file_name"], r["line_no"], r["received_at"], json.loads(r["value"])


def record(doc):
    return (((doc.get("event") or {}).get("DataElement") or {}).get("travelrecord")) or {}


def legs(rows):
    for f, n, _, doc in valid_events(rows):
        rec = record(doc)
        ts = event_time(doc.get("timestamp"))
        for i, prod in enumerate(rec.get("productsList") or []):
            prod = prod or {}
            for j, p in enumerate(rec.get("passengersList") or []):
                yield (f, n, i + 1, j + 1, (p or {}).get("uci"), prod.get("bookingStatus"),
                       flight_key(prod.get("flight")), ts)
