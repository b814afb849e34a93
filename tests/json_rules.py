"""A plain-Python statement of the booking-line rules, used as a test oracle."""

from __future__ import annotations

import json

PASSENGER_INT = {"age", "tattoo", "weight"}
PASSENGER_STR = {"uci", "passengerType", "category", "crid"}
FLIGHT_STR = {
    "originAirport", "destinationAirport", "departureDate", "arrivalDate",
    "operatingAirline", "operatingFlightNumber", "operatingFlightSuffix",
    "marketingAirline", "marketingFlightNumber", "marketingFlightSuffix",
}


def _reject_constant(name):
    raise ValueError(name)


def _is_int(x):
    return x is None or (isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63)


def _is_str(x):
    return x is None or isinstance(x, str)


def _is_obj(x):
    return x is None or isinstance(x, dict)


def _is_list(x):
    return x is None or isinstance(x, list)


def _types_ok(doc: dict) -> bool:
    if not _is_str(doc.get("timestamp")):
        return False
    ev = doc.get("event")
    if not _is_obj(ev):
        return False
    de = (ev or {}).get("DataElement")
    if not _is_obj(de):
        return False
    tr = (de or {}).get("travelrecord")
    if not _is_obj(tr):
        return False
    tr = tr or {}
    pl, prl = tr.get("passengersList"), tr.get("productsList")
    if not _is_list(pl) or not _is_list(prl):
        return False
    for p in pl or []:
        if not _is_obj(p):
            return False
        for k in PASSENGER_INT:
            if not _is_int((p or {}).get(k)):
                return False
        for k in PASSENGER_STR:
            if not _is_str((p or {}).get(k)):
                return False
    for pr in prl or []:
        if not _is_obj(pr):
            return False
        pr = pr or {}
        if not _is_str(pr.get("bookingStatus")):
            return False
        fl = pr.get("flight")
        if not _is_obj(fl):
            return False
        for k in FLIGHT_STR:
            if not _is_str((fl or {}).get(k)):
                return False
    return True


def reason(value: str) -> str | None:
    """'blank', 'not_json', 'wrong_type' or None for a valid line."""
    if value.strip() == "":
        return "blank"
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    return None if _types_ok(doc) else "wrong_type"
