"""Declared schemas of the raw inputs, staged entities and stores.

Field names follow the booking feed and the airport file; the stores keep the
feed's camelCase names so reports can be joined on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Passenger fields of one booking event, in feed order.
PASSENGER_FIELDS = ["uci", "age", "passengerType", "category", "crid", "tattoo", "weight"]
# Passenger fields that the feed carries as JSON integers; the rest are strings.
PASSENGER_INTEGER_FIELDS = {"age", "tattoo", "weight"}

# Flight fields of one product, in feed order (all strings in the feed).
FLIGHT_FIELDS = [
    "originAirport",
    "destinationAirport",
    "departureDate",
    "arrivalDate",
    "operatingAirline",
    "operatingFlightNumber",
    "operatingFlightSuffix",
    "marketingAirline",
    "marketingFlightNumber",
    "marketingFlightSuffix",
]

PASSENGER = T.StructType(
    [
        T.StructField(name, T.LongType() if name in PASSENGER_INTEGER_FIELDS else T.StringType())
        for name in PASSENGER_FIELDS
    ]
)

RAW_FLIGHT = T.StructType([T.StructField(name, T.StringType()) for name in FLIGHT_FIELDS])

PRODUCT = T.StructType(
    [T.StructField("bookingStatus", T.StringType()), T.StructField("flight", RAW_FLIGHT)]
)

TRAVEL_RECORD = T.StructType(
    [
        T.StructField("passengersList", T.ArrayType(PASSENGER)),
        T.StructField("productsList", T.ArrayType(PRODUCT)),
    ]
)

# One booking event as delivered (unknown fields are ignored).
BOOKING_EVENT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField(
            "event",
            T.StructType(
                [
                    T.StructField(
                        "DataElement",
                        T.StructType([T.StructField("travelrecord", TRAVEL_RECORD)]),
                    )
                ]
            ),
        ),
    ]
)

# Raw delivery lines: where a line came from and its text.
BOOKING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The airport reference file: 14 headerless fields, in file order.
AIRPORT = T.StructType(
    [
        T.StructField("Airport ID", T.IntegerType()),
        T.StructField("Name", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("IATA", T.StringType()),
        T.StructField("ICAO", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Altitude", T.IntegerType()),
        T.StructField("Timezone", T.DoubleType()),
        T.StructField("DST", T.StringType()),
        T.StructField("TZ", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Source", T.StringType()),
    ]
)

STAGED_PASSENGER = T.StructType(
    [T.StructField(f.name, f.dataType) for f in PASSENGER.fields]
)

STAGED_FLIGHT = T.StructType(
    [T.StructField("flight_id", T.StringType())]
    + [
        T.StructField(
            name,
            T.TimestampType() if name in ("departureDate", "arrivalDate") else T.StringType(),
        )
        for name in FLIGHT_FIELDS
    ]
)

ENRICHMENT_FIELDS = [
    ("originCountry", T.StringType()),
    ("originTimezone", T.DoubleType()),
    ("destinationCountry", T.StringType()),
    ("destinationTimezone", T.DoubleType()),
]

FLIGHT_STORE = T.StructType(
    STAGED_FLIGHT.fields + [T.StructField(n, t) for n, t in ENRICHMENT_FIELDS]
)

STATUS_EVENT = T.StructType(
    [
        T.StructField("uci", T.StringType()),
        T.StructField("bookingStatus", T.StringType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)

STATUS_COLUMNS = [f.name for f in STATUS_EVENT.fields]
FLIGHT_STORE_COLUMNS = [f.name for f in FLIGHT_STORE.fields]
PASSENGER_COLUMNS = [f.name for f in STAGED_PASSENGER.fields]
