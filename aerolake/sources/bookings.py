"""Reading booking events from delivered JSON lines.

A delivery is a set of text files with one JSON event per line.  The jobs see
it as a DataFrame of lines ``(file_name, line_no, received_at, value)``:
:func:`read_booking_files` builds that from files, and a table of lines can be
passed in directly.

A line is *valid* when it is exactly one JSON object whose known fields have
their documented JSON types (strings, integers, objects, arrays; null or
absence allowed anywhere).  Unknown fields are ignored.  Every other line is
rejected with a reason:

* ``blank``      -- empty or only white space;
* ``not_json``   -- not exactly one JSON object (truncated text and junk
  included);
* ``wrong_type`` -- a known field holds the wrong JSON type.

Validation and parsing are built-in JVM expressions: a JSON tokenization
(``json_array_length``) and a strict ``from_json`` per line, with exact
VARIANT-based checks (``try_parse_json``, ``schema_of_variant``) only for the
few lines those flag.  No Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.timeparse import parse_event_time
from aerolake.schemas import (
    BOOKING_EVENT,
    FLIGHT_FIELDS,
    PASSENGER_FIELDS,
    PASSENGER_INTEGER_FIELDS,
)
from aerolake.session import max_partition_bytes, planned_size, use_utc

BLANK = "blank"
NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"
REJECT_REASONS = (BLANK, NOT_JSON, WRONG_TYPE)

LINE_COLUMNS = ["file_name", "line_no", "received_at", "value"]

# Line counts of at most this many file splits are broadcast (about 60 MB).
MAX_BROADCAST_SPLITS = 200_000

# JSON white space around the single object of a line.
_ONE_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def _variant_leaves(dt: T.DataType) -> T.DataType:
    """The same nested type with every string leaf read as VARIANT."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _variant_leaves(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_variant_leaves(dt.elementType))
    if isinstance(dt, T.StringType):
        return T.VariantType()
    return dt


# Strict JSON: no single quotes, no NaN/Infinity; a type clash marks the record corrupt.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The event schema with string fields as VARIANT, so a number or object where
# a string belongs can be told apart from a string; integers, objects and
# arrays are checked by the JSON reader itself.
_TYPE_PROBE = T.StructType(
    _variant_leaves(BOOKING_EVENT).fields + [T.StructField("_corrupt_record", T.StringType())]
)


def _is_text(expr: str) -> str:
    """SQL: the VARIANT field ``expr`` is absent, JSON null or a JSON string."""
    return f"coalesce(schema_of_variant({expr}) IN ('STRING', 'VOID'), true)"


def _strings_ok(probe: str) -> str:
    """SQL: every string field of the parsed probe holds a JSON string (or null)."""
    record = f"{probe}.event.DataElement.travelrecord"
    passenger = " AND ".join(
        _is_text(f"p.{name}") for name in PASSENGER_FIELDS if name not in PASSENGER_INTEGER_FIELDS
    )
    flight = " AND ".join(_is_text(f"x.flight.{name}") for name in FLIGHT_FIELDS)
    return (
        f"{_is_text(probe + '.timestamp')}"
        f" AND coalesce(forall({record}.passengersList, p -> p IS NULL OR ({passenger})), true)"
        f" AND coalesce(forall({record}.productsList, x -> x IS NULL OR"
        f" ({_is_text('x.bookingStatus')} AND (x.flight IS NULL OR ({flight})))), true)"
    )


# Names of the fields that must hold JSON strings.
_STRING_FIELDS = ["timestamp", "bookingStatus"] + [
    n for n in PASSENGER_FIELDS if n not in PASSENGER_INTEGER_FIELDS
] + FLIGHT_FIELDS

# A known string field followed by something other than a string or null.  A
# line without such a match (and without \u escapes, which could spell a key
# differently) cannot hold a non-string in a string field.
_SUSPECT_STRING = r'"(' + "|".join(_STRING_FIELDS) + r')"[ \t\r\n]*:[ \t\r\n]*[^" \t\r\nn]'

_EVENT_WITH_ERRORS = T.StructType(
    BOOKING_EVENT.fields + [T.StructField("_corrupt_record", T.StringType())]
)


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread a small delivery over all cores before parsing.

    Parsing JSON is CPU-bound, and a delivery stored as a few files scans as
    a few partitions.  When the planned input is at most one scan partition
    per core, lines are redistributed round-robin first.  Large deliveries
    already arrive in many splits and are left as they are, so no extra
    shuffle happens at scale.  The decision uses the optimizer's size
    estimate and runs no job.
    """
    if lines.isStreaming:
        return lines
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if planned_size(lines) <= cores * max_partition_bytes(spark):
        return lines.repartition(cores)
    return lines


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a valid line) and the parsed ``event`` struct.

    Per line the common path costs one JSON tokenization and one parse:

    * syntax -- the value wrapped in brackets must be a JSON array of exactly
      one element (``json_array_length``), and the text must start with
      ``{`` and end with ``}``, so text after the first object is caught;
    * types  -- a strict ``from_json`` into the event schema flags integers,
      objects and arrays of the wrong type and yields the event itself;
    * strings -- a cheap pattern finds lines where a string field might hold
      a number, boolean, object or array; only those are re-read with string
      fields as VARIANT and checked exactly.

    Lines that fail the strict parse are re-checked with ``try_parse_json``
    to tell unreadable text from wrong types.  The parse and the checks each sit
    behind a one-row ``inline``, so the optimizer cannot copy them into every
    filter and column that uses them.
    ``event`` is NULL for rejected lines.
    """
    use_utc(lines.sparkSession)
    lines = spread_for_parsing(lines)
    keep = list(lines.columns)
    parsed = lines.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.expr("json_array_length(concat('[', value, ']'))").alias("_elements"),
                    F.from_json(F.col("value"), _EVENT_WITH_ERRORS, _JSON_OPTIONS).alias("_parsed"),
                )
            )
        ),
    )
    one_object = F.coalesce(F.col("_elements") == 1, F.lit(False)) & F.col("value").rlike(_ONE_OBJECT_SHAPE)
    suspect = F.col("value").rlike(_SUSPECT_STRING) | F.col("value").contains("\\u")
    options = ", ".join(f"'{k}', '{v}'" for k, v in _JSON_OPTIONS.items())
    probe = f"from_json(value, '{_TYPE_PROBE.simpleString()}', map({options}))"
    strings_ok = F.when(~suspect, F.lit(True)).otherwise(F.expr(_strings_ok(probe)))
    well_typed = F.col("_parsed._corrupt_record").isNull() & strings_ok
    strictly_readable = F.expr("try_parse_json(concat('[', value, ']')) IS NOT NULL")
    reason = (
        F.when(F.col("value").rlike(r"^\s*$"), F.lit(BLANK))
        .when(~one_object, F.lit(NOT_JSON))
        .when(well_typed, F.lit(None).cast("string"))
        .when(~strictly_readable, F.lit(NOT_JSON))
        .otherwise(F.lit(WRONG_TYPE))
    )
    judged = F.struct(reason.alias("reason"), F.col("_parsed").dropFields("_corrupt_record").alias("_event"))
    event = F.when(F.col("reason").isNull(), F.col("_event")).alias("event")
    return parsed.select(*keep, F.inline(F.array(judged))).select(*keep, "reason", event)


def without_valid_text(classified: DataFrame) -> DataFrame:
    """Classified lines of which only the rejected ones keep their text.

    Valid lines have their parsed event, so keeping lines takes far less room.
    """
    return classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected lines of already classified lines (see :func:`rejected_lines`)."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid events, with ``reason``; valid lines give no row."""
    return rejects_of(classify_lines(lines))


def events_of(classified: DataFrame) -> DataFrame:
    """Valid events of already classified lines (see :func:`valid_events`)."""
    record = F.col("event.event.DataElement.travelrecord")
    return classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "received_at",
        F.col("event.timestamp").alias("timestamp"),
        parse_event_time(F.col("event.timestamp")).alias("event_ts"),
        record.getField("passengersList").alias("passengers"),
        record.getField("productsList").alias("products"),
    )


def valid_events(lines: DataFrame) -> DataFrame:
    """One row per valid line with its parsed event.

    Columns: ``file_name, line_no, received_at, timestamp`` (raw text),
    ``event_ts`` (parsed, NULL unless exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ``),
    ``passengers`` and ``products`` (arrays of structs, possibly NULL).
    """
    return events_of(classify_lines(lines))


def read_booking_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every JSON-lines file under ``path`` as a booking-lines frame.

    ``file_name`` is the file's path, ``received_at`` its modification time
    and ``line_no`` the 1-based line number inside the file.  Works for any
    Hadoop-compatible path; the file listing and text scan are Spark's.
    """
    use_utc(spark)
    return read_text_lines(spark, path)


def _few_splits(raw: DataFrame) -> bool:
    """Whether the files behind ``raw`` are read in few enough splits to broadcast their counts.

    A file gives one split, and one more per full scan partition; a delivery
    that would leave cores idle is cut into up to one more per core.  A frame
    that doesn't name its files, such as a micro-batch, has no known bound.
    """
    spark = raw.sparkSession
    files = len(raw._jdf.inputFiles())
    more = planned_size(raw) // max_partition_bytes(spark) + spark.sparkContext.defaultParallelism
    return 0 < files and files + more <= MAX_BROADCAST_SPLITS


def number_lines(raw: DataFrame, some: DataFrame | None = None) -> DataFrame:
    """Give text rows their 1-based line number within each file.

    ``raw`` has ``file_name, split_start, row_id, received_at, value``, where
    ``row_id`` comes from ``monotonically_increasing_id`` on the scan (dense and
    ordered within a scan partition).  Only per-split counts are aggregated and
    joined back, so no file is ever collected into one task.  Counts of few
    splits are broadcast, which leaves the text where it was read.
    With ``some`` of its rows only those are numbered, and the others never move.
    """
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0))
    )
    if some is None and _few_splits(raw):
        splits = F.broadcast(splits)
    return (raw if some is None else some).join(splits, ["file_name", "split_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1)
        .cast("long")
        .alias("line_no"),
        "received_at",
        "value",
        *([] if some is None else ["reason"]),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of every text file under ``path``.

    Lines end at ``\\n`` only, so a stray carriage return inside a line stays
    part of it.  Columns: ``file_name, line_no, received_at, value``.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    return number_lines(raw)
