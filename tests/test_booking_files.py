"""Lines of booking files keep their numbers however the files are split."""

import pytest

from aerolake.operators.normalize import explode_passenger_legs
from aerolake.sources import bookings
from test_plans import formatted


@pytest.fixture()
def folder(spark, tmp_path):
    """Files of different lengths, read in splits of 4 KB, and the lines they hold."""
    lines = {}
    for name, count in {"long.json": 3000, "short.json": 3, "empty.json": 0, "blank.json": 2}.items():
        values = ["" if name == "blank.json" else f'{{"n": "{name} {i}"}}' + " " * (i % 7) for i in range(count)]
        (tmp_path / name).write_text("".join(v + "\n" for v in values), encoding="utf-8")
        lines |= {(name, i): v for i, v in enumerate(values, 1)}
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield str(tmp_path), lines
    for key in settings:
        spark.conf.unset(key)


def numbered(df):
    rows = df.collect()
    found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_numbering_leaves_the_text_where_it_was_read(spark, folder):
    path, lines = folder
    df = bookings.read_booking_files(spark, path)
    assert numbered(df) == lines
    text = formatted(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_counts_of_too_many_splits_are_joined_by_shuffle(spark, folder, monkeypatch):
    path, lines = folder
    monkeypatch.setattr(bookings, "MAX_BROADCAST_SPLITS", 20)
    df = bookings.read_booking_files(spark, path)
    assert numbered(df) == lines
    assert "BroadcastHashJoin" not in formatted(df)


def test_lines_are_checked_once(spark):
    lines = spark.createDataFrame([("f", 1, None, "{}")], "file_name string, line_no long, received_at timestamp, value string")
    legs = explode_passenger_legs(bookings.valid_events(lines), ("originAirport",))
    plan = legs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('"(timestamp|') == 1
