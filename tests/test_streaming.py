"""Streams over files written by the test: stops, replays and archiving."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from aerolake.operators.normalize import staged_status_events
from aerolake.sources.bookings import valid_events
from aerolake.sources.tables import Tables
from aerolake.streaming import inbox as inboxes


@pytest.fixture()
def waves(spark, sf0001):
    """The first booking files of the tables, in three waves."""
    lines = Tables(spark, sf0001).booking_lines
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").limit(12).collect()]
    files = defaultdict(list)
    for r in lines.where(F.col("file_name").isin(names)).orderBy("file_name", "line_no").collect():
        files[r.file_name].append(r.value)
    return lines.where(F.col("file_name").isin(names)), [{n: files[n] for n in names[i::3]} for i in range(3)]


def deliver(folder, wave):
    for name, values in wave.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(v + "\n" for v in values), encoding="utf-8")


def test_files_are_listed_by_few_tasks(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.json").write_text("x\n")
    given, seen = spark.conf.get(inboxes.LISTING_TASKS), []
    note = lambda lines, batch_id: seen.append(int(spark.conf.get(inboxes.LISTING_TASKS)))
    inboxes.run_available(spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), note)
    assert len(seen) == 1 and seen[0] <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(inboxes.LISTING_TASKS) == given
