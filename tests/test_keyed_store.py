"""The keyed store against one that is merged anew with every load."""

import random

import pytest

from aerolake.operators.merge import upsert
from aerolake.sources.keyed_store import KeyedStore
from aerolake.sources.warehouse import Warehouse
from compare import assert_same, rows_of, tuples

SCHEMA = "uci string, age long"


def batch(rng, n):
    return list({k: (k, rng.choice([None, 1, 2])) for k in rng.choices([None, *"abcdefgh"], k=n)}.values())


def test_equals_merging_every_load(spark, scratch):
    rng, store = random.Random(2), KeyedStore(Warehouse(spark, scratch), "people", "uci")
    given = [("a", 1), ("a", 1), (None, 7), (None, 7), *batch(rng, 6)]
    plain = spark.createDataFrame(given, SCHEMA)
    store.replace(plain)
    for i in range(6):
        rows, before = spark.createDataFrame(batch(rng, 4), SCHEMA), rows_of(plain)
        plain = spark.createDataFrame(upsert(plain, rows, ["uci"]).collect(), SCHEMA)
        store.upsert(f"run-{i}", rows)
        store.upsert(f"run-{i}", rows)
        assert_same(rows_of(store.read()), rows_of(plain))
        assert_same(rows_of(store.read(before=f"run-{i}")), before)
        if i == 3:
            named = store.signature()
            store.compact()
            assert store.signature() == named and store.changes() is None and store.holds("run-0")
            assert_same(rows_of(store.read()), rows_of(plain))
            with pytest.raises(ValueError):
                store.read(before="run-3")


def test_stopped_writes_are_not_read_and_small_loads_write_their_rows_only(spark, tmp_path):
    store = KeyedStore(Warehouse(spark, str(tmp_path)), "people", "uci")
    assert store.read() is None
    people = spark.range(5000).selectExpr("string(id) AS uci", "id AS age")
    store.upsert("first", people)
    # A load that stopped: rows without the marker of a complete write.
    people.write.parquet(str(tmp_path / "people_changes" / "batch=00000002-second"))
    (tmp_path / "people_changes" / "batch=00000002-second" / "_SUCCESS").unlink()
    assert not store.holds("second")
    store.upsert("second", spark.createDataFrame([("7", 0)], SCHEMA))
    assert store.read().count() == 5000 and store.read().where("uci = '7'").first().age == 0
    assert spark.read.parquet(str(tmp_path / "people_changes" / "batch=00000003-second")).count() == 1


def test_versions_worked_by_hand(spark, scratch):
    store = KeyedStore(Warehouse(spark, scratch), "people", "uci")
    store.replace(spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), (None, 5)], SCHEMA))
    days = [("a", 1, "d1"), ("b", 1, "d1"), (None, 6, "d1"), ("a", 2, "d2"), ("c", 3, "d2"), ("b", 1, "d3"), ("a", 1, "d3")]
    store.upsert("all", spark.createDataFrame(days, f"{SCHEMA}, delivery string"))
    assert_same(rows_of(store.versions()), tuples([
        ("a", 1, None, "d2"), ("a", 2, "d2", "d3"), ("a", 1, "d3", None), ("b", 1, None, "d1"), ("b", 1, None, "d1"), ("b", 1, "d1", None),
        ("c", 3, "d2", None), (None, 5, None, None), (None, 6, "d1", None),
    ]))
