"""Keyed upserts as DataFrame operations.

Plain Parquet tables have no MERGE, so a merge is computed as a new table
version: an anti join keeps the stored rows the batch does not replace, and a
union adds the batch.  The caller writes the result to a new location before
swapping it in (see ``aerolake.sources.warehouse.Warehouse.publish``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows replace stored rows with equal non-NULL keys; the rest are kept.

    Stored rows whose key is NULL or absent from the batch stay unchanged
    (repeats included).  Every batch row is added, its NULL fields
    overwriting stored values.  A batch row with a NULL key matches nothing.
    """
    batch = batch.select(*target.columns)
    replaced = batch.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    kept = target.join(replaced.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch)


def merge_into_table(batch: DataFrame, table: str, keys: list[str], insert_only: bool = False) -> None:
    """Upsert (or insert-if-absent) ``batch`` into catalog table ``table`` in place.

    For stores kept in a table format with row-level MERGE (for example
    Iceberg or Delta), Spark rewrites only the files holding matched keys
    instead of the whole store.  Key equality is SQL equality, so a batch row
    with a NULL key part is always inserted.  Plain Parquet tables do not
    support MERGE; Spark raises an error for them.
    """
    source = batch.alias("_batch")
    cond = reduce(lambda a, b: a & b, [F.col(f"{table}.{k}") == F.col(f"_batch.{k}") for k in keys])
    merge = source.mergeInto(table, cond)
    if not insert_only:
        merge = merge.whenMatched().updateAll()
    merge.whenNotMatched().insertAll().merge()
