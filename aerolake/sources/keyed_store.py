"""Stores whose rows are replaced by key, written as a base and changes.

::

    <root>/<name>/v=<n>/                            the base, one complete table
    <root>/<name>_changes/batch=<order>-<run>/      the rows that one run brought

A run writes only the rows it brings; the newest row of a key replaces the
others when the store is read.  Compaction publishes a new base and notes the
last batch in it.  A batch counts once it is complete, so a stopped write is
never read, and a repeated run finds its own batch, merged or not.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.sources.warehouse import SUCCESS, Warehouse

# Which delivery a row came with; several may be written in one batch, in the order of their names.
DELIVERY = "delivery"


class KeyedStore:
    """Rows of table ``name``; a row with a NULL ``key`` is never replaced."""

    def __init__(self, wh: Warehouse, name: str, key: str):
        self.wh, self.name, self.key = wh, name, key
        self._changes = f"{name}_changes"

    def _batches(self) -> list[str]:
        """Complete batches in the order they were loaded."""
        names = [c.removeprefix("batch=") for c in self.wh.children(self.wh.path(self._changes)) if c.startswith("batch=")]
        return sorted(n for n in names if self.wh.exists(self.wh.path(self._changes, f"batch={n}", SUCCESS)))

    def _base_note(self) -> tuple[str, str]:
        """Where the base's rows come from, and the last batch merged into it."""
        base = self.wh.current(self.name)
        origin, _, merged = (self.wh.read_text(f"{base}.run") or "").partition(" ") if base else ("", "", "")
        return origin, merged

    def _batch_of(self, run_id: str) -> str | None:
        return next((b for b in self._batches() if b.partition("-")[2] == run_id), None)

    def holds(self, run_id: str) -> bool:
        """Whether the rows of ``run_id`` are in the store."""
        return self._batch_of(run_id) is not None

    def pending(self, run_id: str) -> bool:
        """Whether the store can still be read as it was before ``run_id``."""
        return (self._batch_of(run_id) or "") > self._base_note()[1]

    def signature(self, before: str | None = None) -> list[str]:
        """Names what the store contains (without ``before`` and later runs); compaction leaves it as it is."""
        last = self._batch_of(before) if before else None
        return [self._base_note()[0], *self.withdrawn(), *(b for b in self._batches() if last is None or b < last)]

    def upsert(self, run_id: str, rows: DataFrame) -> None:
        """Add the rows that ``run_id`` brings, once.

        With a ``delivery`` column they may belong to several deliveries.
        """
        if self.holds(run_id):
            return
        if DELIVERY not in rows.columns:
            rows = rows.withColumn(DELIVERY, F.lit(run_id))
        taken = [int(c[6:14]) for c in self.wh.children(self.wh.path(self._changes)) if c[6:14].isdigit()]
        self.wh.write_batch(self._changes, f"{max(taken, default=0) + 1:08d}-{run_id}", rows)

    def changes(self, before: str | None = None, since: str | None = None) -> DataFrame | None:
        """Rows that are not merged into the base, with ``batch`` and ``delivery``:
        all, those before a run, or those of a run and later ones."""
        merged, last, first = self._base_note()[1], before and self._batch_of(before), since and self._batch_of(since)
        paths = [self.wh.path(self._changes, f"batch={b}") for b in self._batches()
                 if b > merged and (last is None or b < last) and (first is None or b >= first)]
        if not paths:
            return None
        rows = self.wh.spark.read.option("basePath", self.wh.path(self._changes)).parquet(*paths)
        return rows.where(~F.col(DELIVERY).isin(self.withdrawn()))

    def withdrawn(self) -> list[str]:
        """Deliveries that were taken back."""
        return json.loads(self.wh.read_text(self.wh.path(self._changes, "withdrawn")) or "[]")

    def withdraw(self, run_id: str, delivery: str) -> None:
        """Leave out what ``delivery`` brought with run ``run_id``: its keys get back
        the rows that it replaced.  That run must not be merged into the base yet."""
        if not self.pending(run_id):
            raise ValueError(f"{self.name}: {run_id} is merged into the base or not loaded")
        self.wh.write_text(self.wh.path(self._changes, "withdrawn"), json.dumps(sorted({*self.withdrawn(), delivery})))

    def read(self, before: str | None = None) -> DataFrame | None:
        """The store's rows, or as they were before run ``before``; None before the first load.

        That run must not be merged into the base yet.
        """
        if before and not self.pending(before):
            raise ValueError(f"{self.name}: {before} is merged into the base or not loaded")
        base, changes = self.wh.read(self.name), self.changes(before)
        if changes is None:
            return base
        order, known = F.struct("batch", DELIVERY), F.col(self.key).isNotNull()
        newest = changes.where(known).groupBy(self.key).agg(F.max(order).alias("_newest"))
        replacing = changes.join(newest, self.key, "left").where(~known | (order == F.col("_newest")))
        rows = replacing.drop("batch", DELIVERY, "_newest")
        if base is None:
            return rows
        return base.join(newest.select(self.key), self.key, "left_anti").select(*base.columns).unionByName(rows.select(*base.columns))

    def versions(self, since: str | None = None) -> DataFrame:
        """Every row since the base, or since run ``since`` began, with the
        deliveries that wrote and replaced it.

        ``valid_from`` is NULL for rows from before, ``valid_to`` while a row
        is current.  A delivered row equal to the only one it would replace
        makes no version.
        """
        base, changes = self.read(before=since) if since else self.wh.read(self.name), self.changes(since=since)
        columns = (base if base is not None else changes.drop("batch", DELIVERY)).columns
        given = None if base is None else base.select(*columns, F.lit(None).cast("string").alias("batch"), F.lit(None).cast("string").alias(DELIVERY))
        rows = [r.select(*columns, "batch", DELIVERY) for r in (given, changes) if r is not None]
        rows = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
        keyed = rows.where(F.col(self.key).isNotNull())
        # One entry per key and delivery keeps repeated rows together.
        written = keyed.groupBy(self.key, "batch", DELIVERY).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*columns)).alias("row"))
        order = Window.partitionBy(self.key).orderBy(F.col("batch").asc_nulls_first(), F.col(DELIVERY).asc_nulls_first())
        same = (F.col("n") == 1) & (F.lag("n").over(order) == 1) & F.col("row").eqNullSafe(F.lag("row").over(order))
        fresh = written.withColumn("same", F.coalesce(same, F.lit(False))).where("NOT same")
        spans = fresh.select(self.key, "batch", DELIVERY, F.lead(DELIVERY).over(order).alias("valid_to"))
        match = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("batch", DELIVERY)]
        current = keyed.alias("r").join(spans.alias("s"), [F.col(f"r.{self.key}") == F.col(f"s.{self.key}"), *match])
        found = current.select(*[F.col(f"r.{c}") for c in columns], F.col(f"r.{DELIVERY}").alias("valid_from"), "s.valid_to")
        unkeyed = rows.where(F.col(self.key).isNull()).select(*columns, F.col(DELIVERY).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"))
        return found.unionByName(unkeyed)

    def compact(self) -> None:
        """Merge all changes into a new base; what the store returns stays the same."""
        self._publish(self.read(), self._base_note()[0])

    def replace(self, rows: DataFrame) -> None:
        """Replace all rows by ``rows``, which may be read from this store."""
        self._publish(rows, uuid.uuid4().hex)

    def _publish(self, rows: DataFrame, origin: str) -> None:
        self.wh.publish(self.name, rows, f"{origin} {max(self._batches(), default='')}")
