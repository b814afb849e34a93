"""The folder layout of the stores a pipeline maintains.

::

    <root>/airports/v=<n>/                      replaced per airport load
    <root>/flights/v=<n>/                       base of the flight store
    <root>/flights_changes/batch=<order>-<id>/  what each delivery changed in it
    <root>/passengers/, passengers_changes/     likewise
    <root>/status_history/v=<n>/batch=<id>/event_date=<day>/   one batch per load
    <root>/staging/<delivery>/{passengers,flights,status_events}/
    <root>/quarantine/<delivery>/               rejected lines of a delivery
    <root>/reports/<report>/                    one CSV file with a header
    <root>/runs/<delivery>/<step>.done          completed steps of a delivery

A replaced table is written as a new version folder; Spark's job commit
writes ``_SUCCESS`` last, and readers take the newest version that has it.
So a store is never overwritten while it is read, and a run stopped during a
write leaves the previous version current.  The status history only grows:
each load adds a ``batch=<id>`` folder, and a batch counts once it has
``_SUCCESS``; rerunning a load rewrites only its own batch folder.

Old versions are kept; removing them is a retention decision for the
operator.  All file system calls go through Hadoop's ``FileSystem`` on the
driver and touch metadata only.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import use_utc

SUCCESS = "_SUCCESS"
_VERSION = re.compile(r"^v=(\d+)$")
_BATCH = re.compile(r"^batch=(.+)$")


class Warehouse:
    """Stores, staging, reports and run markers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        use_utc(spark)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers --------------------------------------------------

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty when missing)."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [str(s.getPath().getName()) for s in fs.listStatus(p)]

    def touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker file (metadata such as a version number)."""
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        """The content of a small marker file, or None when it is missing."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            jvm = self.spark.sparkContext._jvm
            return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def modified_at(self, path: str) -> float:
        """When a file was last written, in seconds since 1970."""
        fs, p = self._fs(path)
        return fs.getFileStatus(p).getModificationTime() / 1000

    def delete(self, path: str) -> None:
        """Remove a folder this job wrote itself earlier in the same run."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def rename(self, source: str, target: str) -> bool:
        fs, src = self._fs(source)
        dst = self._Path(target)
        fs.mkdirs(dst.getParent())
        return bool(fs.rename(src, dst))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- versioned tables -----------------------------------------------------

    def versions(self, name: str) -> list[int]:
        """Complete versions of table ``name``, oldest first."""
        out = []
        for child in self.children(self.path(name)):
            m = _VERSION.match(child)
            if m and self.exists(self.path(name, child, SUCCESS)):
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self, name: str) -> str | None:
        versions = self.versions(name)
        return self.path(name, f"v={versions[-1]}") if versions else None

    def read(self, name: str) -> DataFrame | None:
        """The current version of table ``name``, or None before its first load."""
        path = self.current(name)
        return self.spark.read.parquet(path) if path else None

    def publish(self, name: str, df: DataFrame, note: str | None = None) -> str:
        """Write ``df`` as the next version of table ``name`` and return its path.

        Any incomplete folder at that version (a write that was stopped) is
        replaced by Spark's overwrite of that same folder.  ``note`` is written
        beside the version first, so that a complete version also has its note.
        """
        existing = [int(m.group(1)) for c in self.children(self.path(name)) if (m := _VERSION.match(c))]
        target = self.path(name, f"v={max(existing, default=0) + 1}")
        if existing and max(existing) not in self.versions(name):
            target = self.path(name, f"v={max(existing)}")
        self.write_text(f"{target}.run", note or "")
        df.write.mode("overwrite").parquet(target)
        return target

    # -- tables versioned by micro-batch --------------------------------------

    def write_batch(self, name: str, batch_id: str, df: DataFrame) -> str:
        """Write the rows one micro-batch adds to append-only table ``name``."""
        target = self.path(name, f"batch={batch_id}")
        df.write.mode("overwrite").parquet(target)
        return target

    def read_batches(self, name: str, before: int | None = None, after: int | None = None) -> DataFrame | None:
        """Complete batches of append-only table ``name`` (numeric ids between ``after`` and ``before``)."""
        ids = []
        for child in self.children(self.path(name)):
            m = _BATCH.match(child)
            if m and self.exists(self.path(name, child, SUCCESS)):
                number = int(m.group(1)) if m.group(1).isdigit() else None
                if all(b is None or (number is not None and s * number < s * b) for s, b in ((1, before), (-1, after))):
                    ids.append(m.group(1))
        if not ids:
            return None
        base = self.path(name)
        return self.spark.read.option("basePath", base).parquet(*[f"{base}/batch={b}" for b in ids])

    # -- the append-only status history --------------------------------------

    HISTORY = "status_history"

    def history_version(self) -> int | None:
        """The current complete version of the history, or None before any load."""
        versions = self.versions(self.HISTORY)
        return versions[-1] if versions else None

    def history_batches(self) -> list[str]:
        """Complete batch ids of the current history version."""
        version = self.history_version()
        if version is None:
            return []
        base = self.path(self.HISTORY, f"v={version}")
        out = []
        for child in self.children(base):
            m = _BATCH.match(child)
            if m and self.exists(f"{base}/{child}/{SUCCESS}"):
                out.append(m.group(1))
        return sorted(out)

    def has_history_batch(self, batch_id: str) -> bool:
        return batch_id in self.history_batches()

    def merged_into_history(self, batch_id: str) -> bool:
        """Whether a compaction merged ``batch_id`` into another batch."""
        return batch_id in self._merged()[1]

    def _merged(self) -> tuple[str | None, list[str]]:
        """The batch that the current version began with, and the batches merged into it."""
        version = self.history_version()
        note = self.read_text(self.path(self.HISTORY, f"v={version}.merged")) if version else None
        return tuple(json.loads(note)) if note else (None, [])

    def loaded_into_history(self) -> list[str]:
        """Ids of all batches in the history, merged ones included."""
        first, merged = self._merged()
        return sorted({b for b in self.history_batches() if b != first} | set(merged))

    def read_history(self, exclude_batch: str | None = None) -> DataFrame | None:
        """All complete batches of the current history (with ``event_date``), or None."""
        version = self.history_version()
        batches = [b for b in self.history_batches() if b != exclude_batch]
        if version is None or not batches:
            return None
        base = self.path(self.HISTORY, f"v={version}")
        paths = [f"{base}/batch={b}" for b in batches]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        return df.drop("batch")

    def _write_history_batch(self, target: str, rows: DataFrame) -> None:
        out = rows.select("uci", "bookingStatus", "flight_id", "event_ts").withColumn(
            "event_date", F.to_date("event_ts")
        )
        (
            out.hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", "event_ts")
            .write.mode("overwrite")
            .partitionBy("event_date")
            .parquet(target)
        )

    def append_history(self, batch_id: str, rows: DataFrame) -> str:
        """Write ``rows`` as history batch ``batch_id``, one folder per UTC event day.

        Rows are rebalanced on the day, so each day's files come from a few
        tasks and a busy day is split rather than sent to one task.  The first
        batch also creates history version 1.
        """
        version = self.history_version()
        fresh = version is None
        version = 1 if fresh else version
        target = self.path(self.HISTORY, f"v={version}", f"batch={batch_id}")
        self._write_history_batch(target, rows)
        if fresh:
            self.touch(self.path(self.HISTORY, f"v={version}", SUCCESS))
        return target

    def replace_history(self, rows: DataFrame, batch_id: str) -> str:
        """Publish ``rows``, read from all batches, as a new history version holding one batch.

        The current version stays readable until the new copy is complete;
        only then does the new version's marker make it current.
        """
        existing = [int(m.group(1)) for c in self.children(self.path(self.HISTORY)) if (m := _VERSION.match(c))]
        version = max(existing, default=0) + 1
        target = self.path(self.HISTORY, f"v={version}", f"batch={batch_id}")
        self.write_text(self.path(self.HISTORY, f"v={version}.merged"), json.dumps([batch_id, self.loaded_into_history()]))
        self._write_history_batch(target, rows)
        self.touch(self.path(self.HISTORY, f"v={version}", SUCCESS))
        return target

    # -- run markers ------------------------------------------------------------

    def step_done(self, run_id: str, step: str) -> bool:
        return self.exists(self.path("runs", run_id, f"{step}.done"))

    def mark_step(self, run_id: str, step: str) -> None:
        self.touch(self.path("runs", run_id, f"{step}.done"))
