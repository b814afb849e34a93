"""Booking files as a stream: the inbox read by Spark's file source.

Files become visible in modification-time order; each micro-batch holds
whole files.  ``received_at`` is a file's modification time and ``file_name``
its path relative to the inbox.  Lines know their place in a file split, from
which ``number_lines`` numbers those that need it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import use_utc


def qualified(spark: SparkSession, path: str) -> str:
    """The path part of ``path`` once qualified (no scheme or authority)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


# Scheme and authority of a file URI, e.g. "file:" or "hdfs://namenode:8020".
_URI_HEAD = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def booking_file_stream(
    spark: SparkSession,
    inbox: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming frame of raw lines with their file, arrival time and split."""
    use_utc(spark)
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(inbox).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def batch_lines(batch: DataFrame, inbox_uri: str) -> DataFrame:
    """A micro-batch as a booking-lines frame (``file_name, line_no, received_at, value``).

    ``line_no`` is NULL; ``split_start`` and ``row_id`` tell where a line stands.
    """
    prefix = inbox_uri.rstrip("/") + "/"
    path = F.regexp_replace(F.col("file_path"), _URI_HEAD, "")
    name = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(
        F.col("file_path")
    )
    return batch.select(
        name.alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        "received_at",
        "value",
        "split_start",
        F.monotonically_increasing_id().alias("row_id"),
    )


def files_read(spark: SparkSession, inbox: str, checkpoint: str, after: int = -1) -> dict[str, int]:
    """The files a stream has read, by path relative to ``inbox``, and the batch of its source that listed each.

    They come from the log that Spark's file source keeps in the checkpoint,
    so files without a line are among them.  Only batches later than ``after`` count.
    """
    log = spark.read.schema("path string, batchId long").json(f"{checkpoint}/sources/0")
    root = qualified(spark, inbox) + "/"
    return {
        re.sub(_URI_HEAD, "", unquote(r.path)).removeprefix(root): r.batchId
        for r in log.where(F.col("batchId") > after).collect()
    }


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the tasks that list files take several files each.

    By default Spark lists the files of every micro-batch with a task per file,
    which takes longer to start than to run.
    """
    given = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(given), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, given)


def run_available(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Process every file not yet committed in ``checkpoint``, then stop.

    ``handle(lines, batch_id)`` receives each micro-batch as a booking-lines
    frame.  The checkpoint records which files were committed, so a rerun
    skips them; a run with no new file commits nothing.  Handlers write
    outputs keyed by ``batch_id``, so a batch replayed after a failure
    rewrites the same outputs.
    """
    inbox_uri = qualified(spark, inbox)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch_lines(batch, inbox_uri), batch_id)

    with _few_listing_tasks(spark):
        query = (
            booking_file_stream(spark, inbox, files_per_batch)
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
