"""Session settings the jobs rely on.

Jobs never build their own session; callers pass one in.  These helpers only
adjust runtime SQL settings that change results (the session time zone) or
read cluster settings the jobs need (the shared checkpoint folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Event and flight times are UTC; calendar functions must not shift them.
RESULT_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and weekdays are UTC-based."""
    if spark.conf.get("spark.sql.session.timeZone", None) != RESULT_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", RESULT_TIME_ZONE)
    # JSON objects with a repeated key keep the last value, as most JSON
    # readers do, instead of being rejected as unreadable.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (falling back to the
    SparkContext's checkpoint directory).  Raises when neither is set: jobs
    must not fall back to a machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()  # Option[String]
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/aerolake/{purpose}-{uuid.uuid4().hex[:12]}"


def planned_size(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def max_partition_bytes(spark: SparkSession) -> int:
    """The session's target size of one file-scan partition."""
    return int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
