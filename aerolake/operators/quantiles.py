"""Exact lower median per group without gathering a group into one task.

The lower median of ``n`` values is the smallest ``v`` with at least half
of the values at or below it (the ``ceil(n/2)``-th smallest).  Sorting a whole
group in one task does not scale when one group holds a large share of the
rows, so the exact value is found in two map-side combined passes:

1. Greenwald-Khanna sketches (``percentile_approx``) bracket the median
   between two values ``lo`` and ``hi`` whose ranks are guaranteed to lie
   below and above it;
2. an aggregation counts the values below ``lo``; only values inside
   ``[lo, hi]`` -- a small, bounded band around the median -- are ranked,
   and the median is read off at the remaining rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import null_safe_join

# Sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
_BAND = 3.0 / ACCURACY


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group of ``keys``: the exact lower median of non-NULL ``value``."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.lit(max(0.0, 0.5 - _BAND)), ACCURACY).alias("_lo"),
        F.percentile_approx("_v", F.lit(min(1.0, 0.5 + _BAND)), ACCURACY).alias("_hi"),
    )
    tagged = null_safe_join(vals, bounds, keys)
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    band = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    band = null_safe_join(band, below, keys).withColumn(
        "_target", F.ceil(F.col("_n") / 2) - F.col("_below")
    )
    order = Window.partitionBy(*keys).orderBy("_v")
    return (
        band.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == F.col("_target"))
        .select(*keys, F.col("_v").alias(out))
    )
