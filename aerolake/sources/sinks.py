"""Writers for staging data, quarantine and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_staging(df: DataFrame, path: str) -> None:
    """Replace a staged entity with this delivery's rows (Parquet)."""
    df.write.mode("overwrite").parquet(path)


def write_report_csv(report: DataFrame, path: str, order: list | None = None) -> None:
    """Replace a report with one CSV file with a header.

    Reports are small (groups of countries, weekdays and seasons), so a single
    writer task is cheap; the sort inside that task fixes the row order.
    """
    one = report.coalesce(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode("overwrite").option("header", "true").csv(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected lines with their reason, so nothing is dropped silently."""
    rejected.write.mode("overwrite").parquet(path)


def report_order(keys: list[str]) -> list:
    return [F.col("number_of_passengers").desc()] + [F.col(k).asc_nulls_last() for k in keys]
