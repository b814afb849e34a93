"""Comparing codes with report parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(code: Column) -> Column:
    """Upper-cased code without leading or trailing white space (tabs included)."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def matches(code: Column, target: str, ignore_case: bool = False) -> Column:
    """``code = target`` exactly, or ignoring case and surrounding white space.

    NULL never matches (the comparison yields NULL, which filters drop).
    """
    if ignore_case:
        return normalized(code) == F.lit(target.strip().upper())
    return code == F.lit(target)
