"""Exact duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(rows: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row, with the number of input rows equal to it.

    Nulls compare equal.  Copies are rare, so the map-side partial count
    shrinks little, but each distinct row is its own group and no group is
    hot unless the same row really repeats.
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(copies_col))
