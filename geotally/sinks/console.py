"""Printing results, for watching a job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def print_batch(df: DataFrame) -> None:
    """Print every row as a JSON line.

    Each task prints its own rows, so a batch of any size passes through;
    on a cluster the lines are in the executors' output.
    """
    json_lines(df).foreachPartition(print_lines)


def json_lines(df: DataFrame) -> DataFrame:
    """Each row as one ``line`` of JSON."""
    return df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))


def print_lines(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row["line"], flush=True)
