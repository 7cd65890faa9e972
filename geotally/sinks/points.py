"""Time-series points in line protocol.

A point is ``measurement,tag=v,... field=v,... time``.  The file form
writes the lines of each micro-batch to ``batch_id=<n>`` (replaced on a
retry); a live time-series database takes the same lines through
``sender``, called once per partition with a batch of lines, from the
executors, never row by row from the driver.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.lines import point_line


def points(df: DataFrame, measurement: str, tags: list[str], fields: list[str],
           time_col: str = "window_start", integer_fields: tuple[str, ...] = ()) -> DataFrame:
    """One ``line`` per row; rows without any non-null field are skipped."""
    line: Column = point_line(
        measurement, [(t if t != "user_id" else "user", df[t]) for t in tags],
        [(f, df[f]) for f in fields], df[time_col], integer_fields)
    present = F.lit(False)
    for f in fields:
        present = present | df[f].isNotNull()
    # filter on the fields, so the line is not built a second time in the filter
    return df.where(present).select(line.alias("line"))


def write_points(lines: DataFrame, path: str | None, batch_id: int,
                 sender: Callable[[Iterable[str]], None] | None = None,
                 batch_size: int = 5000) -> None:
    """Write a batch of points from the executors."""
    if sender is None:
        lines.write.mode("overwrite").text(f"{path}/batch_id={batch_id}")
        return

    def send_partition(rows):
        chunk = []
        for row in rows:
            chunk.append(row.line)
            if len(chunk) >= batch_size:
                sender(chunk)
                chunk = []
        if chunk:
            sender(chunk)

    lines.foreachPartition(send_partition)
