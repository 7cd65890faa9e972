"""Streaming forms of the check-in operators.

The parsing and aggregation operators are plain DataFrame transforms, so
they apply unchanged to streaming DataFrames; this module adds what is
specific to streams: watermarks, output modes and per-batch ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators import metrics
from geotally.operators.ranking import top_locations_per_window
from geotally.operators.filters import drop_missing_location
from geotally.operators.messages import decode_messages, drop_header_lines, parse_lenient
from geotally.operators.messages import parse_strict
from geotally.schema import WINDOW


def stamped_input(records: DataFrame) -> DataFrame:
    """Stamped-topic records to the rows the aggregating jobs use: typed,
    without header lines or missing locations, with ``broker_time``."""
    lines = drop_header_lines(decode_messages(records))
    parsed = parse_lenient(lines, keep=["topic", "partition", "offset", "broker_time"])
    return drop_missing_location(parsed)


def plain_input(records: DataFrame, on_error: str = "reject") -> DataFrame:
    """Plain-topic records strictly parsed (good and rejected lines).

    ``on_error="fail"`` stops the query on the first bad line instead.
    """
    return parse_strict(decode_messages(records),
                        keep=["topic", "partition", "offset", "broker_time", "line"], on_error=on_error)


def with_watermark(rows: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Bound the state by a watermark delay; ``None`` keeps every window open.

    Without a watermark a late row revises its window however old it is,
    and state grows without bound; with one, windows that ended before the
    watermark are final and rows for them are dropped.
    """
    return rows if delay is None else rows.withWatermark(time_col, delay)


def windowed_visits(rows: DataFrame, time_col: str = "time_stamp", size: str = WINDOW,
                    delay: str | None = None) -> DataFrame:
    """Visits per (window, location), for update, append or complete mode."""
    return metrics.location_visits(with_watermark(rows, time_col, delay), time_col, size)


def rank_batch(batch: DataFrame, n: int, by_window: bool = True) -> DataFrame:
    """Rank one micro-batch of visit counts.

    ``by_window`` ranks within each window (a leaderboard: in append mode
    all rows of a window arrive in one batch).  Otherwise the batch's
    changed groups are ranked across windows and the first ``n`` kept.
    """
    if by_window:
        return top_locations_per_window(batch, n)
    order = [F.desc("num_visits"), F.asc("window_start"), F.asc("location_id")]
    best = batch.orderBy(*order).limit(n)
    # numbering at most n rows
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
