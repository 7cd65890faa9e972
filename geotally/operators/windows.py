"""Time windows over any of the feed's clocks.

Windows are epoch-aligned, half-open ``[window_start, window_end)``.
A tumbling window is one projection; a sliding window assigns a row to
every window that holds it.  A row with a null time gets no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.schema import WINDOW

WINDOW_COLUMNS = ["window_start", "window_end"]


def window_column(time_col: str | Column, size: str = WINDOW,
                  slide: str | None = None) -> Column:
    """The ``window`` struct for ``groupBy``."""
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct by leading ``window_start, window_end``."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(F.col(f"{window_col}.start").alias("window_start"),
                     F.col(f"{window_col}.end").alias("window_end"), *rest)


def tumbling_windows(checkins: DataFrame, time_col: str = "time_stamp",
                     size: str = WINDOW,
                     keep: tuple[str, ...] = ("user_id", "location_id", "time_stamp")) -> DataFrame:
    """Each row with the one tumbling window that holds it."""
    return flatten_window(checkins.where(F.col(time_col).isNotNull()).select(
        *keep, window_column(time_col, size).alias("window")), "window").select(
            *keep, "window_start", "window_end")


def processing_time(df: DataFrame, clock: Column | None = None,
                    name: str = "proc_time") -> DataFrame:
    """Add an arrival-time column (defaults to the current time).

    The current time has one value per micro-batch; a broker's append
    time (the ``timestamp`` column of topic records) is finer and
    repeatable, so pass that where it exists.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())
