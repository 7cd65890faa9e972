"""Windowed statistics per location and per user.

Every function groups by a time window and one or more keys, so one call
serves tumbling and sliding windows on any clock.  Results start with
``window_start, window_end``; a group exists only when it has rows.  A null
location id is a group of its own; text is compared exactly.

All aggregates are algebraic (count, sum, min, max, HyperLogLog sketches),
so Spark combines them map-side before the shuffle and a hot location costs
one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.keys import location_user_key
from geotally.operators.windows import flatten_window, window_column
from geotally.schema import WINDOW

# Relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.05


def windowed(checkins: DataFrame, keys: list[str], aggs: list[Column],
             time_col: str = "time_stamp", size: str = WINDOW,
             slide: str | None = None) -> DataFrame:
    """Group by a window on ``time_col`` and ``keys``; flatten the window."""
    grouped = checkins.groupBy(window_column(time_col, size, slide).alias("window"), *keys)
    return flatten_window(grouped.agg(*aggs))


def location_min_max(checkins: DataFrame, time_col: str = "time_stamp",
                     size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Longest and shortest ``time_spent`` per location, compared as numbers."""
    return windowed(checkins, ["location_id"],
                    [F.max("time_spent").alias("max"), F.min("time_spent").alias("min")],
                    time_col, size, slide)


def location_mean(checkins: DataFrame, time_col: str = "time_stamp",
                  size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Mean ``time_spent`` per location as a double (null without values)."""
    return windowed(checkins, ["location_id"],
                    [F.avg("time_spent").alias("mean")], time_col, size, slide)


def location_visits(checkins: DataFrame, time_col: str = "time_stamp",
                    size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Check-ins per location, repeats included."""
    return windowed(checkins, ["location_id"],
                    [F.count(F.lit(1)).alias("num_visits")], time_col, size, slide)


def location_user_counts(checkins: DataFrame, time_col: str = "time_stamp",
                         size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Check-ins per location and user, with the ``location-user`` label."""
    counts = windowed(checkins, ["location_id", "user_id"],
                      [F.count(F.lit(1)).alias("counts")], time_col, size, slide)
    return counts.select(
        "window_start", "window_end", "location_id", "user_id",
        location_user_key(F.col("location_id"), F.col("user_id")).alias("user_location"),
        "counts")


def user_location_stats(checkins: DataFrame, time_col: str = "time_stamp",
                        size: str = WINDOW, slide: str | None = None,
                        with_visits: bool = False) -> DataFrame:
    """Mean, shortest and longest ``time_spent`` per user and location.

    All three are doubles, taken over the non-null values as numbers.
    ``with_visits`` adds the number of rows of the group.
    """
    spent = F.col("time_spent")
    aggs = ([F.count(F.lit(1)).alias("visits")] if with_visits else []) + [
        F.avg(spent).alias("avg_time_spent"),
        F.min(spent).cast("double").alias("min_time_spent"),
        F.max(spent).cast("double").alias("max_time_spent"),
    ]
    return windowed(checkins, ["user_id", "location_id"], aggs, time_col, size, slide)


def location_distinct_users(checkins: DataFrame, time_col: str = "time_stamp",
                            size: str = WINDOW, slide: str | None = None,
                            exact: bool = False, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Number of different non-null users per location.

    By default a HyperLogLog++ estimate at relative standard deviation
    ``rsd``: constant state per group, mergeable, usable in streams.
    ``exact=True`` counts exactly (batch only).
    """
    users = (F.count_distinct("user_id") if exact
             else F.approx_count_distinct("user_id", rsd))
    return windowed(checkins, ["location_id"], [users.alias("distinct_users")],
                    time_col, size, slide)


def location_window_summary(checkins: DataFrame, time_col: str = "time_stamp",
                            size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Visits, exact distinct users and time-spent statistics in one pass."""
    spent = F.col("time_spent")
    return windowed(checkins, ["location_id"], [
        F.count(F.lit(1)).alias("num_visits"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min(spent).alias("min_time_spent"),
        F.max(spent).alias("max_time_spent"),
        F.avg(spent).alias("mean_time_spent"),
    ], time_col, size, slide)


def visits_and_users(checkins: DataFrame, time_col: str, size: str,
                     exact: bool = True) -> DataFrame:
    """Visits and distinct users per location and window."""
    users = (F.count_distinct("user_id") if exact
             else F.approx_count_distinct("user_id", DISTINCT_RSD))
    return windowed(checkins, ["location_id"], [
        F.count(F.lit(1)).alias("num_visits"), users.alias("distinct_users")],
        time_col, size)
