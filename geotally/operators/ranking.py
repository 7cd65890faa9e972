"""Leaderboards: the most visited locations.

Ties are broken by ``location_id`` ascending; Spark compares strings by
their UTF-8 bytes, which is code-point order (``"12"`` before ``"2"``).
Ranks run 1, 2, ... without gaps.

A per-window rank uses ``row_number() <= n``, which Spark plans as a
``WindowGroupLimit``: each task keeps only its local top ``n`` per window
before the shuffle, so a heavy window ships at most ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(rows: DataFrame, group_cols: list[str], order_cols: list,
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered."""
    order = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (rows.withColumn(rank_col, F.row_number().over(order).cast("bigint"))
            .where(F.col(rank_col) <= n))


def top_locations_per_window(visits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most visited locations of each window, ranked."""
    ranked = top_n_per_group(visits, ["window_start"],
                             [F.desc("num_visits"), F.asc("location_id")], n)
    return ranked.select("window_start", "window_end", "rank", "location_id", "num_visits")


def top_changed_per_batch(updates: DataFrame, n: int = 2,
                          batch_col: str = "batch_start") -> DataFrame:
    """The ``n`` largest changed (window, location) counts of each batch.

    This ranks only the groups a micro-batch updated, across windows; it is
    a monitor of activity, not a leaderboard.
    """
    ranked = top_n_per_group(
        updates, [batch_col],
        [F.desc("num_visits"), F.asc("window_start"), F.asc("location_id")], n)
    return ranked.select(batch_col, "rank", "window_start", "window_end",
                         "location_id", "num_visits")


def overall_top_locations(checkins: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most visited locations overall, with distinct users.

    The aggregation is partial per task; only the ``n`` best rows of each
    task reach the final ordering (``TakeOrderedAndProject``).
    """
    per_location = checkins.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("num_visits"),
        F.count_distinct("user_id").alias("distinct_users"))
    best = per_location.orderBy(F.desc("num_visits"), F.asc("location_id")).limit(n)
    # numbering n rows: a single small partition
    ranked = top_n_per_group(best.withColumn("_all", F.lit(0)), ["_all"],
                             [F.desc("num_visits"), F.asc("location_id")], n)
    return ranked.select("rank", "location_id", "num_visits", "distinct_users")
