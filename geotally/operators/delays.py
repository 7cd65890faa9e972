"""Ingest delay: how far the broker clock runs behind the producer clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.times import seconds_between

# Accuracy of the percentile sketch: rank error at most 1/ACCURACY of rows.
PERCENTILE_ACCURACY = 10000


def delay_percentiles(delays: DataFrame, group_cols: list[str],
                      delay_col: str = "delay") -> DataFrame:
    """Exact count and max, approximate p50/p90/p99 of a delay per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a hot partition does not concentrate rows.
    """
    d = F.col(delay_col)
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    # null delays (no parseable send time) are skipped by every aggregate;
    # groups without any are dropped after aggregating, a filter the
    # optimizer cannot push below the aggregate to parse the times twice
    return (delays.groupBy(*group_cols)
            .agg(F.count(d).alias("records"), q.alias("_q"), F.max(d).alias("max_delay"))
            .where(F.col("records") > 0)
            .select(*group_cols, "records",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_delay"))


def ingest_delay(parsed: DataFrame, arrival_col: str = "broker_time",
                 sent_col: str = "time_stamp") -> DataFrame:
    """Seconds from send to arrival (negative when the producer runs ahead)."""
    return parsed.withColumn("delay", seconds_between(F.col(arrival_col), F.col(sent_col)))
