"""Micro-batch semantics computed over a whole replay.

A streaming job on a processing-time trigger sees, in micro-batch ``b``,
the records that arrived during the ``b``-th trigger interval.  Given the
broker's append time of every record, the output of such a job is a pure
function of the records: update mode without a watermark emits, after each
batch, the running count of every group the batch touched.  These operators
compute it in one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.windows import window_column
from geotally.schema import WINDOW


def with_trigger_interval(rows: DataFrame, arrival_col: str = "broker_time",
                          interval: str = WINDOW) -> DataFrame:
    """Add ``batch_start``: the trigger interval in which the row arrived."""
    return rows.withColumn("batch_start", window_column(arrival_col, interval).start)


def running_window_counts(rows: DataFrame, time_col: str = "time_stamp",
                          size: str = WINDOW, key: str = "location_id") -> DataFrame:
    """Update-mode output: per batch, the running count of each touched group.

    Rows must carry ``batch_start``.  The per-(batch, window, key) counts
    are aggregated map-side first; the running sum then runs over each
    group's batches only, a handful of rows per group.
    """
    per_batch = (rows.where(F.col(time_col).isNotNull())
                 .groupBy("batch_start", window_column(time_col, size).alias("window"), key)
                 .agg(F.count(F.lit(1)).alias("_n")))
    running = Window.partitionBy("window", key).orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "batch_start", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), key,
        F.sum("_n").over(running).alias("num_visits"))
