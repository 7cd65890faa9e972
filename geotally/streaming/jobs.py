"""The long-running check-in jobs.

Stamped-topic jobs (update output on a processing-time trigger, results
as time-series points):

* ``window_stats_job``: mean, min and max time spent per user and location;
* ``distinct_users_job``: approximate distinct users per location;
* ``batch_top_visits_job``: the largest changed visit counts of each batch.

Plain-topic jobs (strict parsing with rejected lines kept aside, windows on
arrival time, each window emitted once when it ends, printed and upserted
into a keyed table):

* ``arrival_min_max_job``, ``arrival_mean_job``, ``arrival_user_counts_job``,
  ``arrival_top_locations_job``.

Every job writes through ``foreachBatch`` with the batch id in the output
path, so a micro-batch replayed after a failure replaces its own output
instead of duplicating it.  ``fan_out`` runs several jobs from one topic
and fails loudly when any of them fails.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.operators import metrics
from geotally.operators.messages import (decode_messages, good_lines, rejected_lines,
                                         valid_lines)
from geotally.schema import WINDOW
from geotally.sinks.console import print_batch
from geotally.sinks.keyed import latest_rows, write_keyed
from geotally.sinks.points import points, write_points
from geotally.streaming.queries import plain_input, rank_batch, stamped_input, with_watermark
from geotally.streaming.runner import DEFAULT_TRIGGER, run_all, start


@dataclass
class JobOptions:
    """Where a job writes and how it is triggered."""
    out_root: str
    checkpoint_root: str
    trigger: str | None = DEFAULT_TRIGGER
    available_now: bool = False
    point_sender: Callable | None = None
    # writes rows to the live table of the given name, instead of files
    keyed_writer: Callable[[str, DataFrame], None] | None = None
    print_results: bool = True
    # Stamped-topic jobs keep every window open by default, so a late row
    # revises its window however old; a delay such as "30 minutes" bounds
    # the state and drops rows for windows that ended before the watermark.
    watermark_delay: str | None = None
    # Plain-topic jobs keep bad lines aside with a reason; "fail" stops the
    # job on the first bad line instead.
    on_error: str = "reject"

    def writer_of(self, table: str) -> Callable[[DataFrame], None] | None:
        return partial(self.keyed_writer, table) if self.keyed_writer else None


def _start(writer, name: str, opts: JobOptions) -> StreamingQuery:
    return start(writer, name, f"{opts.checkpoint_root}/{name}", opts.trigger,
                 opts.available_now)


def _rows_and_points(name: str, opts: JobOptions, keys: list[str], measurement: str,
                     tags: list[str], fields: list[str], integer_fields=()):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_keyed(batch, f"{opts.out_root}/{name}/rows", batch_id, keys,
                        writer=opts.writer_of(name), unique=True)
            write_points(points(batch, measurement, tags, fields,
                                integer_fields=integer_fields),
                         f"{opts.out_root}/{name}/points", batch_id, opts.point_sender)
        finally:
            batch.unpersist()
    return write


# --- stamped topic ------------------------------------------------------------

def _stamped(records: DataFrame, opts: JobOptions) -> DataFrame:
    """Typed rows of raw records, or of those that ``land_stamped_rows`` has parsed."""
    rows = records if "time_stamp" in records.columns else stamped_input(records)
    return with_watermark(rows, "time_stamp", opts.watermark_delay)


def land_stamped_rows(records: DataFrame, opts: JobOptions) -> StreamingQuery:
    """Parse the stamped topic once, into a table that any number of jobs can follow."""
    return _start(stamped_input(records).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{opts.out_root}/parsed_stamped"), "parsed_stamped", opts)


def landed_rows(records: DataFrame, opts: JobOptions) -> DataFrame:
    """The rows of the landed stamped topic, as a stream."""
    schema = stamped_input(records).schema
    return records.sparkSession.readStream.schema(schema).parquet(f"{opts.out_root}/parsed_stamped")


def window_stats_job(records: DataFrame, opts: JobOptions,
                     name: str = "user_location_stats") -> StreamingQuery:
    """Mean, min and max time spent per user and location per window."""
    stats = metrics.user_location_stats(_stamped(records, opts))
    write = _rows_and_points(name, opts, ["window_start", "user_id", "location_id"],
                             "statistics_3", ["location_id", "user_id"],
                             ["avg_time_spent", "min_time_spent", "max_time_spent"])
    return _start(stats.writeStream.outputMode("update").foreachBatch(write), name, opts)


def distinct_users_job(records: DataFrame, opts: JobOptions,
                       name: str = "distinct_users") -> StreamingQuery:
    """Approximate distinct users per location per window."""
    users = metrics.location_distinct_users(_stamped(records, opts))
    write = _rows_and_points(name, opts, ["window_start", "location_id"], "dist_users",
                             ["location_id"], ["distinct_users"],
                             integer_fields=("distinct_users",))
    return _start(users.writeStream.outputMode("update").foreachBatch(write), name, opts)


def batch_top_visits_job(records: DataFrame, opts: JobOptions, n: int = 2,
                         name: str = "batch_top_visits") -> StreamingQuery:
    """After each batch, the ``n`` largest changed (window, location) counts."""
    visits = metrics.location_visits(_stamped(records, opts))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = (rank_batch(batch, n, by_window=False)
               .withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
               .withColumn("batch_start", F.current_timestamp()))
        top.persist()
        try:
            write_keyed(top, f"{opts.out_root}/{name}/rows", batch_id, ["micro_batch", "rank"],
                        writer=opts.writer_of(name), unique=True)
            write_points(points(top, "top_n_locations_v2", ["location_id"], ["num_visits"],
                                integer_fields=("num_visits",)),
                         f"{opts.out_root}/{name}/points", batch_id, opts.point_sender)
        finally:
            top.unpersist()
    return _start(visits.writeStream.outputMode("update").foreachBatch(write), name, opts)


def fan_out(spark: SparkSession, records: DataFrame, opts: JobOptions,
            jobs: list[Callable[[DataFrame, JobOptions], StreamingQuery | list[StreamingQuery]]] | None = None,
            wait: bool = True) -> list[StreamingQuery]:
    """Run several jobs from one topic, each with its own checkpoint and sinks.

    With ``wait`` the call returns when all end and raises if any fails.
    """
    jobs = jobs or [window_stats_job, distinct_users_job, batch_top_visits_job]
    started: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries = job(records, opts)
            started.extend(queries if isinstance(queries, list) else [queries])
    except Exception:
        for query in started:
            query.stop()
        raise
    if wait:
        run_all(spark, started)
    return started


# --- plain topic ----------------------------------------------------------------

@dataclass(frozen=True)
class ArrivalReport:
    """A result per arrival window, and the columns of the keyed table that holds it."""
    name: str
    aggregate: Callable[..., DataFrame]
    keys: list[str]
    values: list[str]
    rank: int | None = None


MIN_MAX = ArrivalReport("min_max", metrics.location_min_max, ["location_id"], ["max", "min"])
MEAN = ArrivalReport("mean", metrics.location_mean, ["location_id"], ["mean"])
USER_COUNTS = ArrivalReport("location_user_counts", metrics.location_user_counts,
                            ["user_location"], ["counts"])
TOP_LOCATIONS = ArrivalReport("top_n_locations", metrics.location_visits, ["window_start", "rank"],
                              ["window_end", "location_id", "num_visits"], rank=5)


def emit_windows(windows: DataFrame, batch_id: int, report: ArrivalReport, opts: JobOptions) -> None:
    """Print finished windows, upsert them by key, and log them as emitted.

    The latest window wins per key, then the largest values.
    """
    out = rank_batch(windows, report.rank) if report.rank else windows
    out.persist()
    try:
        if opts.print_results:
            print_batch(out)
        latest = latest_rows(out, report.keys, ["window_start", *report.values])
        write_keyed(latest.select(*report.keys, *report.values), f"{opts.out_root}/{report.name}/table",
                    batch_id, report.keys, writer=opts.writer_of(report.name), unique=True)
        out.write.mode("overwrite").parquet(f"{opts.out_root}/{report.name}/emitted/batch_id={batch_id}")
    finally:
        out.unpersist()


def report_windows(good: DataFrame, report: ArrivalReport, opts: JobOptions,
                   delay: str = "0 seconds") -> StreamingQuery:
    """Emit each arrival window of the valid lines once, when it ends."""
    result = report.aggregate(with_watermark(good, "broker_time", delay), time_col="broker_time")
    return _start(result.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: emit_windows(batch, batch_id, report, opts)), report.name, opts)


def flush_open_windows(good: DataFrame, query: StreamingQuery, report: ArrivalReport,
                       opts: JobOptions) -> None:
    """Emit the windows that were still open when a bounded replay ended.

    ``good`` holds the replay's valid lines as a batch; only those that can
    be in an open window are read.
    """
    progress = query.recentProgress
    watermark = max((p.eventTime.get("watermark", "") for p in progress), default="")
    if watermark:
        reached = F.lit(watermark).cast("timestamp")
        good = good.where(F.col("broker_time") > reached - F.expr(f"interval {WINDOW}"))
    windows = report.aggregate(good, time_col="broker_time")
    if watermark:
        windows = windows.where(F.col("window_end") > reached)
    emit_windows(windows, max((p.batchId for p in progress), default=-1) + 1, report, opts)


def arrival_job(records: DataFrame, opts: JobOptions, report: ArrivalReport) -> list[StreamingQuery]:
    """One report of the plain topic; rejected lines are kept aside with text and reason."""
    parsed = plain_input(records, opts.on_error)
    if opts.on_error == "fail":
        good = good_lines(parsed)
    else:
        good = valid_lines(decode_messages(records),
                           keep=["topic", "partition", "offset", "broker_time"])
    rejected = _start(
        rejected_lines(parsed).writeStream.format("parquet").outputMode("append")
        .option("path", f"{opts.out_root}/{report.name}/rejected"), f"{report.name}_rejected", opts)
    return [report_windows(good, report, opts), rejected]


def arrival_min_max_job(records: DataFrame, opts: JobOptions) -> list[StreamingQuery]:
    """Min and max time spent per location per arrival window; keyed by location."""
    return arrival_job(records, opts, MIN_MAX)


def arrival_mean_job(records: DataFrame, opts: JobOptions) -> list[StreamingQuery]:
    """Mean time spent per location per arrival window; keyed by location."""
    return arrival_job(records, opts, MEAN)


def arrival_user_counts_job(records: DataFrame, opts: JobOptions) -> list[StreamingQuery]:
    """Check-ins per location and user per arrival window; keyed by label."""
    return arrival_job(records, opts, USER_COUNTS)


def arrival_top_locations_job(records: DataFrame, opts: JobOptions,
                              n: int = 5) -> list[StreamingQuery]:
    """Top ``n`` locations of each arrival window; keyed by window and rank."""
    return arrival_job(records, opts, replace(TOP_LOCATIONS, rank=n))


def land_plain_lines(records: DataFrame, opts: JobOptions) -> StreamingQuery:
    """Parse the plain topic once, into a table that any number of reports can follow.

    It holds good lines and, with their text and reason, rejected ones.
    """
    return _start(plain_input(records, opts.on_error).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{opts.out_root}/parsed"), "parsed", opts)


def landed_lines(records: DataFrame, opts: JobOptions) -> DataFrame:
    """The good lines of the landed table, as a stream."""
    schema = plain_input(records).schema
    return good_lines(records.sparkSession.readStream.schema(schema).parquet(f"{opts.out_root}/parsed"))


# --- watching and pacing ------------------------------------------------------

def topic_dump_job(records: DataFrame, opts: JobOptions,
                   name: str = "topic_dump") -> StreamingQuery:
    """Print every record of a topic as it arrives, decoded as text."""
    lines = decode_messages(records).select("partition", "offset", "broker_time", "line")
    return _start(lines.writeStream.foreachBatch(lambda batch, batch_id: print_batch(batch)), name, opts)


def paced_ingest_job(records: DataFrame, opts: JobOptions,
                     name: str = "paced_ingest") -> StreamingQuery:
    """Record which micro-batch read each record.

    The cap per micro-batch is set on the source (``stream_topic`` with
    ``max_records_per_trigger`` for a broker, ``max_files_per_trigger``
    for files) and the trigger in ``opts``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("topic", "partition", "offset",
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{opts.out_root}/{name}/batch-{batch_id}"))

    return _start(records.writeStream.foreachBatch(write), name, opts)
