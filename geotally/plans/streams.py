"""Streaming jobs run over a whole table or topic replay.

Each function starts real Structured Streaming queries with the
``availableNow`` trigger (everything present is processed, then the query
stops), waits for them, and returns what their sinks hold.  Outputs and
checkpoints go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.messages import decode_messages, good_lines, valid_lines
from geotally.schema import PLAIN_TOPIC, STAMPED_TOPIC
from geotally.session import new_work_dir, use_utc
from geotally.sinks.keyed import read_keyed, read_log
from geotally.sinks.tables import read_latest_version
from geotally.sources.tables import stream_checkins
from geotally.sources.topic import read_topic, stream_topic
from geotally.streaming import jobs, tables
from geotally.streaming.queries import stamped_input
from geotally.streaming.runner import run_all, run_to_end
from geotally.tables import table_path


def _checkin_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_checkins(spark, table_path(tables_dir, "checkin_events"))


def _stamped_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_topic(spark, STAMPED_TOPIC, path=table_path(tables_dir, "checkin_messages"))


def emit_on_close_visits(spark: SparkSession, tables_dir: str,
                         delay: str = "0 seconds") -> DataFrame:
    """Final visits per closed 10-second window, each emitted once."""
    work = new_work_dir(spark, "emit-on-close")
    run_to_end(tables.emit_on_close(_checkin_stream(spark, tables_dir), f"{work}/out",
                                    f"{work}/checkpoint", delay))
    return spark.read.parquet(f"{work}/out").select(
        "window_start", "window_end", "location_id", "num_visits")


# Closed windows: those ending at or before the final watermark, the largest
# time_stamp of the stream's input (delay 0).
EMIT_ON_CLOSE_VISITS_SQL = """
WITH v AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id, count(*) AS num_visits
  FROM checkin_events GROUP BY ALL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       location_id, num_visits
FROM v WHERE ws + 10000000 <= (SELECT epoch_us(max(time_stamp)) FROM checkin_events)
"""


def streaming_top_locations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top five locations of each closed 10-second window, ranked once."""
    work = new_work_dir(spark, "stream-top")
    run_to_end(tables.leaderboard_on_close(_checkin_stream(spark, tables_dir), f"{work}/out",
                                           f"{work}/checkpoint", n))
    return read_keyed(spark, f"{work}/out", ["window_start", "rank"]).select(
        "window_start", "window_end", "rank", "location_id", "num_visits")


STREAMING_TOP_LOCATIONS_SQL = """
WITH kept AS (
  SELECT * FROM checkin_events WHERE location_id IS NOT NULL AND location_id <> '0'),
v AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id, count(*) AS num_visits
  FROM kept GROUP BY ALL),
ranked AS (
  SELECT ws, location_id, num_visits,
         row_number() OVER (PARTITION BY ws ORDER BY num_visits DESC, location_id) AS rank
  FROM v WHERE ws + 10000000 <= (SELECT epoch_us(max(time_stamp)) FROM checkin_events))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       rank, location_id, num_visits
FROM ranked WHERE rank <= 5
"""


def overwrite_visits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits table as replaced by the last complete-mode write."""
    work = new_work_dir(spark, "overwrite")
    run_to_end(tables.overwrite_current(_checkin_stream(spark, tables_dir), f"{work}/out",
                                        f"{work}/checkpoint"))
    return read_latest_version(spark, f"{work}/out").select(
        "window_start", "window_end", "location_id", "num_visits")


OVERWRITE_VISITS_TABLE_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, count(*) AS num_visits
FROM checkin_events GROUP BY ALL
"""


def ingest_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stamped topic landed as a typed check-in table."""
    work = new_work_dir(spark, "ingest")
    run_to_end(tables.ingest_to_table(_stamped_stream(spark, tables_dir), f"{work}/out",
                                      f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(
        "partition", "offset", "user_id", "check_in_time", "latitude", "longitude",
        "location_id", "time_spent", "time_stamp")


def arrive_in_steps(records: DataFrame, folder: str, steps: int, file_records: int = 500_000) -> int:
    """Write topic records as files that follow each other in time of arrival.

    Returns the number of files of a step.  It is the same for all steps, so
    that a stream can take them one by one, and grows with the fullest step.
    Spark writes no file without rows, so each begins with a row that has no topic.
    """
    arrival = F.unix_micros("timestamp")
    first, last = (micros or 0 for micros in records.agg(F.min(arrival), F.max(arrival)).first())
    span = (last - first) // steps + 1
    fullest = records.groupBy(F.floor((arrival - first) / span)).count().agg(F.max("count")).first()[0] or 0
    files = max(1, -(-fullest // file_records))
    openers = records.sparkSession.range(files).select(F.col("id").cast("int").alias("file"))
    for step in range(steps):
        begin, end = (F.timestamp_micros(F.lit(first + s * span)) for s in (step, step + 1))
        arrived = records.where((F.col("timestamp") >= begin) & (F.col("timestamp") < end)).withColumn(
            "file", F.pmod(F.xxhash64("partition", "offset"), F.lit(files)).cast("int"))
        (openers.unionByName(arrived, allowMissingColumns=True).repartitionById(files, "file").drop("file")
         .write.parquet(f"{folder}/step={step:04d}"))
    return files


def late_row_revisions(spark: SparkSession, tables_dir: str, delay: str = "10 minutes", steps: int = 12,
                       file_records: int = 500_000) -> DataFrame:
    """Windows that late check-ins revised after they were given out, and how many of their check-ins a watermark drops

    The stamped topic arrives in steps and goes through the visits job twice,
    without a watermark and with one of ten minutes.
    """
    use_utc(spark)
    work = new_work_dir(spark, "late-rows")
    records = read_topic(spark, STAMPED_TOPIC, path=table_path(tables_dir, "checkin_messages"))
    files = arrive_in_steps(records, f"{work}/topic", steps, file_records)
    queries = []
    for name, bound in (("open", None), ("bounded", delay)):
        topic = stream_topic(spark, STAMPED_TOPIC, path=f"{work}/topic", max_files_per_trigger=files)
        queries.append(tables.revise_visits(stamped_input(topic), f"{work}/{name}", f"{work}/checkpoint-{name}", bound,
                                            name=f"visits_{name}"))
    run_all(spark, queries)
    keys = ["window_start", "window_end", "location_id"]
    revised = read_log(spark, f"{work}/open").groupBy(*keys).agg(
        F.max("num_visits").alias("num_visits"), (F.count(F.lit(1)) - 1).alias("revisions"))
    bounded = read_log(spark, f"{work}/bounded").groupBy(*keys).agg(F.max("num_visits").alias("kept"))
    dropped = F.col("num_visits") - F.coalesce("kept", F.lit(0))
    return revised.join(bounded, keys, "left").select(*keys, "num_visits", "revisions", dropped.alias("dropped_with_watermark")).where(
        (F.col("revisions") > 0) | (F.col("dropped_with_watermark") > 0))


def replay_options(spark: SparkSession, purpose: str) -> jobs.JobOptions:
    work = new_work_dir(spark, purpose)
    return jobs.JobOptions(out_root=f"{work}/out", checkpoint_root=f"{work}/checkpoints",
                           available_now=True)


def window_stats_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-user location statistics of the stamped-topic job."""
    opts = replay_options(spark, "window-stats")
    run_to_end(jobs.window_stats_job(_stamped_stream(spark, tables_dir), opts))
    keys = ["window_start", "user_id", "location_id"]
    return read_keyed(spark, f"{opts.out_root}/user_location_stats/rows", keys).select(
        "window_start", "window_end", "user_id", "location_id", "avg_time_spent",
        "min_time_spent", "max_time_spent")


def distinct_users_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final approximate distinct users per location of the stamped-topic job."""
    opts = replay_options(spark, "distinct-users")
    run_to_end(jobs.distinct_users_job(_stamped_stream(spark, tables_dir), opts))
    keys = ["window_start", "location_id"]
    return read_keyed(spark, f"{opts.out_root}/distinct_users/rows", keys).select(
        "window_start", "window_end", "location_id", "distinct_users")


# --- plain-topic jobs ----------------------------------------------------------

def _plain_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_topic(spark, PLAIN_TOPIC, path=table_path(tables_dir, "checkin_messages"))


def _run_plain_job(spark: SparkSession, tables_dir: str, report: jobs.ArrivalReport) -> DataFrame:
    """Run a plain-topic job over the whole topic; returns all windows it emitted.

    The job emits each arrival window once it has ended.  Those still open
    when the replay ends go through the same sinks after it.
    """
    opts = replay_options(spark, report.name)
    queries = jobs.arrival_job(_plain_stream(spark, tables_dir), opts, report)
    run_all(spark, queries)
    records = read_topic(spark, PLAIN_TOPIC, path=table_path(tables_dir, "checkin_messages"))
    good = valid_lines(decode_messages(records), keep=["topic", "partition", "offset", "broker_time"])
    jobs.flush_open_windows(good, queries[0], report, opts)
    return spark.read.parquet(f"{opts.out_root}/{report.name}/emitted").drop("batch_id")


def location_min_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max time spent per location per 10-second arrival window, as
    emitted by the plain-topic job (printed and upserted by location)."""
    return _run_plain_job(spark, tables_dir, jobs.MIN_MAX)


def location_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time spent per location per 10-second arrival window, as emitted
    by the plain-topic job (printed and upserted by location)."""
    return _run_plain_job(spark, tables_dir, jobs.MEAN)


def location_user_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per location and user per 10-second arrival window, as
    emitted by the plain-topic job (printed and upserted by label)."""
    return _run_plain_job(spark, tables_dir, jobs.USER_COUNTS)


def top_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most visited locations of each 10-second arrival window, as
    ranked by the plain-topic job (written keyed by window and rank)."""
    return _run_plain_job(spark, tables_dir, jobs.TOP_LOCATIONS)


#: the four results of the plain topic; here the leaderboard keeps each location's latest count
PLAIN_REPORTS = [jobs.MIN_MAX, jobs.MEAN, jobs.USER_COUNTS,
                 replace(jobs.TOP_LOCATIONS, keys=["location_id"], values=["num_visits"])]


def run_plain_reports(spark: SparkSession, tables_dir: str, opts: jobs.JobOptions) -> None:
    """All four plain-topic results from one parse of the topic."""
    records = _plain_stream(spark, tables_dir)
    run_to_end(jobs.land_plain_lines(records, opts))
    good = jobs.landed_lines(records, opts)
    queries = [jobs.report_windows(good, report, opts) for report in PLAIN_REPORTS]
    run_all(spark, queries)
    landed = good_lines(spark.read.parquet(f"{opts.out_root}/parsed"))
    for report, query in zip(PLAIN_REPORTS, queries):
        jobs.flush_open_windows(landed, query, report, opts)


def plain_topic_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed tables of all four plain-topic results hold after one
    run from a single parse; columns that a table lacks are null."""
    opts = replay_options(spark, "plain-fan-out")
    run_plain_reports(spark, tables_dir, opts)
    types = {"max": "int", "min": "int", "mean": "double", "counts": "bigint"}
    tables_held = []
    for report in PLAIN_REPORTS:
        held = read_keyed(spark, f"{opts.out_root}/{report.name}/table", report.keys)
        held = held.withColumnsRenamed({report.keys[0]: "row_key", "num_visits": "counts"})
        tables_held.append(held.select(F.lit(report.name).alias("table_name"), "row_key", *[
            (F.col(c) if c in held.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]))
    return reduce(DataFrame.unionByName, tables_held)


def fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three stamped-topic and the four plain-topic jobs; per job, the number
    of result rows its sinks hold, and of time-series points (null: the job writes none)."""
    opts = replay_options(spark, "fan-out")
    records = _stamped_stream(spark, tables_dir)
    run_to_end(jobs.land_stamped_rows(records, opts))
    jobs.fan_out(spark, jobs.landed_rows(records, opts), opts)
    parts = []
    for name in ("user_location_stats", "distinct_users", "batch_top_visits"):
        rows = spark.read.parquet(f"{opts.out_root}/{name}/rows").agg(
            F.lit(name).alias("query"), F.count(F.lit(1)).alias("result_rows"))
        pts = spark.read.text(f"{opts.out_root}/{name}/points").agg(
            F.lit(name).alias("query"), F.count(F.lit(1)).alias("points"))
        parts.append(rows.join(pts, "query").select("query", "result_rows", "points"))
    run_plain_reports(spark, tables_dir, opts)
    for report in PLAIN_REPORTS:
        parts.append(spark.read.parquet(f"{opts.out_root}/{report.name}/emitted").agg(
            F.lit(report.name).alias("query"), F.count(F.lit(1)).alias("result_rows"),
            F.lit(None).cast("long").alias("points")))
    return reduce(DataFrame.unionByName, parts)
