"""Reports over raw topic records (``checkin_messages``) and consumer logs.

Each function takes ``(spark, tables_dir)``.  The records table holds the
three topics of the feed: ``checkins-stamped`` (seven fields, the last the
producer's send time), ``checkins-plain`` (six fields) and
``checkins-dump`` (raw export lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.text import field, is_header, split_fields
from geotally.functions.times import parse_check_in_time as check_in_time_of
from geotally.functions.times import parse_ingest_time as ingest_time_of
from geotally.operators import batches, metrics, offsets, ranking
from geotally.operators.delays import delay_percentiles, ingest_delay
from geotally.operators.filters import drop_missing_location
from geotally.operators.messages import (STRICT_REASONS, decode_messages as decode,
                                         parse_lenient as lenient,
                                         parse_strict as strict, strict_reason, valid_lines)
from geotally.schema import PLAIN_TOPIC, STAMPED_TOPIC
from geotally.session import new_work_dir, use_utc
from geotally.sources.topic import read_topic as topic_records
from geotally.sources.topic import stream_topic
from geotally.streaming.jobs import JobOptions, topic_dump_job
from geotally.streaming.runner import run_to_end
from geotally.tables import read_table, table_path

KEY = ["topic", "partition", "offset"]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records, as stored."""
    use_utc(spark)
    return read_table(spark, tables_dir, "checkin_messages")


def lines(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Decoded lines of one topic (or all topics)."""
    recs = records(spark, tables_dir)
    if topic is not None:
        recs = recs.where(F.col("topic") == topic)
    return decode(recs)


# --- reading and decoding ----------------------------------------------------

def read_topic(spark: SparkSession, tables_dir: str, topic: str = STAMPED_TOPIC) -> DataFrame:
    """Every record of one topic, from the earliest offset, unchanged."""
    use_utc(spark)
    return topic_records(spark, topic, path=table_path(tables_dir, "checkin_messages"))


READ_TOPIC_SQL = """
SELECT topic, "partition", "offset", "timestamp", "timestampType", "key", "value"
FROM checkin_messages WHERE topic = 'checkins-stamped'
"""


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as its text line with position and broker time."""
    return lines(spark, tables_dir)


def topic_dump(spark: SparkSession, tables_dir: str, topic: str = STAMPED_TOPIC) -> DataFrame:
    """Print one topic's records decoded as text, to watch what producers send; returns them too."""
    work = new_work_dir(spark, "topic-dump")
    opts = JobOptions(out_root=f"{work}/out", checkpoint_root=f"{work}/checkpoints", available_now=True)
    run_to_end(topic_dump_job(stream_topic(spark, topic, path=table_path(tables_dir, "checkin_messages")), opts))
    return lines(spark, tables_dir, topic).select("partition", "offset", "broker_time", "line")


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records except forwarded header lines."""
    return lines(spark, tables_dir).where(~is_header(F.col("line"))).select(*KEY, "line")


# --- parsing -------------------------------------------------------------------

def parse_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped-topic lines as seven typed fields, null where a field fails."""
    return lenient(lines(spark, tables_dir, STAMPED_TOPIC))


def parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic lines validated: typed values or a rejection reason."""
    return strict(lines(spark, tables_dir, PLAIN_TOPIC))


def parse_check_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 1 of every line parsed as an ISO check-in time."""
    text = field(split_fields(F.col("line")), 1)
    return lines(spark, tables_dir).select(
        *KEY, text.alias("text"), check_in_time_of(text).alias("check_in_time"))


def parse_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 6 of stamped lines parsed as the producer's UTC send time."""
    text = field(split_fields(F.col("line")), 6)
    return lines(spark, tables_dir, STAMPED_TOPIC).select(
        *KEY, text.alias("text"), ingest_time_of(text).alias("time_stamp"))


def rejected_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and reason, how many lines the strict parser would reject.

    Each reason is counted per topic in one aggregate, then unpivoted; a
    filter on the reason itself would be pushed below the projection and
    evaluate the checks twice per record.
    """
    reason = strict_reason(split_fields(F.col("line")))
    per_topic = (lines(spark, tables_dir).select("topic", reason.alias("reason"))
                 .groupBy("topic")
                 .agg(*[F.count_if(F.col("reason") == r).alias(r) for r in STRICT_REASONS]))
    return (per_topic.unpivot("topic", STRICT_REASONS, "reason", "lines")
            .where(F.col("lines") > 0))


# --- the stamped feed --------------------------------------------------------

def stamped_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input of the stamped-topic jobs: typed rows without header lines
    or missing locations, with the broker's arrival time."""
    raw = lines(spark, tables_dir, STAMPED_TOPIC).where(~is_header(F.col("line")))
    return drop_missing_location(lenient(raw, keep=[*KEY, "broker_time"]))


def ingest_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stamped-topic partition, percentiles of send-to-arrival delay."""
    parsed = lenient(lines(spark, tables_dir, STAMPED_TOPIC), keep=["partition", "broker_time"])
    delays = ingest_delay(parsed)
    return delay_percentiles(delays, ["partition"])


def update_mode_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visits per window and location after each 10-second batch."""
    rows = batches.with_trigger_interval(stamped_checkins(spark, tables_dir))
    return batches.running_window_counts(rows)


def top_locations_per_batch(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The two largest changed (window, location) counts of each batch."""
    return ranking.top_changed_per_batch(update_mode_visits(spark, tables_dir), n)


def top_locations_per_batch_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The rows the batch-top-visits job writes as points, one replay at a
    time: per 10-second trigger interval, the two largest changed counts."""
    return top_locations_per_batch(spark, tables_dir, n)


# --- the plain feed --------------------------------------------------------

def plain_good_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic lines the strict parser accepts, with arrival time."""
    return valid_lines(lines(spark, tables_dir, PLAIN_TOPIC), keep=[*KEY, "broker_time"])


def arrival_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per location in 10-second windows of broker arrival time."""
    return metrics.location_visits(plain_good_lines(spark, tables_dir), time_col="broker_time")


def location_min_max_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max time spent per location per 10-second arrival window."""
    return metrics.location_min_max(plain_good_lines(spark, tables_dir), time_col="broker_time")


def location_mean_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time spent per location per 10-second arrival window."""
    return metrics.location_mean(plain_good_lines(spark, tables_dir), time_col="broker_time")


def location_user_counts_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per location and user per 10-second arrival window."""
    return metrics.location_user_counts(plain_good_lines(spark, tables_dir),
                                        time_col="broker_time")


def top_locations_by_arrival(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five most visited locations of each 10-second arrival window."""
    visits = metrics.location_visits(plain_good_lines(spark, tables_dir), time_col="broker_time")
    return ranking.top_locations_per_window(visits, n)


# --- consumers -----------------------------------------------------------------

def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each stopped consumer restarts per partition, and what is left."""
    commits = read_table(spark, tables_dir, "offset_commits")
    return offsets.resume_positions(commits, records(spark, tables_dir))


RESUME_POSITIONS_SQL = """
WITH consumers AS (SELECT DISTINCT consumer, topic FROM offset_commits),
extents AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM checkin_messages GROUP BY ALL),
latest AS (
  SELECT consumer, topic, "partition", next_offset AS committed_offset FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY consumer, topic, "partition"
                             ORDER BY committed_at DESC, next_offset DESC) = 1),
positions AS (
  SELECT c.consumer, c.topic, e."partition", l.committed_offset,
         coalesce(l.committed_offset, e.first_offset) AS start_offset, e.end_offset
  FROM consumers c JOIN extents e ON e.topic = c.topic
  LEFT JOIN latest l ON l.consumer = c.consumer AND l.topic = c.topic
                    AND l."partition" = e."partition")
SELECT p.consumer, p.topic, p."partition", p.committed_offset, p.start_offset, p.end_offset,
       (SELECT count(*) FROM checkin_messages m
        WHERE m.topic = p.topic AND m."partition" = p."partition"
          AND m."offset" >= p.start_offset) AS pending
FROM positions p
"""


def consumer_lag_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer was behind at each of its commits, in records and seconds."""
    commits = read_table(spark, tables_dir, "offset_commits")
    return offsets.commit_lag(commits, records(spark, tables_dir))


CONSUMER_LAG_TIMELINE_SQL = """
WITH commits AS (
  SELECT DISTINCT consumer, topic, "partition", committed_at, next_offset FROM offset_commits)
SELECT c.consumer, c.topic, c."partition", c.committed_at, c.next_offset, count(m."offset") AS unread,
       coalesce(max(epoch_us(c.committed_at) - epoch_us(m."timestamp")) / 1e6, 0) AS behind_seconds
FROM commits c LEFT JOIN checkin_messages m
  ON m.topic = c.topic AND m."partition" = c."partition"
 AND m."offset" >= c.next_offset AND m."timestamp" <= c.committed_at
GROUP BY ALL
"""


def paced_ingest(spark: SparkSession, tables_dir: str, max_per_batch: int = 1) -> DataFrame:
    """Stamped-topic records assigned to micro-batches of at most N records."""
    recs = records(spark, tables_dir).where(F.col("topic") == STAMPED_TOPIC)
    return offsets.paced_batches(recs, max_per_batch)
