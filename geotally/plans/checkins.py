"""Batch reports over the typed check-in history (``checkin_events``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Where
a report's result can be stated in plain SQL, a ``*_SQL`` constant beside
it states it for DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import keyed, metrics, ranking
from geotally.operators.dedupe import count_copies
from geotally.operators.filters import drop_missing_location
from geotally.operators.messages import encode_checkins, stamp_ingest_time, visit_pairs
from geotally.functions.keys import location_user_key as label
from geotally.functions.lines import point_line
from geotally.operators.windows import tumbling_windows as assign_windows
from geotally.plans.publish import publish_checkins, upsert_keyed_store
from geotally.schema import PLAIN_TOPIC
from geotally.session import new_work_dir, use_utc
from geotally.sinks.points import write_points
from geotally.sinks.tables import read_latest_version, write_new_version
from geotally.sources.topic import read_topic
from geotally.tables import read_table

logger = logging.getLogger(__name__)

# Epoch-aligned window starts in DuckDB, by window length in microseconds.
# 10 seconds = 10000000, one day = 86400000000, 30 days = 2592000000000.


def checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed check-in history, as stored."""
    use_utc(spark)
    return read_table(spark, tables_dir, "checkin_events")


# --- windowed statistics on the ingest clock -------------------------------

def location_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and shortest time spent per location per 10-second window."""
    return metrics.location_min_max(checkins(spark, tables_dir))


LOCATION_MIN_MAX_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, max(time_spent) AS max, min(time_spent) AS min
FROM checkin_events GROUP BY ALL
"""


def location_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time spent per location per 10-second window."""
    return metrics.location_mean(checkins(spark, tables_dir))


LOCATION_MEAN_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, avg(time_spent)::DOUBLE AS mean
FROM checkin_events GROUP BY ALL
"""


def location_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per location and user per 10-second window, with the label."""
    return metrics.location_user_counts(checkins(spark, tables_dir))


LOCATION_USER_COUNTS_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, user_id, location_id || '-' || CAST(user_id AS VARCHAR) AS user_location,
       count(*) AS counts
FROM checkin_events GROUP BY ALL
"""


def location_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per location per 10-second window, repeats included."""
    return metrics.location_visits(checkins(spark, tables_dir))


LOCATION_VISITS_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, count(*) AS num_visits
FROM checkin_events GROUP BY ALL
"""


def user_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, shortest and longest time spent per user and location."""
    return metrics.user_location_stats(checkins(spark, tables_dir))


USER_LOCATION_STATS_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       user_id, location_id, avg(time_spent)::DOUBLE AS avg_time_spent,
       min(time_spent)::DOUBLE AS min_time_spent, max(time_spent)::DOUBLE AS max_time_spent
FROM checkin_events GROUP BY ALL
"""


def location_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per location per 10-second window."""
    return metrics.location_distinct_users(checkins(spark, tables_dir))


def exact_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per location per 10-second window."""
    return metrics.location_distinct_users(checkins(spark, tables_dir), exact=True)


EXACT_DISTINCT_USERS_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, count(DISTINCT user_id) AS distinct_users
FROM checkin_events GROUP BY ALL
"""


def location_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, distinct users and time-spent statistics per location."""
    return metrics.location_window_summary(checkins(spark, tables_dir))


LOCATION_WINDOW_SUMMARY_SQL = """
SELECT make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end,
       location_id, count(*) AS num_visits, count(DISTINCT user_id) AS distinct_users,
       min(time_spent) AS min_time_spent, max(time_spent) AS max_time_spent,
       avg(time_spent)::DOUBLE AS mean_time_spent
FROM checkin_events GROUP BY ALL
"""


def sliding_window_visits(spark: SparkSession, tables_dir: str,
                          size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Visits per location over 10-second windows starting every 5 seconds."""
    return metrics.location_visits(checkins(spark, tables_dir), size=size, slide=slide)


SLIDING_WINDOW_VISITS_SQL = """
WITH starts AS (
  SELECT location_id, (epoch_us(time_stamp) // 5000000) * 5000000 AS s FROM checkin_events
  UNION ALL
  SELECT location_id, (epoch_us(time_stamp) // 5000000) * 5000000 - 5000000 FROM checkin_events)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       location_id, count(*) AS num_visits
FROM starts GROUP BY ALL
"""


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check-in with the 10-second window that holds it."""
    return assign_windows(checkins(spark, tables_dir))


TUMBLING_WINDOWS_SQL = """
SELECT user_id, location_id, time_stamp,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(time_stamp) // 10000000) * 10000000 + 10000000) AS window_end
FROM checkin_events WHERE time_stamp IS NOT NULL
"""


# --- leaderboards ------------------------------------------------------------

def top_locations_per_window(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five most visited locations of each 10-second window."""
    visits = metrics.location_visits(drop_missing_location(checkins(spark, tables_dir)))
    return ranking.top_locations_per_window(visits, n)


TOP_LOCATIONS_PER_WINDOW_SQL = """
WITH visits AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id, count(*) AS num_visits
  FROM checkin_events WHERE location_id IS NOT NULL AND location_id <> '0' GROUP BY ALL),
ranked AS (
  SELECT ws, location_id, num_visits,
         row_number() OVER (PARTITION BY ws ORDER BY num_visits DESC, location_id) AS rank
  FROM visits)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       rank, location_id, num_visits
FROM ranked WHERE rank <= 5
"""


def overall_top_locations(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most visited locations of the whole history."""
    return ranking.overall_top_locations(drop_missing_location(checkins(spark, tables_dir)), n)


OVERALL_TOP_LOCATIONS_SQL = """
WITH per AS (
  SELECT location_id, count(*) AS num_visits, count(DISTINCT user_id) AS distinct_users
  FROM checkin_events WHERE location_id IS NOT NULL AND location_id <> '0' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY num_visits DESC, location_id) AS rank,
       location_id, num_visits, distinct_users
FROM per ORDER BY rank LIMIT 20
"""


def daily_top_locations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five most visited locations of each UTC day of visit time."""
    rows = drop_missing_location(checkins(spark, tables_dir)).where(
        F.col("check_in_time").isNotNull())
    visits = metrics.location_visits(rows, time_col="check_in_time", size="1 day")
    return ranking.top_locations_per_window(visits, n)


DAILY_TOP_LOCATIONS_SQL = """
WITH visits AS (
  SELECT (epoch_us(check_in_time) // 86400000000) * 86400000000 AS ws, location_id,
         count(*) AS num_visits
  FROM checkin_events
  WHERE location_id IS NOT NULL AND location_id <> '0' AND check_in_time IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT ws, location_id, num_visits,
         row_number() OVER (PARTITION BY ws ORDER BY num_visits DESC, location_id) AS rank
  FROM visits)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end,
       rank, location_id, num_visits
FROM ranked WHERE rank <= 5
"""


# --- statistics on the visit clock -------------------------------------------

def _visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkins(spark, tables_dir).where(F.col("check_in_time").isNotNull())


def visits_by_check_in_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct users per location per UTC day of visit time."""
    return metrics.visits_and_users(_visited(spark, tables_dir), "check_in_time", "1 day")


VISITS_BY_CHECK_IN_DAY_SQL = """
SELECT make_timestamp((epoch_us(check_in_time) // 86400000000) * 86400000000) AS window_start,
       make_timestamp((epoch_us(check_in_time) // 86400000000) * 86400000000 + 86400000000)
         AS window_end,
       location_id, count(*) AS num_visits, count(DISTINCT user_id) AS distinct_users
FROM checkin_events WHERE check_in_time IS NOT NULL GROUP BY ALL
"""


def daily_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per location per UTC day of visit time."""
    return metrics.location_distinct_users(
        _visited(spark, tables_dir), time_col="check_in_time", size="1 day")


def monthly_user_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and time-spent statistics per user and location per 30 days."""
    return metrics.user_location_stats(
        _visited(spark, tables_dir), time_col="check_in_time", size="30 days",
        with_visits=True)


MONTHLY_USER_LOCATION_STATS_SQL = """
SELECT make_timestamp((epoch_us(check_in_time) // 2592000000000) * 2592000000000) AS window_start,
       make_timestamp((epoch_us(check_in_time) // 2592000000000) * 2592000000000 + 2592000000000)
         AS window_end,
       user_id, location_id, count(*) AS visits, avg(time_spent)::DOUBLE AS avg_time_spent,
       min(time_spent)::DOUBLE AS min_time_spent, max(time_spent)::DOUBLE AS max_time_spent
FROM checkin_events WHERE check_in_time IS NOT NULL GROUP BY ALL
"""


# --- row-level operators -----------------------------------------------------

def dedupe_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct check-in with the number of its copies."""
    return count_copies(checkins(spark, tables_dir))


DEDUPE_CHECKINS_SQL = """
SELECT user_id, check_in_time, latitude, longitude, location_id, time_spent, time_stamp,
       count(*) AS copies
FROM checkin_events GROUP BY ALL
"""


def drop_missing_location_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins that have a location (not null, not ``"0"``)."""
    return drop_missing_location(checkins(spark, tables_dir))


DROP_MISSING_LOCATION_SQL = """
SELECT * FROM checkin_events WHERE location_id IS NOT NULL AND location_id <> '0'
"""


def visit_pairs_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check-in as ``(location_id, 1)``."""
    return visit_pairs(checkins(spark, tables_dir))


VISIT_PAIRS_SQL = """
SELECT location_id, 1::INTEGER AS visits FROM checkin_events
"""


def location_user_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``location-user`` label of each distinct (location, user) pair."""
    pairs = checkins(spark, tables_dir).select("location_id", "user_id").distinct()
    return pairs.select("location_id", "user_id",
                        label(F.col("location_id"), F.col("user_id")).alias("user_location"))


LOCATION_USER_KEY_SQL = """
SELECT DISTINCT location_id, user_id, location_id || '-' || CAST(user_id AS VARCHAR) AS user_location
FROM checkin_events
"""


def encode_checkin_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check-in as a six-field message line."""
    return encode_checkins(checkins(spark, tables_dir))


def stamp_ingest_time_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check-in as a seven-field line stamped with its recorded send time."""
    return stamp_ingest_time(checkins(spark, tables_dir), clock=F.col("time_stamp"))


def write_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins sent to the plain topic as unkeyed messages, read back from it.

    Rows whose location holds a comma are refused; their number is logged.
    """
    topic = f"{new_work_dir(spark, 'publish-checkins')}/topic"
    refused = publish_checkins(checkins(spark, tables_dir), path=topic)
    logger.warning("%d check-ins refused: their location holds a comma", refused)
    return read_topic(spark, PLAIN_TOPIC, path=topic).select("key", "value")


# --- what keyed stores hold --------------------------------------------------

def latest_per_key_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's min and max from its latest 10-second window."""
    rows = metrics.location_min_max(checkins(spark, tables_dir)).where(
        F.col("location_id").isNotNull())
    return keyed.latest_per_key(rows, ["location_id"], "window_start",
                                ["window_start", "max", "min"])


LATEST_PER_KEY_MIN_MAX_SQL = """
WITH w AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id,
         max(time_spent) AS max, min(time_spent) AS min
  FROM checkin_events WHERE location_id IS NOT NULL GROUP BY ALL)
SELECT location_id, make_timestamp(ws) AS window_start, max, min
FROM w QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ws DESC) = 1
"""


def top_locations_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's count from its latest appearance in a window's top five."""
    top = top_locations_per_window(spark, tables_dir)
    latest = keyed.latest_per_key(top, ["location_id"], "window_start",
                                  ["window_start", "num_visits"])
    return latest.select("location_id", "window_start", F.col("num_visits").alias("counts"))


TOP_LOCATIONS_STORE_SQL = """
WITH visits AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id, count(*) AS num_visits
  FROM checkin_events WHERE location_id IS NOT NULL AND location_id <> '0' GROUP BY ALL),
top AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY ws ORDER BY num_visits DESC, location_id) <= 5)
SELECT location_id, make_timestamp(ws) AS window_start, num_visits AS counts
FROM top QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ws DESC) = 1
"""


def user_location_counts_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``location-user`` label's count from its latest window."""
    counts = metrics.location_user_counts(checkins(spark, tables_dir)).where(
        F.col("user_location").isNotNull())
    return keyed.latest_per_key(counts, ["user_location"],
                                F.struct("window_start", "counts"),
                                ["window_start", "counts"])


USER_LOCATION_COUNTS_STORE_SQL = """
WITH c AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws,
         location_id || '-' || CAST(user_id AS VARCHAR) AS user_location, location_id, user_id,
         count(*) AS counts
  FROM checkin_events WHERE location_id IS NOT NULL GROUP BY ws, location_id, user_id)
SELECT user_location, make_timestamp(ws) AS window_start, counts
FROM c QUALIFY row_number() OVER (PARTITION BY user_location ORDER BY ws DESC, counts DESC) = 1
"""


def upsert_location_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the keyed min/max store after merging this history's latest windows."""
    store = f"{new_work_dir(spark, 'min-max-store')}/store"
    write_new_version(read_table(spark, tables_dir, "location_min_max_store"), store)
    upsert_keyed_store(spark, store, latest_per_key_min_max(spark, tables_dir), ["location_id"], ["max", "min"])
    return read_latest_version(spark, store)


UPSERT_LOCATION_MIN_MAX_SQL = """
WITH w AS (
  SELECT (epoch_us(time_stamp) // 10000000) * 10000000 AS ws, location_id,
         max(time_spent) AS max, min(time_spent) AS min
  FROM checkin_events WHERE location_id IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT location_id, max, min FROM w
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ws DESC) = 1)
SELECT location_id, max, min FROM latest
UNION ALL
SELECT s.location_id, s.max, s.min FROM location_min_max_store s
WHERE s.location_id NOT IN (SELECT location_id FROM latest)
"""


def result_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user location statistics, written as line-protocol points; returns each with its point."""
    stats = metrics.user_location_stats(checkins(spark, tables_dir))
    line = point_line(
        "statistics_3",
        [("location_id", F.col("location_id")), ("user", F.col("user_id"))],
        [("avg_time_spent", F.col("avg_time_spent")),
         ("min_time_spent", F.col("min_time_spent")),
         ("max_time_spent", F.col("max_time_spent"))],
        F.col("window_start"))
    # filter on the fields, not on the finished line, which the optimizer
    # would otherwise build twice (once in the filter)
    has_field = (F.col("avg_time_spent").isNotNull() | F.col("min_time_spent").isNotNull()
                 | F.col("max_time_spent").isNotNull())
    work = new_work_dir(spark, "result-points")
    stats.where(has_field).select("window_start", "user_id", "location_id",
                                  line.alias("line")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    write_points(rows.select("line"), f"{work}/points", 0)
    return rows
