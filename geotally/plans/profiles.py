"""Profiles of places and users over the typed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import profiles
from geotally.operators.filters import drop_missing_location
from geotally.plans.checkins import checkins


def location_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When places are busy: visits and users per location and hour of day
    of the visit time (UTC), missing locations left out."""
    return profiles.hourly_profile(drop_missing_location(checkins(spark, tables_dir)))


LOCATION_HOURLY_PROFILE_SQL = """
SELECT location_id, CAST(hour(check_in_time) AS INTEGER) AS hour_of_day, count(*) AS num_visits,
       count(DISTINCT user_id) AS distinct_users
FROM checkin_events
WHERE check_in_time IS NOT NULL AND location_id IS NOT NULL AND location_id <> '0'
GROUP BY ALL
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: check-ins, distinct places, first and last visit, total
    time spent (null locations are not counted as places)."""
    return profiles.user_activity(checkins(spark, tables_dir))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS check_ins, count(DISTINCT location_id) AS distinct_locations,
       min(check_in_time) AS first_check_in, max(check_in_time) AS last_check_in,
       sum(time_spent)::BIGINT AS total_time_spent
FROM checkin_events GROUP BY ALL
"""


def location_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: how many of its users came back at least once."""
    return profiles.revisits(drop_missing_location(checkins(spark, tables_dir)))


LOCATION_REVISITS_SQL = """
WITH per_user AS (
  SELECT location_id, user_id, count(*) AS visits FROM checkin_events
  WHERE location_id IS NOT NULL AND location_id <> '0' AND user_id IS NOT NULL GROUP BY ALL)
SELECT location_id, count(*) AS distinct_users, count(*) FILTER (WHERE visits >= 2) AS returning_users,
       (count(*) FILTER (WHERE visits >= 2))::DOUBLE / count(*) AS returning_share
FROM per_user GROUP BY ALL
"""


def user_top_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most visited place and how much of their activity it holds
    (missing locations left out)."""
    return profiles.top_location_per_user(drop_missing_location(checkins(spark, tables_dir)))


USER_TOP_LOCATION_SQL = """
WITH per_place AS (
  SELECT user_id, location_id, count(*) AS visits FROM checkin_events
  WHERE location_id IS NOT NULL AND location_id <> '0' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY visits DESC, location_id) AS r,
         sum(visits) OVER (PARTITION BY user_id) AS check_ins
  FROM per_place)
SELECT user_id, location_id, visits, check_ins::BIGINT AS check_ins,
       visits::DOUBLE / check_ins AS share
FROM ranked WHERE r = 1
"""


def monthly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of each month's new users, the share that checks in again in every later month."""
    return profiles.monthly_retention(checkins(spark, tables_dir))


MONTHLY_USER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(epoch_us(check_in_time)))::DATE AS month
  FROM checkin_events WHERE check_in_time IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, cohort_users,
       count(*) AS active_users, count(*)::DOUBLE / cohort_users AS retention
FROM active JOIN cohorts ON active.user_id IS NOT DISTINCT FROM cohorts.user_id JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
"""


def location_activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy hours of each place: visits per weekday and hour of the visit time (UTC)."""
    return profiles.weekly_heatmap(drop_missing_location(checkins(spark, tables_dir)))


LOCATION_ACTIVITY_HEATMAP_SQL = """
SELECT location_id, isodow(check_in_time)::INTEGER AS weekday, hour(check_in_time)::INTEGER AS hour,
       count(*) AS num_visits
FROM (SELECT location_id, make_timestamp(epoch_us(check_in_time)) AS check_in_time FROM checkin_events
      WHERE check_in_time IS NOT NULL AND location_id IS NOT NULL AND location_id <> '0')
GROUP BY ALL
"""


def user_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, split where no check-in follows within eight hours."""
    return profiles.sessions(checkins(spark, tables_dir), gap_seconds=8 * 3600)


USER_SESSION_STATS_SQL = """
WITH paused AS (
  SELECT user_id, check_in_time, location_id,
         check_in_time - lag(check_in_time) OVER (PARTITION BY user_id ORDER BY check_in_time) > INTERVAL 8 HOUR
           AS new_session
  FROM checkin_events WHERE check_in_time IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE new_session) OVER (PARTITION BY user_id ORDER BY check_in_time) AS session
  FROM paused)
SELECT user_id, min(check_in_time) AS session_start, max(check_in_time) AS session_end,
       (epoch_us(max(check_in_time)) - epoch_us(min(check_in_time))) / 1e6 AS length_seconds,
       count(*) AS check_ins, count(DISTINCT location_id) FILTER (WHERE location_id <> '0') AS places
FROM numbered GROUP BY user_id, session
"""


def location_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go next: moves between places, and the users who made them."""
    return profiles.transitions(drop_missing_location(checkins(spark, tables_dir)))


LOCATION_TRANSITIONS_SQL = """
WITH visits AS (
  SELECT user_id, location_id AS from_location,
         lead(location_id) OVER (PARTITION BY user_id ORDER BY check_in_time, location_id) AS to_location
  FROM checkin_events
  WHERE check_in_time IS NOT NULL AND location_id IS NOT NULL AND location_id <> '0')
SELECT from_location, to_location, count(*) AS moves,
       count(DISTINCT coalesce(user_id::VARCHAR, 'unknown')) AS users
FROM visits WHERE from_location <> to_location GROUP BY ALL
"""
