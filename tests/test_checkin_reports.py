"""Batch reports over checkin_events against their SQL statements."""

import pytest

from geotally.plans import checkins as plans
from geotally.plans import profiles
from tests.helpers import assert_frames_equal, duckdb_frame, spark_frame

CASES = [
    (plans.location_min_max, plans.LOCATION_MIN_MAX_SQL),
    (plans.location_mean, plans.LOCATION_MEAN_SQL),
    (plans.location_user_counts, plans.LOCATION_USER_COUNTS_SQL),
    (plans.location_visits, plans.LOCATION_VISITS_SQL),
    (plans.user_location_stats, plans.USER_LOCATION_STATS_SQL),
    (plans.exact_distinct_users, plans.EXACT_DISTINCT_USERS_SQL),
    (plans.location_window_summary, plans.LOCATION_WINDOW_SUMMARY_SQL),
    (plans.sliding_window_visits, plans.SLIDING_WINDOW_VISITS_SQL),
    (plans.tumbling_windows, plans.TUMBLING_WINDOWS_SQL),
    (plans.top_locations_per_window, plans.TOP_LOCATIONS_PER_WINDOW_SQL),
    (plans.overall_top_locations, plans.OVERALL_TOP_LOCATIONS_SQL),
    (plans.daily_top_locations, plans.DAILY_TOP_LOCATIONS_SQL),
    (plans.visits_by_check_in_day, plans.VISITS_BY_CHECK_IN_DAY_SQL),
    (plans.monthly_user_location_stats, plans.MONTHLY_USER_LOCATION_STATS_SQL),
    (plans.dedupe_checkins, plans.DEDUPE_CHECKINS_SQL),
    (plans.drop_missing_location_rows, plans.DROP_MISSING_LOCATION_SQL),
    (plans.visit_pairs_rows, plans.VISIT_PAIRS_SQL),
    (plans.location_user_key, plans.LOCATION_USER_KEY_SQL),
    (plans.latest_per_key_min_max, plans.LATEST_PER_KEY_MIN_MAX_SQL),
    (plans.top_locations_store, plans.TOP_LOCATIONS_STORE_SQL),
    (plans.user_location_counts_store, plans.USER_LOCATION_COUNTS_STORE_SQL),
    (plans.upsert_location_min_max, plans.UPSERT_LOCATION_MIN_MAX_SQL),
    (profiles.location_hourly_profile, profiles.LOCATION_HOURLY_PROFILE_SQL),
    (profiles.user_activity_summary, profiles.USER_ACTIVITY_SUMMARY_SQL),
    (profiles.location_revisits, profiles.LOCATION_REVISITS_SQL),
    (profiles.user_top_location, profiles.USER_TOP_LOCATION_SQL),
    (profiles.monthly_user_retention, profiles.MONTHLY_USER_RETENTION_SQL),
    (profiles.location_activity_heatmap, profiles.LOCATION_ACTIVITY_HEATMAP_SQL),
    (profiles.user_session_stats, profiles.USER_SESSION_STATS_SQL),
    (profiles.location_transitions, profiles.LOCATION_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, query, sql):
    tables_dir = request.getfixturevalue(scale)
    actual = spark_frame(query(spark, tables_dir))
    expected = duckdb_frame(sql, tables_dir)
    assert_frames_equal(actual, expected)


def test_reports_do_not_depend_on_the_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = spark_frame(plans.daily_top_locations(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_frames_equal(actual, duckdb_frame(plans.DAILY_TOP_LOCATIONS_SQL, sf001))


def test_sessions_end_after_the_gap_and_not_before(spark):
    # check-ins made up for this test: exactly the gap apart, then a microsecond more
    rows = [(1, "2024-01-01 00:00:00", "a"), (1, "2024-01-01 08:00:00", "b"), (1, "2024-01-01 08:00:00", "b"),
            (1, "2024-01-01 16:00:00.000001", "0"), (2, None, "a")]
    visits = spark.createDataFrame(rows, "user_id long, time string, location_id string")
    found = profiles.profiles.sessions(visits.selectExpr("*", "timestamp(time) check_in_time"), 8 * 3600)
    assert sorted((r.length_seconds, r.check_ins, r.places) for r in found.collect()) == [(0.0, 1, 0), (28800.0, 3, 2)]
