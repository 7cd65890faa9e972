"""Physical plans: JVM-only evaluation, pruned scans, few shuffles."""

import re

import pytest

from geotally.plans import checkins, dumps, messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [getattr(checkins, n) for n in (
    "location_min_max", "location_mean", "location_user_counts", "location_visits",
    "user_location_stats", "location_distinct_users_approx", "exact_distinct_users",
    "location_window_summary", "top_locations_per_window", "overall_top_locations",
    "daily_top_locations", "visits_by_check_in_day", "monthly_user_location_stats",
    "dedupe_checkins", "encode_checkin_lines", "result_points", "upsert_location_min_max")] + [
    getattr(messages, n) for n in (
        "parse_lenient", "parse_strict", "rejected_line_report", "update_mode_visits",
        "top_locations_per_batch", "ingest_delay_percentiles", "arrival_time_windows")] + [
    getattr(dumps, n) for n in ("read_checkin_csv", "load_dump_files", "replay_plain_feed")]


@pytest.mark.parametrize("query", ALL_BATCH, ids=[q.__name__ for q in ALL_BATCH])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query,columns", [
    (checkins.location_visits, {"location_id", "time_stamp"}),
    (checkins.location_min_max, {"location_id", "time_spent", "time_stamp"}),
    (checkins.daily_top_locations, {"location_id", "check_in_time"}),
])
def test_scan_reads_only_needed_columns(spark, sf001, query, columns):
    plan = _plan(query(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {f.split(":")[0] for f in schema.split(",")} == columns


@pytest.mark.parametrize("query", [checkins.location_visits, checkins.location_min_max,
                                   checkins.location_mean, checkins.user_location_stats,
                                   checkins.location_distinct_users_approx])
def test_one_shuffle_per_aggregate(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 2, plan


def test_rankings_limit_before_the_shuffle(spark, sf001):
    plan = _plan(checkins.top_locations_per_window(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2, plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(messages.parse_lenient(spark, sf001))
    assert "EqualTo(topic,checkins-stamped)" in plan
    plan = _plan(checkins.top_locations_per_window(spark, sf001))
    assert "Not(EqualTo(location_id,0))" in plan


def test_views_answer_sql(spark, sf001):
    from geotally.views import register_views
    names = register_views(spark, sf001)
    assert "stamped_checkins" in names
    via_sql = spark.sql("SELECT count(*) FROM stamped_checkins").first()[0]
    assert via_sql == messages.stamped_checkins(spark, sf001).count()
    plan = spark.sql("SELECT location_id FROM checkins WHERE location_id = 'x'")._jdf \
        .queryExecution().executedPlan().toString()
    assert "EqualTo(location_id,x)" in plan


def test_command_line_lists_jobs(capsys):
    from geotally.cli import jobs, main
    main(["list"])
    listed = capsys.readouterr().out
    assert "top_locations_per_window" in listed and "window_stats_stream_job" in listed
    assert all(name in listed for name in jobs())
