"""Streaming replays over whole tables against their SQL statements."""

import pytest

from geotally.plans import streams
from tests.helpers import assert_frames_equal, duckdb_frame

CASES = [
    (streams.emit_on_close_visits, streams.EMIT_ON_CLOSE_VISITS_SQL),
    (streams.streaming_top_locations, streams.STREAMING_TOP_LOCATIONS_SQL),
    (streams.overwrite_visits_table, streams.OVERWRITE_VISITS_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_replay_matches_sql(spark, request, scale, query, sql):
    tables_dir = request.getfixturevalue(scale)
    assert_frames_equal(query(spark, tables_dir).toPandas(), duckdb_frame(sql, tables_dir))


def test_paced_stream_caps_each_batch(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from geotally.sources.topic import stream_topic
    from geotally.streaming import jobs
    from geotally.streaming.runner import run_to_end
    recs = spark.read.parquet(f"{sf001}/checkin_messages.parquet").where(
        "topic = 'checkins-stamped' AND partition = 0").orderBy("offset").limit(12)
    src = tmp_path / "src"
    rows = recs.collect()
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], recs.schema).coalesce(1).write.parquet(
            str(src / f"part={i // 3:03d}"))
    opts = jobs.JobOptions(out_root=str(tmp_path / "out"), checkpoint_root=str(tmp_path / "ck"),
                           available_now=True)
    records = stream_topic(spark, "checkins-stamped", path=str(src), max_files_per_trigger=1)
    run_to_end(jobs.paced_ingest_job(records, opts))
    got = spark.read.parquet(f"{opts.out_root}/paced_ingest/*").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n")).orderBy("batch_id").collect()
    assert [r.batch_id for r in got] == list(range(len(got)))
    assert sum(r.n for r in got) == 12 and all(1 <= r.n <= 3 for r in got)


@pytest.mark.parametrize("job,batch", [
    (streams.location_min_max_job, "location_min_max_by_arrival"),
    (streams.location_mean_job, "location_mean_by_arrival"),
    (streams.location_user_counts_job, "location_user_counts_by_arrival"),
    (streams.top_locations_job, "top_locations_by_arrival"),
], ids=["min_max", "mean", "user_counts", "top"])
def test_plain_topic_job_equals_batch(spark, sf001, job, batch):
    from geotally.plans import messages
    got, want = job(spark, sf001), getattr(messages, batch)(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_plain_fan_out_holds_the_latest_windows(spark, sf001):
    from geotally.plans import messages
    got = {(r.table_name, r.row_key): (r.max, r.min, r.mean, r.counts)
           for r in streams.plain_topic_fan_out_job(spark, sf001).collect()}
    want = {}
    for table, report, key in [("min_max", "location_min_max_by_arrival", "location_id"),
                               ("mean", "location_mean_by_arrival", "location_id"),
                               ("location_user_counts", "location_user_counts_by_arrival", "user_location"),
                               ("top_n_locations", "top_locations_by_arrival", "location_id")]:
        rows = [r.asDict() for r in getattr(messages, report)(spark, sf001).collect()]
        for r in sorted(rows, key=lambda r: (r["window_start"], r.get("counts", 0))):
            want[table, r[key]] = (r.get("max"), r.get("min"), r.get("mean"), r.get("counts", r.get("num_visits")))
    assert got == want


def test_late_rows_revise_windows_and_a_watermark_drops_them(spark, tmp_path):
    # made-up lines: A@7 arrives when a watermark of ten minutes has passed its window, B@1005 within the ten minutes
    import datetime as dt
    from geotally.schema import TOPIC_SCHEMA
    base = dt.datetime(2024, 1, 1)
    arrivals = [(0, "A", 1), (0, "A", 2), (1000, "B", 1000), (2000, "C", 1500), (3000, "A", 7), (3000, "B", 1005), (4000, "C", 4000)]
    rows = [("checkins-stamped", 0, i, base + dt.timedelta(seconds=at), 0, None,
             f"1,2024-01-01T00:00:00Z,1.0,2.0,{place},5,{base + dt.timedelta(seconds=sent)}".encode())
            for i, (at, place, sent) in enumerate(arrivals)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "checkin_messages.parquet"))

    def report(delay, **options):
        return {(r.location_id, (r.window_start - base).seconds): (r.num_visits, r.revisions, r.dropped_with_watermark)
                for r in streams.late_row_revisions(spark, str(tmp_path), delay, steps=5, **options).collect()}

    assert report("10 minutes") == {("A", 0): (3, 1, 1), ("B", 1000): (2, 1, 0)}
    assert report("2 hours") == {("A", 0): (3, 1, 0), ("B", 1000): (2, 1, 0)}
    assert report("10 minutes", file_records=1) == {("A", 0): (3, 1, 1), ("B", 1000): (2, 1, 0)}


def test_steps_of_arrival_are_dealt_to_equally_many_files(spark, tmp_path):
    # made-up records: three quarters arrive in the first step, none in the second
    records = spark.range(4000).selectExpr(
        "'t' as topic", "0 as partition", "id as offset", "timestamp_seconds(if(id < 3000, id % 10, 30 + id % 10)) as timestamp",
        "0 as timestampType", "cast(null as binary) as key", "cast(cast(id as string) as binary) as value")
    assert streams.arrive_in_steps(records, str(tmp_path), 4, file_records=1000) == 3
    sizes = []
    for step in range(4):
        written = spark.read.parquet(f"{tmp_path}/step={step:04d}")
        assert len(written.inputFiles()) == 3
        sizes.append(written.where("topic = 't'").select("offset").distinct().count())
    assert sizes == [3000, 0, 0, 1000]


def test_fan_out_runs_all_results_from_parsed_topics(spark, sf001):
    from geotally.plans import messages
    got = {r["query"]: (r.result_rows, r.points) for r in streams.fan_out_job(spark, sf001).collect()}
    stats, users = (job(spark, sf001).count() for job in (streams.window_stats_stream_job, streams.distinct_users_stream_job))
    want = {"user_location_stats": (stats, stats), "distinct_users": (users, users), "batch_top_visits": (2, 2)}
    for name, report in (("min_max", "location_min_max_by_arrival"), ("mean", "location_mean_by_arrival"),
                         ("location_user_counts", "location_user_counts_by_arrival"), ("top_n_locations", "top_locations_by_arrival")):
        want[name] = (getattr(messages, report)(spark, sf001).count(), None)
    # one row of statistics has no point if all its values are missing
    points = got["user_location_stats"][1]
    assert got | {"user_location_stats": (got["user_location_stats"][0], stats)} == want and 0.9 * stats < points <= stats
