"""Streaming behaviour on small hand-made inputs, one file per micro-batch."""

import datetime as dt
import os

import pandas as pd
import pytest

from geotally.operators import metrics
from geotally.schema import CHECKIN_SCHEMA
from geotally.sources.tables import stream_checkins
from geotally.streaming.queries import stamped_input, windowed_visits
from geotally.streaming.runner import run_to_end, start

BASE = dt.datetime(2024, 1, 1)
# made-up input: location@second per micro-batch; the last batch carries a late row
BATCHES = [["A@1", "A@2", "A@3", "B@4", "B@5"], ["C@6"], ["D@35"], ["D@36"], ["A@7"]]


def _write_batches(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        rows = []
        for item in batch:
            loc, sec = item.split("@")
            rows.append((1, None, None, None, loc, 10, BASE + dt.timedelta(seconds=int(sec))))
        path = f"{folder}/batch-{i}.parquet"
        frame = spark.createDataFrame(rows, CHECKIN_SCHEMA).toPandas()
        for col in ("check_in_time", "time_stamp"):
            frame[col] = pd.to_datetime(frame[col]).dt.tz_localize("UTC")
        frame.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _run(spark, tmp_path, mode, delay):
    src = str(tmp_path / "src")
    _write_batches(spark, src, BATCHES)
    outputs = []

    def collect(batch, batch_id):
        rows = sorted((int((r.window_start - BASE).total_seconds()), r.location_id, r.num_visits)
                      for r in batch.collect())
        if rows:
            outputs.append(rows)

    visits = windowed_visits(stream_checkins(spark, src, max_files_per_trigger=1), delay=delay)
    run_to_end(start(visits.writeStream.outputMode(mode).foreachBatch(collect), f"q_{mode}",
                     str(tmp_path / "checkpoint"), None, available_now=True))
    return outputs


def test_update_mode_without_watermark(spark, tmp_path):
    outputs = _run(spark, tmp_path, "update", None)
    assert outputs == [[(0, "A", 3), (0, "B", 2)], [(0, "C", 1)], [(30, "D", 1)],
                       [(30, "D", 2)], [(0, "A", 4)]]


def test_append_mode_emits_closed_windows_once(spark, tmp_path):
    outputs = _run(spark, tmp_path, "append", "0 seconds")
    emitted = [row for batch in outputs for row in batch]
    # window 0 is emitted once, with the late A@7 dropped; window 30 never closes
    assert emitted == [(0, "A", 3), (0, "B", 2), (0, "C", 1)]


# Lines made up for the test: a header inside the stream, numbers that sort
# differently as text, times without fractions or with offsets, a missing and
# an empty location, a bad number and a short line.
EDGE_LINES = [
    "user,check_in_time,latitude,longitude,location_id,time_spent,2024-01-01 00:00:00.000001",
    "1,2010-10-17T01:48:53.000Z,39.75,-104.99,A,9,2024-01-01 00:00:01.000001",
    "1,2010-10-17T01:49:53.000Z,39.75,-104.99,A,10,2024-01-01 00:00:02.500000",
    "1,2010-10-17T01:50:53Z,39.75,-104.99,A,100,2024-01-01 00:00:03",
    "2,2010-10-17T03:48:53.250+02:00,39.75,-104.99,A,21,2024-01-01 00:00:04.000001",
    "2,2010-10-18T10:00:00.000Z,37.77,-122.42,B,30,2024-01-01 00:00:05.000001",
    "3,2010-10-18T11:00:00.000Z,40.71,-74.01,C,40,2024-01-01 00:00:09.999999",
    "3,2010-10-18T12:00:00.000Z,40.71,-74.01,C,50,2024-01-01 00:00:10",
    "4,2010-10-18T13:00:00.000Z,0.0,0.0,0,60,2024-01-01 00:00:11.000001",
    "5,2010-10-18T14:00:00.000Z,0.0,0.0,,70,2024-01-01 00:00:12.000001",
    "6,2010-10-18T15:00:00.000Z,37.77,-122.42,B,abc,2024-01-01 00:00:13.000001",
    "7,2010-10-18T16:00:00.000Z",
]


@pytest.fixture()
def edge_records(spark):
    rows = [("checkins-stamped", 0, i, BASE, 0, None, line.encode()) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int, key binary, value binary")


def test_edge_lines_lenient_path(spark, edge_records):
    from geotally.operators.ranking import top_locations_per_window
    rows = stamped_input(edge_records)
    assert rows.count() == 9
    summary = {(int((r.window_start - BASE).total_seconds()), r.location_id):
               (r.num_visits, r.distinct_users, r.min_time_spent, r.max_time_spent, r.mean_time_spent)
               for r in metrics.location_window_summary(rows).collect()}
    assert summary == {
        (0, "A"): (4, 2, 9, 100, 35.0), (0, "B"): (1, 1, 30, 30, 30.0),
        (0, "C"): (1, 1, 40, 40, 40.0), (10, ""): (1, 1, 70, 70, 70.0),
        (10, "B"): (1, 1, None, None, None), (10, "C"): (1, 1, 50, 50, 50.0)}
    ranks = {(int((r.window_start - BASE).total_seconds()), r.location_id): r.rank
             for r in top_locations_per_window(metrics.location_visits(rows), 5).collect()}
    assert ranks == {(0, "A"): 1, (0, "B"): 2, (0, "C"): 3, (10, ""): 1, (10, "B"): 2, (10, "C"): 3}
    user1 = metrics.user_location_stats(rows).where("user_id = 1").collect()
    assert len(user1) == 1
    assert user1[0].min_time_spent == 9.0 and user1[0].max_time_spent == 100.0
    assert user1[0].avg_time_spent == pytest.approx(119 / 3)
    counts = metrics.location_user_counts(rows).where("user_id = 1").collect()
    assert [(c.user_location, c.counts) for c in counts] == [("A-1", 3)]
    zone = rows.where("user_id = 2 AND location_id = 'A'").collect()[0].check_in_time
    assert zone == dt.datetime(2010, 10, 17, 1, 48, 53, 250000)


def test_edge_lines_strict_path(spark, edge_records):
    from geotally.operators.messages import decode_messages, parse_strict
    parsed = parse_strict(decode_messages(edge_records)).collect()
    reasons = {r.offset: r.reason for r in parsed if r.reason}
    assert reasons == {0: "bad_user", 10: "bad_time_spent", 11: "too_few_fields"}


def test_strict_parse_can_fail_the_job(spark, edge_records):
    from geotally.operators.messages import decode_messages, parse_strict
    with pytest.raises(Exception, match="malformed check-in line"):
        parse_strict(decode_messages(edge_records), on_error="fail").collect()


def test_failed_query_is_surfaced(spark, tmp_path):
    from geotally.streaming.runner import run_all
    src = str(tmp_path / "src")
    _write_batches(spark, src, BATCHES[:1])

    def boom(batch, batch_id):
        raise ValueError("sink unavailable")

    ok = start(windowed_visits(stream_checkins(spark, src)).writeStream.outputMode("update")
               .format("memory"), "ok_query", str(tmp_path / "c1"), None, available_now=True)
    bad = start(windowed_visits(stream_checkins(spark, src)).writeStream.outputMode("update")
                .foreachBatch(boom), "bad_query", str(tmp_path / "c2"), None, available_now=True)
    with pytest.raises(Exception):
        run_all(spark, [ok, bad])
    assert not ok.isActive and not bad.isActive


def _plain_records(spark, folder, batches):
    """Plain-topic records, one file per micro-batch; broker time = second."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for sec, line in batch:
            rows.append(("checkins-plain", 0, offset, BASE + dt.timedelta(seconds=sec), 0, None,
                         line.encode()))
            offset += 1
        frame = spark.createDataFrame(
            rows, "topic string, partition int, offset long, timestamp timestamp, "
                  "timestampType int, key binary, value binary").toPandas()
        frame["timestamp"] = pd.to_datetime(frame["timestamp"]).dt.tz_localize("UTC")
        path = f"{folder}/batch-{i}.parquet"
        frame.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_each_job_writes_its_own_live_table(spark, tmp_path):
    from geotally.sources.topic import stream_topic
    from geotally.streaming import jobs
    from geotally.streaming.runner import run_all
    src = str(tmp_path / "src")
    _plain_records(spark, src, [[(1, "1,t,1.0,2.0,A,9")], [(25, "4,t,1.0,2.0,C,1")]])
    written = {}

    def record(table, rows):
        written.setdefault(table, []).extend(r.asDict() for r in rows.collect())

    opts = jobs.JobOptions(out_root=str(tmp_path / "out"), checkpoint_root=str(tmp_path / "ck"),
                           available_now=True, keyed_writer=record)
    records = stream_topic(spark, "checkins-plain", path=src, max_files_per_trigger=1)
    run_all(spark, jobs.arrival_min_max_job(records, opts) + jobs.arrival_user_counts_job(records, opts))
    assert written == {"min_max": [{"location_id": "A", "max": 9, "min": 9}],
                       "location_user_counts": [{"user_location": "A-1", "counts": 1}]}


def start_query(writer, tmp_path):
    return start(writer, "update_replay_check", str(tmp_path / "ck-update"), None,
                 available_now=True)


def test_plain_topic_job_can_fail_on_a_bad_line(spark, tmp_path):
    from geotally.sources.topic import stream_topic
    from geotally.streaming import jobs
    from geotally.streaming.runner import run_all
    # made-up plain-topic lines, the second with a bad number
    src = str(tmp_path / "src")
    _plain_records(spark, src, [[(1, "1,t,1.0,2.0,A,9"), (2, "2,t,1.0,2.0,A,abc")]])
    opts = jobs.JobOptions(out_root=str(tmp_path / "out"), checkpoint_root=str(tmp_path / "ck"),
                           available_now=True, print_results=False, on_error="fail")
    with pytest.raises(Exception, match="malformed check-in line"):
        run_all(spark, jobs.arrival_mean_job(stream_topic(spark, "checkins-plain", path=src), opts))
