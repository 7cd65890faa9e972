"""Properties every result must satisfy, checked on the full test tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geotally.operators import metrics
from geotally.operators.messages import parse_lenient
from geotally.plans import checkins, messages
from tests.helpers import assert_frames_equal, duckdb_frame

SCALES = ["sf001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_encode_then_parse_round_trip(spark, request, scale):
    d = request.getfixturevalue(scale)
    rows = checkins.checkins(spark, d)
    lines = checkins.stamp_ingest_time_lines(spark, d)
    assert lines.count() == rows.count()
    parsed = parse_lenient(lines.where("line IS NOT NULL"), keep=[])
    sendable = rows.where(~F.coalesce(F.col("location_id").contains(","), F.lit(False)))
    expected = sendable.withColumn("location_id", F.coalesce("location_id", F.lit("")))
    assert parsed.exceptAll(expected).count() == 0
    assert expected.exceptAll(parsed).count() == 0
    refused = rows.where(F.col("location_id").contains(",")).count()
    assert checkins.write_topic_messages(spark, d).count() == rows.count() - refused


@pytest.mark.parametrize("scale", SCALES)
def test_counts_add_up(spark, request, scale):
    d = request.getfixturevalue(scale)
    rows = checkins.checkins(spark, d)
    n = rows.count()
    visits = checkins.location_visits(spark, d)
    assert visits.agg(F.sum("num_visits")).first()[0] == n
    assert checkins.sliding_window_visits(spark, d).agg(F.sum("num_visits")).first()[0] == 2 * n
    per_user = (checkins.location_user_counts(spark, d)
                .groupBy("window_start", "location_id").agg(F.sum("counts").alias("num_visits")))
    assert per_user.exceptAll(visits.drop("window_end")).count() == 0
    copies = checkins.dedupe_checkins(spark, d)
    assert copies.agg(F.sum("copies")).first()[0] == n
    from geotally.operators.dedupe import count_copies
    again = count_copies(copies.drop("copies"))
    assert again.where("copies <> 1").count() == 0
    summary = checkins.location_window_summary(spark, d)
    assert summary.where("min_time_spent > mean_time_spent OR mean_time_spent > max_time_spent"
                         " OR distinct_users > num_visits").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_within_tolerance(spark, request, scale):
    d = request.getfixturevalue(scale)
    for approx, exact in [
        (checkins.location_distinct_users_approx(spark, d), checkins.exact_distinct_users(spark, d)),
        (checkins.daily_distinct_users_approx(spark, d),
         checkins.visits_by_check_in_day(spark, d).drop("num_visits"))]:
        a, e = approx.alias("a"), exact.alias("e")
        on = (F.col("a.window_start") == F.col("e.window_start")) & \
            F.col("a.location_id").eqNullSafe(F.col("e.location_id"))
        joined = a.join(e, on, "full")
        bad = joined.where(
            F.col("a.distinct_users").isNull() | F.col("e.distinct_users").isNull()
            | (F.abs(F.col("a.distinct_users") - F.col("e.distinct_users"))
               > F.greatest(F.lit(2.0), 0.2 * F.col("e.distinct_users"))))
        assert bad.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_update_mode_laws(spark, request, scale):
    d = request.getfixturevalue(scale)
    updates = messages.update_mode_visits(spark, d).toPandas()
    rows = messages.stamped_checkins(spark, d).where("time_stamp IS NOT NULL")
    final = metrics.location_visits(rows).toPandas()
    last = updates.sort_values("batch_start").groupby(
        ["window_start", "location_id"], dropna=False).tail(1)
    merged = last.merge(final, on=["window_start", "location_id"], how="outer",
                        suffixes=("_u", "_f"))
    assert (merged.num_visits_u == merged.num_visits_f).all()
    rises = updates.sort_values("batch_start").groupby(
        ["window_start", "location_id"], dropna=False).num_visits.apply(
            lambda s: s.is_monotonic_increasing)
    assert rises.all()
    top = messages.top_locations_per_batch(spark, d).toPandas()
    for batch, group in updates.groupby("batch_start"):
        expected = group.sort_values(["num_visits", "window_start", "location_id"],
                                     ascending=[False, True, True]).head(2)
        got = top[top.batch_start == batch].sort_values("rank")
        assert list(got.location_id) == list(expected.location_id)
        assert list(got["rank"]) == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("cap", [1, 7])
def test_paced_batches(spark, sf001, cap):
    got = messages.paced_ingest(spark, sf001, cap).toPandas()
    recs = pd.read_parquet(f"{sf001}/checkin_messages.parquet")
    recs = recs[recs.topic == "checkins-stamped"]
    assert len(got) == len(recs)
    assert not got.duplicated(["topic", "partition", "offset"]).any()
    sizes = got.groupby("batch_id").size()
    assert list(sizes.index) == list(range(len(sizes)))
    assert sizes.between(1, cap).all()
    for _, part in got.groupby("partition"):
        assert part.sort_values("offset").batch_id.is_monotonic_increasing


def test_record_index_small_chunks(spark):
    from geotally.operators.offsets import record_index
    offsets = [0, 3, 4, 9, 10, 11, 25, 40, 41]
    df = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets],
                               "topic string, partition int, offset long")
    got = record_index(df, ["topic", "partition"], chunk=4).orderBy("partition", "offset")
    assert [r.record_index for r in got.collect()] == list(range(2 * len(offsets)))


@pytest.mark.parametrize("scale", SCALES)
def test_resume_positions_brute_force(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = messages.resume_positions(spark, d).toPandas()
    commits = pd.read_parquet(f"{d}/offset_commits.parquet")
    recs = pd.read_parquet(f"{d}/checkin_messages.parquet")
    expected = []
    for (consumer, topic), _ in commits.groupby(["consumer", "topic"]):
        for part, r in recs[recs.topic == topic].groupby("partition"):
            c = commits[(commits.consumer == consumer) & (commits.topic == topic)
                        & (commits.partition == part)]
            committed = None
            if len(c):
                committed = int(c.sort_values(["committed_at", "next_offset"]).iloc[-1].next_offset)
            start = committed if committed is not None else int(r.offset.min())
            expected.append((consumer, topic, part, committed, start, int(r.offset.max()) + 1,
                             int((r.offset >= start).sum())))
    rows = sorted((r.consumer, r.topic, r.partition,
                   None if pd.isna(r.committed_offset) else int(r.committed_offset),
                   int(r.start_offset), int(r.end_offset), int(r.pending))
                  for r in got.itertuples())
    assert rows == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_percentiles_within_rank_tolerance(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = messages.ingest_delay_percentiles(spark, d).toPandas()
    parsed = messages.parse_lenient(spark, d).select("partition", "offset", "time_stamp")
    recs = messages.records(spark, d).select("partition", "offset", "timestamp")
    delays = (parsed.join(recs, ["partition", "offset"]).where("time_stamp IS NOT NULL")
              .select("partition", ((F.unix_micros("timestamp") - F.unix_micros("time_stamp"))
                                    / 1e6).alias("delay")).toPandas())
    for row in got.itertuples():
        values = np.sort(delays[delays.partition == row.partition].delay.to_numpy())
        assert row.records == len(values)
        assert row.max_delay == pytest.approx(values[-1])
        for q, v in ((50, row.p50), (90, row.p90), (99, row.p99)):
            target = math.ceil(q / 100 * len(values))
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * len(values)
        assert row.p50 <= row.p90 <= row.p99 <= row.max_delay


def test_upsert_is_idempotent(spark, sf001):
    from geotally.operators.keyed import upsert
    store = spark.read.parquet(f"{sf001}/location_min_max_store.parquet")
    latest = checkins.latest_per_key_min_max(spark, sf001).drop("window_start")
    once = upsert(store, latest, ["location_id"], ["max", "min"])
    twice = upsert(once, latest, ["location_id"], ["max", "min"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("location_id").distinct().count()


def test_results_do_not_depend_on_row_order(spark, odd):
    from geotally.operators import ranking
    from geotally.operators.dedupe import count_copies
    from geotally.operators.filters import drop_missing_location
    rows = checkins.checkins(spark, odd)
    shuffled = rows.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5))
    for op in (metrics.location_window_summary, metrics.user_location_stats,
               lambda df: ranking.top_locations_per_window(
                   metrics.location_visits(drop_missing_location(df))),
               count_copies):
        a, b = op(rows), op(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("query,sql", [
    (checkins.top_locations_per_window, checkins.TOP_LOCATIONS_PER_WINDOW_SQL),
    (checkins.location_window_summary, checkins.LOCATION_WINDOW_SUMMARY_SQL),
    (checkins.upsert_location_min_max, checkins.UPSERT_LOCATION_MIN_MAX_SQL),
    (checkins.monthly_user_location_stats, checkins.MONTHLY_USER_LOCATION_STATS_SQL),
], ids=["top_per_window", "summary", "upsert", "monthly"])
def test_reports_at_the_largest_scale(spark, query, sql):
    import os
    from tests.helpers import assert_frames_equal, duckdb_frame
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_frames_equal(query(spark, tables_dir).toPandas(), duckdb_frame(sql, tables_dir))


@pytest.mark.parametrize("scale", SCALES)
def test_consumer_lag_matches_sql(spark, request, scale):
    d = request.getfixturevalue(scale)
    expected = duckdb_frame(messages.CONSUMER_LAG_TIMELINE_SQL, d)
    assert (expected.unread > 0).any()
    assert_frames_equal(messages.consumer_lag_timeline(spark, d).toPandas(), expected)


def test_consumer_lag_does_not_depend_on_chunks(spark, sf001):
    from geotally.operators.offsets import commit_lag
    commits, records = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("offset_commits", "checkin_messages"))
    small, large = (sorted(map(tuple, commit_lag(commits, records, n).collect())) for n in (64, 1 << 30))
    assert small == large
