"""Writers and readers: results read back whole, reruns never duplicate."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geotally.functions.lines import point_line
from geotally.functions.text import decode_utf8
from geotally.operators import csv_lines
from geotally.plans import publish
from geotally.sources.files import read_export_files
from geotally.sources.topic import read_topic, stream_topic
from geotally.streaming.runner import run_to_end
from geotally.streaming.tables import ingest_to_table


@pytest.fixture(scope="module")
def export_folder(sf001, tmp_path_factory):
    """The sf0.01 export lines written back out as files."""
    folder = tmp_path_factory.mktemp("exports")
    lines = pd.read_parquet(f"{sf001}/dump_lines.parquet").sort_values(["file_path", "line_number"])
    names = {}
    for path, group in lines.groupby("file_path"):
        name = str(folder / f"export-{len(names):04d}.csv")
        names[path] = os.path.basename(name)
        with open(name, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(group.line) + "\n")
    return str(folder), names


def test_export_files_read_back_line_by_line(spark, sf001, export_folder):
    folder, names = export_folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_export_files(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got["file_path"] = got.file_path.map(os.path.basename)
    expected = pd.read_parquet(f"{sf001}/dump_lines.parquet")
    expected["file_path"] = expected.file_path.map(names)
    # the line reader drops a byte-order mark at the start of a file
    first = expected.line_number == 1
    expected.loc[first, "line"] = expected.loc[first, "line"].str.lstrip("\ufeff")
    key = ["file_path", "line_number"]
    merged = got.merge(expected, on=key, how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.line_got == merged.line_want).all()


def test_load_exports_rerun_replaces(spark, sf001, tmp_path):
    dump = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    table, quarantine = str(tmp_path / "checkins"), str(tmp_path / "quarantine")
    publish.load_exports(dump, table, quarantine)
    publish.load_exports(dump, table, quarantine)
    checked = csv_lines.validate_csv(dump)
    assert spark.read.parquet(table).count() == checked.where("reason IS NULL").count()
    bad = spark.read.parquet(quarantine)
    assert bad.count() == checked.where("reason IS NOT NULL").count()
    assert set(bad.columns) == {"file_path", "line_number", "line", "reason"}


def test_replay_to_topic_reads_back(spark, sf001, tmp_path):
    dump = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    topic_path = str(tmp_path / "topic")
    publish.replay_exports(dump, stamped=False, path=topic_path, topic="replay")
    sent = read_topic(spark, "replay", path=topic_path).select(decode_utf8(F.col("value")).alias("v"))
    expected = csv_lines.replay_payload(dump).select(F.col("payload").alias("v"))
    assert sent.exceptAll(expected).count() == 0 and expected.exceptAll(sent).count() == 0


def test_replayed_topic_resumes_from_positions(spark, sf001, tmp_path):
    dump = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    path = str(tmp_path / "topic")
    publish.replay_exports(dump, stamped=True, path=path)
    first = read_topic(spark, "checkins-stamped", path=path)
    n = first.count()
    positions = first.groupBy("partition").agg((F.max("offset") + 1).alias("start_offset")).collect()
    publish.replay_exports(dump, stamped=True, path=path)
    both = read_topic(spark, "checkins-stamped", path=path)
    assert both.select("partition", "offset").distinct().count() == 2 * n
    resumed = read_topic(spark, "checkins-stamped", path=path, positions=spark.createDataFrame(
        positions, "partition int, start_offset long"))
    assert resumed.count() == n


def test_replays_return_what_was_sent(spark, sf001):
    from geotally.plans import dumps
    sent = dumps.replay_stamped_feed(spark, sf001)
    assert sent.columns == ["file_path", "line_number", "payload", "stamp", "value"]
    expected = F.concat_ws(",", "payload", F.date_format("stamp", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert sent.count() == spark.read.parquet(f"{sf001}/dump_lines.parquet").count()
    assert sent.where(F.col("value") != expected).count() == 0


def test_publish_checkins_reports_refused(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/checkin_events.parquet")
    refused = publish.publish_checkins(rows, path=str(tmp_path / "topic"))
    sent = read_topic(spark, "checkins-plain", path=str(tmp_path / "topic")).count()
    assert refused == rows.where(F.col("location_id").contains(",")).count()
    assert sent + refused == rows.count()


def test_versioned_store_upsert_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    store = spark.read.parquet(f"{sf001}/location_min_max_store.parquet")
    store.write.parquet(f"{root}/version=0")
    # made-up updates: one new location, one stored location with a null max
    updates = spark.createDataFrame([("new-place", 9, 1), (store.first().location_id, None, 3)],
                                    "location_id string, max int, min int")
    assert publish.upsert_keyed_store(spark, root, updates, ["location_id"], ["max", "min"]) == 1
    assert publish.upsert_keyed_store(spark, root, updates, ["location_id"], ["max", "min"]) == 2
    v1, v2 = spark.read.parquet(f"{root}/version=1"), spark.read.parquet(f"{root}/version=2")
    assert v1.exceptAll(v2).count() == 0 and v2.exceptAll(v1).count() == 0
    assert v1.count() == store.count() + 1


def test_point_lines_escape_and_skip(spark):
    # made-up rows: a tag with a comma, a space and '=', an empty tag, no fields
    rows = spark.createDataFrame(
        [("a b,c=d", 7, 1.5, None), ("", None, 2.0, 3.25), ("x", 1, None, None)],
        "loc string, user long, f1 double, f2 double")
    line = point_line("m", [("location_id", F.col("loc")), ("user", F.col("user"))],
                      [("f1", F.col("f1")), ("f2", F.col("f2"))], F.lit("1970-01-01 00:00:01").cast("timestamp"))
    got = [r[0] for r in rows.select(line).collect()]
    assert got == ["m,location_id=a\\ b\\,c\\=d,user=7 f1=1.500000 1000000000",
                   "m f1=2.000000,f2=3.250000 1000000000", None]


def test_ingest_survives_restart(spark, sf001, tmp_path):
    recs = spark.read.parquet(f"{sf001}/checkin_messages.parquet").where("topic = 'checkins-stamped'")
    src = str(tmp_path / "src")
    recs.where("offset % 2 = 0").write.parquet(f"{src}/part=0")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_to_end(ingest_to_table(stream_topic(spark, "checkins-stamped", path=src), out, ckpt))
    run_to_end(ingest_to_table(stream_topic(spark, "checkins-stamped", path=src), out, ckpt))
    recs.where("offset % 2 = 1").write.parquet(f"{src}/part=1")
    run_to_end(ingest_to_table(stream_topic(spark, "checkins-stamped", path=src), out, ckpt))
    landed = spark.read.parquet(out)
    headers = recs.where(F.substring_index(decode_utf8(F.col("value")), ",", 1) == "user").count()
    assert landed.count() == recs.count() - headers
    assert landed.select("partition", "offset").distinct().count() == landed.count()


def test_checkin_files_batch_and_stream_agree(spark, export_folder, tmp_path):
    from geotally.sources.files import read_checkin_files, stream_checkin_files
    folder, _ = export_folder
    batch = read_checkin_files(spark, folder).drop("line_number")
    seen = []

    def collect(df, batch_id):
        seen.append(df.persist())

    from geotally.streaming.runner import run_to_end, start
    run_to_end(start(stream_checkin_files(spark, folder).writeStream.foreachBatch(collect),
                     "checkin_files", str(tmp_path / "ck"), None, available_now=True))
    streamed = seen[0]
    for more in seen[1:]:
        streamed = streamed.unionByName(more)
    cols = batch.columns
    assert streamed.select(cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(cols)).count() == 0


def test_influx_request_layout():
    from geotally.sinks.live import influx_request
    # made-up endpoint and token for the test
    req = influx_request("http://tsdb.example:8086/", "org1", "bucket1", "not-a-real-token",
                         ["m,t=a f=1.000000 1", "m,t=b f=2.000000 2"])
    assert req.full_url == ("http://tsdb.example:8086/api/v2/write?org=org1&bucket=bucket1"
                            "&precision=ns")
    assert req.data == b"m,t=a f=1.000000 1\nm,t=b f=2.000000 2"
    assert req.get_header("Authorization") == "Token not-a-real-token"
    assert req.get_method() == "POST"


def test_every_row_of_a_batch_is_printed(spark, capsys):
    from geotally.sinks.console import json_lines, print_batch, print_lines

    batch = spark.range(50).repartition(3)
    print_lines(iter(json_lines(batch).collect()))
    assert sorted(capsys.readouterr().out.split()) == sorted(f'{{"id":{i}}}' for i in range(50))
    print_batch(batch)
