"""Topic-record and export-line parsing checked record by record."""

import datetime as dt

import pandas as pd
import pytest

from pyspark.sql import functions as F

from geotally.functions import text as line_text, times
from geotally.plans import dumps, messages
from tests import plain_parsing as P

SCALES = ["sf001", "odd"]


def _records(tables_dir, topic=None):
    df = pd.read_parquet(f"{tables_dir}/checkin_messages.parquet")
    if topic:
        df = df[df.topic == topic]
    return df


def _by_key(pdf, key):
    return {tuple(r[k] for k in key): r for r in pdf.to_dict("records")}


def _ts(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)


def _num(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NA:
        return None
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_headers(spark, request, scale):
    d = request.getfixturevalue(scale)
    recs = _records(d)
    got = _by_key(messages.decode_messages(spark, d).toPandas(), ["topic", "partition", "offset"])
    assert len(got) == len(recs)
    kept = set()
    for r in recs.to_dict("records"):
        line = bytes(r["value"]).decode("utf-8", "replace")
        key = (r["topic"], r["partition"], r["offset"])
        assert got[key]["line"] == line
        if line.split(",")[0] != "user":
            kept.add(key)
    dropped = messages.drop_header_lines(spark, d).toPandas()
    assert set(zip(dropped.topic, dropped.partition, dropped.offset)) == kept
    assert len(dropped) == len(kept)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_lenient(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = _by_key(messages.parse_lenient(spark, d).toPandas(), ["partition", "offset"])
    recs = _records(d, "checkins-stamped")
    assert len(got) == len(recs)
    for r in recs.to_dict("records"):
        parts = P.fields(bytes(r["value"]).decode("utf-8", "replace"))
        row = got[(r["partition"], r["offset"])]
        assert _num(row["user_id"]) == P.to_int(P.get(parts, 0), 64)
        assert _ts(row["check_in_time"]) == P.check_in_time(P.get(parts, 1))
        assert _num(row["latitude"]) == P.to_double(P.get(parts, 2))
        assert _num(row["longitude"]) == P.to_double(P.get(parts, 3))
        assert row["location_id"] == P.get(parts, 4)
        assert _num(row["time_spent"]) == P.to_int(P.get(parts, 5), 32)
        assert _ts(row["time_stamp"]) == P.ingest_time(P.get(parts, 6))


@pytest.mark.parametrize("scale", SCALES)
def test_parse_strict_and_report(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = _by_key(messages.parse_strict(spark, d).toPandas(), ["partition", "offset"])
    recs = _records(d, "checkins-plain")
    assert len(got) == len(recs)
    for r in recs.to_dict("records"):
        parts = P.fields(bytes(r["value"]).decode("utf-8", "replace"))
        row = got[(r["partition"], r["offset"])]
        reason = P.strict_reason(parts)
        assert row["reason"] == reason
        if reason is None:
            assert row["user_id"] == P.to_int(parts[0], 64)
            assert row["check_in_time"] == parts[1]
            assert row["location_id"] == parts[4]
            assert row["time_spent"] == P.to_int(parts[5], 32)
        else:
            assert _num(row["user_id"]) is None and row["location_id"] is None
    counts = {}
    for r in _records(d).to_dict("records"):
        reason = P.strict_reason(P.fields(bytes(r["value"]).decode("utf-8", "replace")))
        if reason:
            counts[(r["topic"], reason)] = counts.get((r["topic"], reason), 0) + 1
    report = messages.rejected_line_report(spark, d).toPandas()
    assert {(t, x): n for t, x, n in zip(report.topic, report.reason, report.lines)} == counts


@pytest.mark.parametrize("scale", SCALES)
def test_time_fields(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = _by_key(messages.parse_check_in_time(spark, d).toPandas(), ["topic", "partition", "offset"])
    for r in _records(d).to_dict("records"):
        parts = P.fields(bytes(r["value"]).decode("utf-8", "replace"))
        row = got[(r["topic"], r["partition"], r["offset"])]
        assert row["text"] == P.get(parts, 1)
        assert _ts(row["check_in_time"]) == P.check_in_time(P.get(parts, 1))
    got = _by_key(messages.parse_ingest_time(spark, d).toPandas(), ["partition", "offset"])
    for r in _records(d, "checkins-stamped").to_dict("records"):
        parts = P.fields(bytes(r["value"]).decode("utf-8", "replace"))
        assert _ts(got[(r["partition"], r["offset"])]["time_stamp"]) == P.ingest_time(P.get(parts, 6))


def test_time_edge_cases(spark):
    from pyspark.sql import functions as F
    from geotally.functions.times import parse_check_in_time, parse_ingest_time
    texts = ["2026-01-01T03:00:00.250+02:00", "2026-01-01T03:00:00Z", "2026-01-01T03:00:00.25Z",
             "2026-13-01T03:00:00Z", "2026-02-30T03:00:00Z", " 2026-01-01T03:00:00Z", "",
             "2026-01-01 03:00:00", "2026-01-01T03:00:00.250-05:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_check_in_time(F.col("t"))).collect()]
    assert got == [P.check_in_time(t) for t in texts]
    assert got[0] == dt.datetime(2026, 1, 1, 1, 0, 0, 250000)
    sends = ["2026-05-04 08:00:19.793224", "2026-05-04 08:00:19", "2026-05-04 08:00:19.5",
             "35", "2026-05-04", "2026-05-04T08:00:19", "2026-02-29 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in sends], "t string")
    got = [r[0] for r in df.select(parse_ingest_time(F.col("t"))).collect()]
    assert got == [P.ingest_time(t) for t in sends]


@pytest.mark.parametrize("scale", SCALES)
def test_export_lines(spark, request, scale):
    d = request.getfixturevalue(scale)
    lines = pd.read_parquet(f"{d}/dump_lines.parquet").to_dict("records")
    numbers = _by_key(dumps.cast_numbers(spark, d).toPandas(), ["file_path", "line_number"])
    typed = _by_key(dumps.read_checkin_csv(spark, d).toPandas(), ["file_path", "line_number"])
    loaded = _by_key(dumps.load_dump_files(spark, d).toPandas(), ["file_path", "line_number"])
    replay = _by_key(dumps.replay_plain_feed(spark, d).toPandas(), ["file_path", "line_number"])
    expected_typed, expected_loaded = set(), set()
    for r in lines:
        key = (r["file_path"], r["line_number"])
        text = P.strip_cr(r["line"])
        parts = P.fields(text)
        n = numbers[key]
        assert _num(n["user_id"]) == P.to_int(P.get(parts, 0), 64)
        assert _num(n["latitude"]) == P.to_double(P.get(parts, 2))
        assert _num(n["time_spent"]) == P.to_int(P.get(parts, 5), 32)
        csv = P.csv_fields(text)
        assert replay[key]["value"] == ",".join(csv)
        header = r["line_number"] == 1 and csv[0].lstrip("\ufeff") == "user"
        if header or text.strip() == "":
            continue
        expected_typed.add(key)
        row = typed[key]
        assert _num(row["user_id"]) == P.to_int(P.get(csv, 0), 64)
        assert _ts(row["check_in_time"]) == P.check_in_time(P.get(csv, 1))
        assert row["location_id"] == P.get(csv, 4)
        assert _num(row["time_spent"]) == P.to_int(P.get(csv, 5), 32)
        if P.strict_reason(csv, check_time=True) is None:
            expected_loaded.add(key)
    assert set(typed) == expected_typed
    assert set(loaded) == expected_loaded


def test_invalid_utf8_replacement_matches_python(spark):
    import random
    from pyspark.sql import functions as F
    from geotally.functions.text import decode_utf8
    rng = random.Random(7)
    pieces = [b"\xff", b"\xfe", b"\xc3", b"\xc3\xa9", b"\xe2\x82", b"\xe2\x82\xac", b"\xf0\x9f",
              b"\xf0\x9f\x98\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"\x80", b"a", b",", b"1"]
    values = [b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r[0] for r in df.select(decode_utf8(F.col("v"))).collect()]
    assert got == [v.decode("utf-8", "replace") for v in values]


@pytest.mark.parametrize("query,sql", [
    (messages.read_topic, messages.READ_TOPIC_SQL),
    (messages.resume_positions, messages.RESUME_POSITIONS_SQL),
], ids=["read_topic", "resume_positions"])
@pytest.mark.parametrize("scale", SCALES)
def test_topic_queries_match_sql(spark, request, scale, query, sql):
    from tests.helpers import assert_frames_equal, duckdb_frame
    d = request.getfixturevalue(scale)
    assert_frames_equal(query(spark, d).toPandas(), duckdb_frame(sql, d))


# lines made up for the test, with quotes and line ends that exports can hold
ODD_LINES = {
    '1,t,1.0,2.0,a"b,5': ["1", "t", "1.0", "2.0", 'a"b', "5"],
    '1,"a,b",c': ["1", "a,b", "c"],
    '"a,b"c,d': ['"a', 'b"c', "d"],
    '"\u0001, x",y,': ["\u0001, x", "y", ""],
    '"': ['"'],
}


def test_csv_fields_of_odd_quotes(spark):
    lines = [*ODD_LINES, '"' * 20_000 + ",x"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = dict(map(tuple, df.select("line", line_text.csv_fields(F.col("line"))).collect()))
    assert {k: v for k, v in got.items() if k in ODD_LINES} == ODD_LINES
    assert got[lines[-1]][-1] == "x"


def test_one_carriage_return_goes_and_times_end_exactly(spark):
    df = spark.createDataFrame([("a\r\r", "2012-01-01T00:00:00Z\n", "2012-01-01 00:00:00\n")], "line string, t string, s string")
    row = df.select(line_text.strip_trailing_cr(F.col("line")), times.parse_check_in_time(F.col("t")),
                    times.parse_ingest_time(F.col("s"))).first()
    assert tuple(row) == ("a\r", None, None)
