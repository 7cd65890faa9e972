"""Streaming queries that maintain tables.

* ``emit_on_close``: final visits per window, written once when the window
  closes under a watermark (append mode), state freed afterwards;
* ``leaderboard_on_close``: each closed window's top locations, ranked once;
* ``overwrite_current``: a table replaced by the complete current result
  after every micro-batch;
* ``revise_visits``: visits per window as a log of every revision;
* ``ingest_to_table``: a topic landed as a typed table, exactly once across
  restarts (the file sink commits each batch in its own log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geotally.operators.filters import drop_missing_location
from geotally.operators.messages import decode_messages, drop_header_lines, parse_lenient
from geotally.sinks.keyed import write_keyed
from geotally.sinks.tables import write_new_version
from geotally.streaming.queries import rank_batch, windowed_visits
from geotally.streaming.runner import start


def emit_on_close(checkins: DataFrame, out_path: str, checkpoint: str,
                  delay: str = "0 seconds", time_col: str = "time_stamp",
                  available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Append one final row per (window, location) once the window closes."""
    visits = windowed_visits(checkins, time_col, delay=delay)
    writer = (visits.writeStream.format("parquet").outputMode("append")
              .option("path", out_path))
    return start(writer, "emit_on_close", checkpoint, trigger, available_now)


def leaderboard_on_close(checkins: DataFrame, out_path: str, checkpoint: str, n: int = 5,
                         delay: str = "0 seconds", time_col: str = "time_stamp",
                         available_now: bool = True,
                         trigger: str | None = None) -> StreamingQuery:
    """Rank each closed window's locations once; rows keyed by (window, rank)."""
    # rows without a location still move the watermark
    visits = windowed_visits(checkins, time_col, delay=delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed(rank_batch(drop_missing_location(batch), n), out_path, batch_id, ["window_start", "rank"])

    writer = visits.writeStream.outputMode("append").foreachBatch(write)
    return start(writer, "leaderboard_on_close", checkpoint, trigger, available_now)


def overwrite_current(checkins: DataFrame, out_path: str, checkpoint: str,
                      time_col: str = "time_stamp", available_now: bool = True,
                      trigger: str | None = None) -> StreamingQuery:
    """Keep the versioned table ``out_path`` equal to the complete current visits per window.

    Readers have the version before until the next one is complete.
    """
    visits = windowed_visits(checkins, time_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_new_version(batch, out_path)

    writer = visits.writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, "overwrite_current", checkpoint, trigger, available_now)


def revise_visits(checkins: DataFrame, out_path: str, checkpoint: str, delay: str | None = None,
                  time_col: str = "time_stamp", available_now: bool = True, trigger: str | None = None,
                  name: str = "revise_visits") -> StreamingQuery:
    """Log the count of every (window, location) that a micro-batch changes.

    Without a ``delay`` a late row revises its window however old; with one, rows
    of windows that ended before the watermark are dropped.
    """
    visits = windowed_visits(checkins, time_col, delay=delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed(batch, out_path, batch_id, ["window_start", "location_id"], unique=True)

    return start(visits.writeStream.outputMode("update").foreachBatch(write), name, checkpoint, trigger, available_now)


def ingest_to_table(records: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Land stamped-topic records as typed rows with partition and offset.

    Header lines are skipped; missing locations are kept (the aggregating
    jobs filter them).
    """
    lines = drop_header_lines(decode_messages(records))
    typed = parse_lenient(lines, keep=["partition", "offset"])
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", out_path))
    return start(writer, "ingest_to_table", checkpoint, trigger, available_now)
