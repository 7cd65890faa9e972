"""Jobs that write: loading exports, replaying them to topics, upserting
keyed stores, publishing check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import csv_lines, keyed
from geotally.operators.messages import refused_rows, to_messages
from geotally.schema import PLAIN_TOPIC, STAMPED_TOPIC
from geotally.sinks.tables import read_latest_version, write_new_version, write_per_file
from geotally.sinks.topic import write_topic


def load_exports(dump: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load export lines: passing rows to the check-in table, failing lines
    with file, line number and reason to the quarantine table.  Rows are
    written per source file, so a rerun over the same files replaces them in
    both tables, also where a corrected file has no failing lines left."""
    checked = csv_lines.validate_csv(dump).persist()
    try:
        write_per_file(checked.where(F.col("reason").isNull()).drop("line", "reason"),
                       table_path, dump)
        write_per_file(checked.where(F.col("reason").isNotNull())
                       .select("file_path", "line_number", "line", "reason"), quarantine_path, dump)
    finally:
        checked.unpersist()


def replay_exports(dump: DataFrame, stamped: bool, *, servers: str | None = None,
                   path: str | None = None, topic: str | None = None) -> None:
    """Publish every export line as one unkeyed message, file by file in
    line order; the stamped form appends the send time."""
    publish_lines(replay_values(dump, stamped), topic or (STAMPED_TOPIC if stamped else PLAIN_TOPIC),
                  servers=servers, path=path)


def replay_values(dump: DataFrame, stamped: bool) -> DataFrame:
    """The message ``value`` of each export line."""
    if stamped:
        return csv_lines.stamped_payload(dump)
    return csv_lines.replay_payload(dump).withColumnRenamed("payload", "value")


def publish_lines(values: DataFrame, topic: str, *, servers: str | None = None,
                  path: str | None = None) -> None:
    """Publish rows of ``file_path, line_number, value`` in file and line order."""
    messages = values.select("file_path", "line_number",
                             F.lit(None).cast("binary").alias("key"),
                             F.encode("value", "UTF-8").alias("value"))
    write_topic(messages, topic, servers=servers, path=path, order=["file_path", "line_number"])


def publish_checkins(checkins: DataFrame, *, servers: str | None = None,
                     path: str | None = None, topic: str = PLAIN_TOPIC) -> int:
    """Send typed check-ins as plain-topic messages; returns how many rows
    were refused (their location holds a comma)."""
    write_topic(to_messages(checkins), topic, servers=servers, path=path)
    return refused_rows(checkins).count()


def upsert_keyed_store(spark: SparkSession, store_root: str, updates: DataFrame,
                       keys: list[str], values: list[str]) -> int:
    """Merge ``updates`` (one row per key) into a versioned keyed store.

    The merge reads the latest version and writes the next one; merging
    the same updates again yields an identical table."""
    current = read_latest_version(spark, store_root)
    return write_new_version(keyed.upsert(current, updates, keys, values), store_root)
