"""Jobs over CSV export files (``dump_lines``: one row per file line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.text import strip_trailing_cr
from geotally.operators import csv_lines
from geotally.operators.messages import cast_numbers as typed_numbers
from geotally.plans.publish import load_exports, publish_lines, replay_values
from geotally.schema import PLAIN_TOPIC, STAMPED_TOPIC
from geotally.session import new_work_dir, use_utc
from geotally.sinks.tables import read_per_file
from geotally.tables import read_table


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export lines, as stored."""
    use_utc(spark)
    return read_table(spark, tables_dir, "dump_lines")


def cast_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fields of every export line (cut at every comma) as numbers."""
    lines = dump(spark, tables_dir).withColumn("line", strip_trailing_cr(F.col("line")))
    return typed_numbers(lines, keep=["file_path", "line_number"])


def read_checkin_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files as typed check-ins, skipping headers and blank lines."""
    return csv_lines.read_checkin_csv(dump(spark, tables_dir))


def load_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export lines into a check-in table and a quarantine table;
    returns the check-in table."""
    work = new_work_dir(spark, "load-exports")
    lines = dump(spark, tables_dir)
    load_exports(lines, f"{work}/checkins", f"{work}/quarantine")
    return read_per_file(spark, f"{work}/checkins", csv_lines.valid_csv(lines).schema)


def quarantined_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines that fail validation, with file, line and reason."""
    checked = csv_lines.validate_csv(dump(spark, tables_dir))
    return checked.where(F.col("reason").isNotNull()).select(
        "file_path", "line_number", "line", "reason")


def _replay(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Publish all export lines; returns what was sent, by file and line.

    The messages are written down first, so that a retried task sends the
    same times again.
    """
    work = new_work_dir(spark, "replay")
    replay_values(dump(spark, tables_dir), topic == STAMPED_TOPIC).write.parquet(f"{work}/sent")
    sent = spark.read.parquet(f"{work}/sent")
    publish_lines(sent, topic, path=f"{work}/topic")
    return sent


def replay_plain_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines sent to the plain topic as six-field messages."""
    return _replay(spark, tables_dir, PLAIN_TOPIC)


def replay_stamped_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines sent to the stamped topic, each with its send time appended."""
    return _replay(spark, tables_dir, STAMPED_TOPIC)
