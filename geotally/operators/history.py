"""One clean check-in history from everything that delivers check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.text import split_fields
from geotally.operators import csv_lines
from geotally.operators.messages import decode_messages, strict_reason, typed_fields

CHECKIN = ["user_id", "check_in_time", "latitude", "longitude", "location_id", "time_spent"]


def valid_records(records: DataFrame) -> DataFrame:
    """The check-ins of topic records that pass all checks, the visit time's included."""
    fields = split_fields(F.col("line"))
    typed = typed_fields(fields)
    return decode_messages(records).where(strict_reason(fields, check_time=True).isNull()).select(
        *[typed[c].alias(c) for c in CHECKIN])


def merge_deliveries(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Each check-in once, with the number of export lines and topic records that delivered it.

    Deliveries are the same check-in when all six values are equal: numbers and
    times by value, location ids exactly.
    """
    delivered = csv_lines.valid_csv(dump).select(*CHECKIN, F.lit(1).alias("exported")).unionByName(
        valid_records(records).withColumn("exported", F.lit(0)))
    return delivered.groupBy(*CHECKIN).agg(
        F.sum("exported").alias("export_lines"), F.sum(1 - F.col("exported")).alias("topic_records"))


def rejected_deliveries(dump: DataFrame, records: DataFrame) -> DataFrame:
    """Export lines and topic records that are no check-in, with their place, text and reason.

    ``source`` is the file or topic, ``position`` the line number or offset, and
    ``partition`` is null for files.  Headers of files and blank lines are neither
    kept nor rejected; header lines on topics are rejected.
    """
    lines = csv_lines.validate_csv(dump).select(
        F.col("file_path").alias("source"), F.lit(None).cast("int").alias("partition"),
        F.col("line_number").alias("position"), "line", "reason")
    messages = decode_messages(records).select(
        F.col("topic").alias("source"), "partition", F.col("offset").alias("position"), "line",
        strict_reason(split_fields(F.col("line")), check_time=True).alias("reason"))
    return lines.unionByName(messages).where("reason is not null")
