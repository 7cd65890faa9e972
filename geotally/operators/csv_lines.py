"""Check-in CSV export files, line by line.

An export line is a CSV record: a field wrapped in double quotes may hold
commas and loses its quotes; everything else is kept as written.  Most
files start with a header line (sometimes behind a byte-order mark) and
some end lines with a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.numbers import parse_double, parse_int, parse_long
from geotally.functions.text import (HEADER_FIRST_FIELD, csv_fields, field, strip_bom,
                                     strip_trailing_cr)
from geotally.functions.times import format_send_time, parse_check_in_time
from geotally.operators.messages import strict_reason


def with_fields(dump: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (the line without its trailing CR) and ``_fields``."""
    text = strip_trailing_cr(F.col(line_col))
    return dump.withColumn("_text", text).withColumn("_fields", csv_fields(F.col("_text")))


def is_file_header(line_number: Column, fields: Column) -> Column:
    """Line 1 whose first field, without a byte-order mark, is ``user``."""
    return (line_number == 1) & (strip_bom(field(fields, 0)) == F.lit(HEADER_FIRST_FIELD))


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def typed_csv_fields(fields: Column) -> dict[str, Column]:
    """The six typed columns of an export line (null where a field fails)."""
    return {
        "user_id": parse_long(field(fields, 0)),
        "check_in_time": parse_check_in_time(field(fields, 1)),
        "latitude": parse_double(field(fields, 2)),
        "longitude": parse_double(field(fields, 3)),
        "location_id": field(fields, 4),
        "time_spent": parse_int(field(fields, 5)),
    }


def content_lines(dump: DataFrame) -> DataFrame:
    """Export lines without the file header and blank lines."""
    split = with_fields(dump)
    return split.where(~is_file_header(F.col("line_number"), F.col("_fields"))
                       & ~is_blank(F.col("_text")))


def read_checkin_csv(dump: DataFrame) -> DataFrame:
    """Typed check-ins of export lines, one row per content line."""
    typed = typed_csv_fields(F.col("_fields"))
    return content_lines(dump).select(
        "file_path", "line_number", *[c.alias(n) for n, c in typed.items()])


def validate_csv(dump: DataFrame) -> DataFrame:
    """Content lines with a rejection reason (null for a line that passes).

    The checks are those of the strict message parser plus the check-in
    time, in field order.
    """
    typed = typed_csv_fields(F.col("_fields"))
    return content_lines(dump).select(
        "file_path", "line_number", "line",
        *[c.alias(n) for n, c in typed.items()],
        strict_reason(F.col("_fields"), check_time=True).alias("reason"))


def valid_csv(dump: DataFrame) -> DataFrame:
    """Content lines that pass validation, typed.

    The checks run once, in the filter; a line that passed them casts
    directly (filtering the output of ``validate_csv`` would evaluate the
    checks again for the values).
    """
    fields = F.col("_fields")
    return content_lines(dump).where(strict_reason(fields, check_time=True).isNull()).select(
        "file_path", "line_number",
        field(fields, 0).try_cast("bigint").alias("user_id"),
        field(fields, 1).try_cast("timestamp").alias("check_in_time"),
        field(fields, 2).try_cast("double").alias("latitude"),
        field(fields, 3).try_cast("double").alias("longitude"),
        field(fields, 4).alias("location_id"),
        field(fields, 5).try_cast("int").alias("time_spent"))


def replay_payload(dump: DataFrame) -> DataFrame:
    """Each export line re-joined with single commas, quotes removed."""
    split = with_fields(dump)
    return split.select("file_path", "line_number",
                        F.array_join(F.col("_fields"), ",").alias("payload"))


def stamped_payload(dump: DataFrame, clock: Column | None = None) -> DataFrame:
    """Replay payloads with the send time appended as a seventh field."""
    clock = clock if clock is not None else F.current_timestamp()
    return replay_payload(dump).select(
        "file_path", "line_number", "payload", clock.alias("stamp"),
        F.concat(F.col("payload"), F.lit(","), format_send_time(clock)).alias("value"))
