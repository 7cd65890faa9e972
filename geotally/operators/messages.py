"""From topic records to typed check-ins, and back.

Parsing is split into small steps so each job can pick what it needs:
decode the payload, drop forwarded header lines, then either parse
leniently (every field may be null) or strictly (a line is good or carries
a rejection reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.lines import encode_checkin_line
from geotally.functions.numbers import parse_double, parse_int, parse_long
from geotally.functions.text import decode_utf8, field, is_header, split_fields
from geotally.functions.times import (format_send_time, parse_check_in_time,
                                      parse_ingest_time)

# Rejection reasons of the strict parser, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_USER = "bad_user"
BAD_CHECK_IN_TIME = "bad_check_in_time"
BAD_LATITUDE = "bad_latitude"
BAD_LONGITUDE = "bad_longitude"
BAD_TIME_SPENT = "bad_time_spent"
# The reasons of a six-field message line, in check order.
STRICT_REASONS = [TOO_FEW_FIELDS, BAD_USER, BAD_LATITUDE, BAD_LONGITUDE, BAD_TIME_SPENT]


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records to text lines with their position and broker time."""
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("broker_time"),
        decode_utf8(F.col("value")).alias("line"),
    )


def drop_header_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines whose first field is exactly ``user``, wherever they are."""
    return lines.where(~is_header(F.col(line_col)))


def typed_fields(fields: Column) -> dict[str, Column]:
    """Lenient typing of the seven positional fields of a message line."""
    return {
        "user_id": parse_long(field(fields, 0)),
        "check_in_time": parse_check_in_time(field(fields, 1)),
        "latitude": parse_double(field(fields, 2)),
        "longitude": parse_double(field(fields, 3)),
        "location_id": field(fields, 4),
        "time_spent": parse_int(field(fields, 5)),
        "time_stamp": parse_ingest_time(field(fields, 6)),
    }


def parse_lenient(lines: DataFrame, keep: list[str] | None = None,
                  line_col: str = "line") -> DataFrame:
    """Split each line at every comma into seven typed check-in columns.

    A field that is missing or does not convert is null; the parse never
    fails.  ``keep`` names input columns carried in front of the result.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    typed = typed_fields(split_fields(F.col(line_col)))
    return lines.select(*keep, *[c.alias(n) for n, c in typed.items()])


def strict_reason(fields: Column, check_time: bool = False) -> Column:
    """The first failed check of a six-field line, or null when it is good.

    Checks run in field order; with ``check_time`` the check-in time is
    validated as well (right after the user).
    """
    checks: list[tuple[Column, str]] = [
        (F.size(fields) < 6, TOO_FEW_FIELDS),
        (parse_long(field(fields, 0)).isNull(), BAD_USER),
    ]
    if check_time:
        checks.append((parse_check_in_time(field(fields, 1)).isNull(), BAD_CHECK_IN_TIME))
    checks += [
        (parse_double(field(fields, 2)).isNull(), BAD_LATITUDE),
        (parse_double(field(fields, 3)).isNull(), BAD_LONGITUDE),
        (parse_int(field(fields, 5)).isNull(), BAD_TIME_SPENT),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for condition, name in checks[1:]:
        reason = reason.when(condition, F.lit(name))
    return reason


def parse_strict(lines: DataFrame, keep: list[str] | None = None,
                 on_error: str = "reject", line_col: str = "line") -> DataFrame:
    """Validate six-field lines; good lines get typed values, bad ones a reason.

    ``on_error="reject"`` keeps bad lines with their reason (and null
    values) so one bad line never stops a job; ``on_error="fail"`` raises
    on the first bad line instead.  The check-in time stays text.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    fields = split_fields(F.col(line_col))
    reason = strict_reason(fields)
    if on_error == "fail":
        reason = F.when(reason.isNotNull(), F.raise_error(
            F.concat(F.lit("malformed check-in line ("), reason, F.lit("): "),
                     F.col(line_col))))
    good = reason.isNull()
    values = {
        "user_id": parse_long(field(fields, 0)),
        "check_in_time": field(fields, 1),
        "latitude": parse_double(field(fields, 2)),
        "longitude": parse_double(field(fields, 3)),
        "location_id": field(fields, 4),
        "time_spent": parse_int(field(fields, 5)),
    }
    return (lines.select(*keep, reason.alias("reason"),
                         *[F.when(good, c).alias(n) for n, c in values.items()])
            .select(*keep, *values.keys(), "reason"))


def valid_lines(lines: DataFrame, keep: list[str] | None = None,
                line_col: str = "line") -> DataFrame:
    """The lines the strict parser accepts, typed, without a reason column.

    Validity is checked once, in the filter; a line that passed it casts
    directly, so the checks are not evaluated a second time for the values
    (as they would be when filtering the output of ``parse_strict``).
    """
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    fields = split_fields(F.col(line_col))
    return lines.where(strict_reason(fields).isNull()).select(
        *keep,
        field(fields, 0).try_cast("bigint").alias("user_id"),
        field(fields, 1).alias("check_in_time"),
        field(fields, 2).try_cast("double").alias("latitude"),
        field(fields, 3).try_cast("double").alias("longitude"),
        field(fields, 4).alias("location_id"),
        field(fields, 5).try_cast("int").alias("time_spent"))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Lines the strict parser accepted."""
    return parsed.where(F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The side output of the strict parser: lines with a reason."""
    return parsed.where(F.col("reason").isNotNull())


def cast_numbers(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Numeric fields of message lines as typed numbers (null when not one)."""
    fields = split_fields(F.col(line_col))
    return lines.select(
        *keep,
        parse_long(field(fields, 0)).alias("user_id"),
        parse_double(field(fields, 2)).alias("latitude"),
        parse_double(field(fields, 3)).alias("longitude"),
        parse_int(field(fields, 5)).alias("time_spent"),
    )


def encode_checkins(checkins: DataFrame) -> DataFrame:
    """Typed check-ins to six-field lines (null for a location with a comma)."""
    return checkins.select(encode_checkin_line(
        F.col("user_id"), F.col("check_in_time"), F.col("latitude"),
        F.col("longitude"), F.col("location_id"), F.col("time_spent")).alias("line"))


def stamp_ingest_time(checkins: DataFrame, clock: Column | None = None) -> DataFrame:
    """Six-field lines with the send time appended as a seventh field.

    ``clock`` defaults to the current time; pass a column (such as the
    row's ``time_stamp``) to replay a recorded clock.
    """
    clock = clock if clock is not None else F.current_timestamp()
    line = encode_checkin_line(
        F.col("user_id"), F.col("check_in_time"), F.col("latitude"),
        F.col("longitude"), F.col("location_id"), F.col("time_spent"))
    return checkins.select(F.concat(line, F.lit(","), format_send_time(clock)).alias("line"))


def to_messages(checkins: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 messages of the plain topic; refused rows are left out."""
    encoded = encode_checkins(checkins)
    return (encoded.where(F.col("line").isNotNull())
            .select(F.lit(None).cast("binary").alias("key"),
                    F.encode(F.col("line"), "UTF-8").alias("value")))


def refused_rows(checkins: DataFrame) -> DataFrame:
    """Rows that cannot be sent unquoted: their location holds a comma."""
    return checkins.where(F.col("location_id").contains(","))


def visit_pairs(checkins: DataFrame, key: str = "location_id") -> DataFrame:
    """Each check-in as ``(key, 1)``: the input of visit counting."""
    return checkins.select(key, F.lit(1).alias("visits"))
