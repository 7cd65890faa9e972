"""Parsing and rendering of the feed's two clocks.

``check_in_time`` is ISO text with millisecond fraction and a zone:
``2026-01-01T03:00:00.250+02:00``.  The producer's send time is zone-less
UTC text with up to six fraction digits: ``2026-05-04 08:00:19.793224``.
Both parsers validate the layout with a regular expression first (the exact
number of fraction digits, the zone form), then convert with Spark's
string-to-timestamp cast, a hand-written ISO parser that checks the
calendar (month 13, February 30, hour 24) and is faster than a pattern
formatter.  Check-in times carry their zone; send times are read with an
explicit UTC suffix, so the results are instants independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional '.' with exactly three digits, then 'Z' or
# an offset +HH:mm / -HH:mm.
CHECK_IN_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z")

# yyyy-MM-dd HH:mm:ss with an optional '.' and one to six digits, no zone.
INGEST_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z")

# Output layouts: check-in time as the feed writes it, send time always
# with six fraction digits.
CHECK_IN_TIME_OUT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SEND_TIME_OUT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_check_in_time(text: Column) -> Column:
    """ISO check-in text to a timestamp; null for any other layout."""
    return F.when(text.rlike(CHECK_IN_TIME_PATTERN), text.try_cast("timestamp"))


def parse_ingest_time(text: Column) -> Column:
    """Zone-less send-time text, read as UTC; null for any other layout."""
    utc = F.concat(text, F.lit("Z"))
    return F.when(text.rlike(INGEST_TIME_PATTERN), utc.try_cast("timestamp"))


def format_check_in_time(ts: Column) -> Column:
    """Render as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session zone must be UTC)."""
    return F.date_format(ts, CHECK_IN_TIME_OUT)


def format_send_time(ts: Column) -> Column:
    """Render as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (session zone must be UTC)."""
    return F.date_format(ts, SEND_TIME_OUT)


def epoch_nanos(ts: Column) -> Column:
    """Nanoseconds since the epoch, as a long."""
    return F.unix_micros(ts) * F.lit(1000)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond detail."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
