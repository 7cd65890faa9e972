"""Strict text-to-number conversion.

Spark's casts accept more than a check-in feed should: ``NaN`` and
``Infinity`` become doubles, and a cast is not told which integer width the
field has.  Each helper first validates the text with a regular expression (a match
test, no extraction), then casts the text itself with ``try_cast``, which
trims surrounding white space and yields null for a value out of range
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_long(text: Column) -> Column:
    """Text to a 64-bit integer; null when it is not one or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Text to a 32-bit integer; null when it is not one or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal text to a double; null for other text and for overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)
