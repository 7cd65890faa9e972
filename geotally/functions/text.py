"""Text handling for comma-joined check-in lines.

Two ways of cutting a line into fields exist in the feed:

* topic messages are cut at *every* comma; quotes mean nothing;
* CSV export files honour a field wrapped in double quotes, which may hold
  commas and loses its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_FIRST_FIELD = "user"
BYTE_ORDER_MARK = "\ufeff"
# A field after its comma: wrapped in quotes up to the next comma or the end,
# or else all text before the next comma.
_CSV_FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_fields(line: Column) -> Column:
    """Cut a message line at every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The index-th field (0-based); null when the line is shorter."""
    return F.get(fields, index)


def first_field(line: Column) -> Column:
    """Text before the first comma, or the whole line without one."""
    return F.substring_index(line, ",", 1)


def is_header(line: Column) -> Column:
    """True for a forwarded header line (first field exactly ``user``)."""
    return first_field(line) == F.lit(HEADER_FIRST_FIELD)


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def csv_fields(line: Column) -> Column:
    """Cut a CSV export line into fields.

    A field wrapped in double quotes may hold commas and loses the quotes;
    all other text, spaces and stray quotes included, is kept.  Lines without
    a quote (nearly all) take the plain split; the others are cut in a single
    forward pass.
    """
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1)),
        lambda p: F.when(p.startswith('"') & p.endswith('"') & (F.length(p) > 1),
                         p.substr(F.lit(2), F.length(p) - 2)).otherwise(p))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ",", -1))
