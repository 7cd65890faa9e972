"""Encoding check-ins as text: message lines and time-series points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotally.functions.times import epoch_nanos, format_check_in_time


def _text(value: Column) -> Column:
    # a null value becomes an empty field
    return F.coalesce(value.cast("string"), F.lit(""))


def encode_checkin_line(user_id: Column, check_in_time: Column, latitude: Column,
                        longitude: Column, location_id: Column,
                        time_spent: Column) -> Column:
    """The six-field message line of a typed check-in.

    Fields are joined by single commas without quoting, a null value is an
    empty field, and doubles use their shortest round-trip text.  A location
    holding a comma would shift the fields after it, so such a row gets a
    null line (it is refused rather than corrupted).
    """
    line = F.concat_ws(
        ",",
        _text(user_id),
        F.coalesce(format_check_in_time(check_in_time), F.lit("")),
        _text(latitude),
        _text(longitude),
        F.coalesce(location_id, F.lit("")),
        _text(time_spent),
    )
    return F.when(~F.coalesce(location_id.contains(","), F.lit(False)), line)


def escape_tag(value: Column) -> Column:
    """Line-protocol tag value: a backslash before each comma, space or '='.

    Literal replacements (no regular expression); the inserted backslashes
    are not themselves replaced.
    """
    for ch in (",", " ", "="):
        value = F.replace(value, F.lit(ch), F.lit("\\" + ch))
    return value


def fixed6(value: Column) -> Column:
    """A number with exactly six digits after the decimal point.

    Rendered through ``decimal(18,6)``: twelve integer digits hold any
    value derived from 32-bit integers, and at that precision Spark keeps
    decimals in a long, which is several times cheaper than wide decimals.
    """
    return value.cast("decimal(18,6)").cast("string")


def integer_field(value: Column) -> Column:
    """An integer field value: decimal digits and the ``i`` suffix."""
    return F.concat(value.cast("bigint").cast("string"), F.lit("i"))


def point_line(measurement: str, tags: list[tuple[str, Column]],
               fields: list[tuple[str, Column]], time: Column,
               integer_fields: tuple[str, ...] = ()) -> Column:
    """One line-protocol point.

    Tags that are null or empty are left out; fields that are null are left
    out; a point without any field is null (it is not written).  Float
    field values have six decimals, fields named in ``integer_fields`` are
    integers; the time is in epoch nanoseconds.
    """
    tag_parts = [
        F.when(F.coalesce(v.cast("string"), F.lit("")) != "",
               F.concat(F.lit(f"{name}="), escape_tag(v.cast("string"))))
        for name, v in tags
    ]
    field_parts = [
        F.when(v.isNotNull(), F.concat(
            F.lit(f"{name}="),
            integer_field(v) if name in integer_fields else fixed6(v)))
        for name, v in fields
    ]
    field_text = F.concat_ws(",", *field_parts)
    has_field = F.lit(False)
    for _, v in fields:
        has_field = has_field | v.isNotNull()
    line = F.concat(
        F.concat_ws(",", F.lit(measurement), *tag_parts),
        F.lit(" "), field_text,
        F.lit(" "), epoch_nanos(time).cast("string"),
    )
    return F.when(has_field, line)
