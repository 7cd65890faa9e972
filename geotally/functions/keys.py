"""Composite labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_user_key(location: Column, user: Column) -> Column:
    """``<location>-<user>``: the key of the per-user visit table.

    Null when the location is null.  A negative user id keeps its sign, so
    ``ab`` and ``-17`` give ``ab--17``.
    """
    return F.concat(location, F.lit("-"), user.cast("string"))
