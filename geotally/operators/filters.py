"""Row filters of the check-in feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.schema import MISSING_LOCATION


def drop_missing_location(checkins: DataFrame, col: str = "location_id") -> DataFrame:
    """Drop check-ins without a location: null or exactly ``"0"``.

    The empty string, ``" 0"`` and ``"00"`` are ordinary ids and stay.
    """
    loc = F.col(col)
    return checkins.where(loc.isNotNull() & (loc != F.lit(MISSING_LOCATION)))
