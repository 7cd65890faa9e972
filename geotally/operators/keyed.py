"""Keyed result tables: what a store holds after upserts.

A keyed store (one row per key, a write replaces the row with the same
key) ends up holding each key's *latest* write.  These operators compute
that state directly with ``max_by`` per key: an aggregate Spark combines
map-side, so a hot key never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], order: Column | str,
                   values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the largest ``order``.

    ``order`` may be a struct to break ties (e.g. window, then count).
    """
    order_col = F.col(order) if isinstance(order, str) else order
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def upsert(store: DataFrame, updates: DataFrame, keys: list[str],
           values: list[str]) -> DataFrame:
    """The store after writing ``updates``: new rows replace, others stay.

    ``updates`` must already hold one row per key.  Implemented as a union
    and one aggregate (no join), so it is one shuffle and idempotent:
    merging the same updates again gives the same table.
    """
    cols = [*keys, *values]
    tagged = (store.select(*cols, F.lit(0).alias("_priority"))
              .unionByName(updates.select(*cols, F.lit(1).alias("_priority"))))
    return latest_per_key(tagged, keys, "_priority", values)
