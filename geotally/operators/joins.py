"""Joins against lookup tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from geotally.session import checkpoint_root


def lookup_table(table: DataFrame) -> DataFrame:
    """Write a lookup table once, to the checkpoint folder, and read it back.

    A lost executor does not recompute it, and the planner sees its real size:
    it broadcasts the table below ``spark.sql.autoBroadcastJoinThreshold`` and
    joins by shuffle above it.
    """
    path = f"{checkpoint_root(table.sparkSession)}/lookup-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
