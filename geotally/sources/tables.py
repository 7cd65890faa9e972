"""Typed check-in tables, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.schema import CHECKIN_SCHEMA
from geotally.sources.topic import _parquet_source


def stream_checkins(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A typed check-in table (file or folder of Parquet) as a stream."""
    reader = spark.readStream.schema(CHECKIN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _parquet_source(reader, path)
