"""Message topics, read in batch or as a stream.

Two forms share one record layout (``topic, partition, offset, timestamp,
timestampType, key, value``):

* a live broker, through Spark's Kafka source (``servers=...``);
* a Parquet table of records (``path=...``), the form used for replays,
  archives and tests.  A streaming read of it processes new files as they
  land; ``max_files_per_trigger`` paces it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.joins import lookup_table
from geotally.schema import RELAY_SCHEMA, TOPIC_SCHEMA


def _parquet_source(reader, path: str):
    # A single Parquet file is read through a one-file glob under its folder,
    # which the streaming file source accepts.
    if path.endswith(".parquet"):
        folder = posixpath.dirname(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def read_topic(spark: SparkSession, topic: str, *, path: str | None = None,
               servers: str | None = None, positions: DataFrame | None = None) -> DataFrame:
    """All records of ``topic`` from the earliest offset, as a batch.

    ``positions`` (columns ``partition, start_offset``) resumes from
    committed positions: only records at or after them are returned; a
    partition without a position is read from its start.
    """
    if servers:
        records = (spark.read.format("kafka")
                   .option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", "earliest")
                   .load())
    else:
        records = _parquet_source(spark.read.schema(TOPIC_SCHEMA), path).where(
            F.col("topic") == topic)
    if positions is not None:
        starts = lookup_table(positions.select("partition", "start_offset"))
        records = (records.join(starts, "partition", "left")
                   .where(F.col("start_offset").isNull()
                          | (F.col("offset") >= F.col("start_offset")))
                   .drop("start_offset"))
    return records.select(*TOPIC_SCHEMA.fieldNames())


def stream_topic(spark: SparkSession, topic: str, *, path: str | None = None,
                 servers: str | None = None, starting: str = "earliest",
                 max_records_per_trigger: int | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``topic`` as a streaming DataFrame.

    With a broker, ``max_records_per_trigger`` caps each micro-batch
    (``maxOffsetsPerTrigger``).  The file form caps by files instead.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting))
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _parquet_source(reader, path).where(F.col("topic") == topic)


def stream_relay(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The relay feed's records (file or folder of Parquet) as a stream."""
    reader = spark.readStream.schema(RELAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _parquet_source(reader, path)
