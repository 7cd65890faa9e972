"""Consumer positions and paced reading of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.joins import lookup_table


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each consumer's position per (topic, partition): its latest commit.

    Latest is the largest ``committed_at``, ties by the larger offset;
    repeated commit rows change nothing.
    """
    return (commits.groupBy("consumer", "topic", "partition")
            .agg(F.max_by("next_offset", F.struct("committed_at", "next_offset"))
                 .alias("committed_offset")))


def resume_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each consumer restarts per partition and how much is left.

    Partition extents come from one aggregate over the records; the records
    are then matched against the (consumer, topic, partition) starts, a
    table whose size is the number of consumers times partitions.
    """
    extents = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"))
    consumers = commits.select("consumer", "topic").distinct()
    positions = lookup_table(
        consumers.join(extents, "topic")
        .join(latest_commits(commits), ["consumer", "topic", "partition"], "left")
        .withColumn("start_offset", F.coalesce("committed_offset", "first_offset")))
    # Count pending records per start.  Each (topic, partition) has one
    # start per consumer, so this join multiplies rows by the number of
    # consumers of that topic, a small constant, and aggregates at once.
    pending = (records.select("topic", "partition", "offset")
               .join(positions.select("consumer", "topic", "partition", "start_offset"),
                     ["topic", "partition"])
               .where(F.col("offset") >= F.col("start_offset"))
               .groupBy("consumer", "topic", "partition")
               .agg(F.count(F.lit(1)).alias("pending")))
    return (positions.join(pending, ["consumer", "topic", "partition"], "left")
            .select("consumer", "topic", "partition", "committed_offset", "start_offset",
                    "end_offset", F.coalesce("pending", F.lit(0)).alias("pending")))


def commit_lag(commits: DataFrame, records: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """How many records each commit left unread, and how long the oldest had waited.

    Unread are the records of the commit's partition from ``next_offset`` on
    that had arrived by ``committed_at``.  Chunks of ``chunk`` offsets that
    were unread as a whole count by their totals; single records are only
    compared in chunks that the commit's position or time cuts.
    """
    key = ["consumer", "topic", "partition", "committed_at", "next_offset"]
    commits = commits.select(*key).distinct()
    records = records.select("topic", "partition", "offset", "timestamp",
                             F.floor(F.col("offset") / chunk).alias("chunk"))
    chunks = records.groupBy("topic", "partition", "chunk").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("unread"),
        F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest"))
    reached = commits.join(chunks, ["topic", "partition"]).where(
        (F.col("last") >= F.col("next_offset")) & (F.col("oldest") <= F.col("committed_at")))
    whole = (F.col("first") >= F.col("next_offset")) & (F.col("newest") <= F.col("committed_at"))
    single = (reached.where(~whole).select(*key, "chunk")
              .join(records, ["topic", "partition", "chunk"])
              .where((F.col("offset") >= F.col("next_offset")) & (F.col("timestamp") <= F.col("committed_at")))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("unread"), F.min("timestamp").alias("oldest")))
    unread = (reached.where(whole).select(*key, "unread", "oldest").unionByName(single)
              .groupBy(*key).agg(F.sum("unread").alias("unread"), F.min("oldest").alias("oldest")))
    waited = (F.unix_micros("committed_at") - F.unix_micros("oldest")) / 1e6
    return commits.join(unread, key, "left").select(
        *key, F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
        F.coalesce(waited, F.lit(0.0)).alias("behind_seconds"))


def record_index(records: DataFrame, keys: list[str], order_col: str = "offset",
                 chunk: int = 1 << 20) -> DataFrame:
    """Number records 0, 1, 2, ... in (``keys``, ``order_col``) order.

    A global ``row_number`` would pull every record into one task.  Instead
    offsets are cut into chunks of ``chunk`` consecutive values: the
    per-chunk counts (a small table) give each chunk's first index through a
    running sum, and records are numbered within their chunk, so no task
    holds more than one chunk of one partition.  Offsets must be unique
    within ``keys``.
    """
    with_chunk = records.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
    sizes = with_chunk.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(*keys, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    return (with_chunk.join(bases.select(*keys, "_chunk", "_base"), [*keys, "_chunk"])
            .withColumn("record_index",
                        F.col("_base") + F.row_number().over(within) - 1)
            .drop("_chunk", "_base"))


def paced_batches(records: DataFrame, max_per_batch: int) -> DataFrame:
    """Assign records to micro-batches of at most ``max_per_batch``.

    Records are taken in (topic, partition, offset) order, so within a
    partition the batch never falls as the offset rises, every batch but
    the last is full, and batch ids run 0, 1, 2, ... without gaps.
    """
    if max_per_batch < 1:
        raise ValueError("max_per_batch must be at least 1")
    indexed = record_index(records.select("topic", "partition", "offset"),
                           ["topic", "partition"])
    return indexed.select("topic", "partition", "offset",
                          F.floor(F.col("record_index") / max_per_batch)
                          .cast("bigint").alias("batch_id"))
