"""Publishing messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(messages: DataFrame, topic: str, *, servers: str | None = None,
                path: str | None = None, order: list[str] | None = None) -> None:
    """Publish ``key, value`` rows as messages of ``topic``.

    With ``servers`` the rows go to a broker through Spark's Kafka sink;
    otherwise they are appended to a Parquet table of topic records at
    ``path``, stamped with the append time.  ``order`` deals the rows to
    tasks in ranges and sorts them, so large files are spread too.

    In the table each writing task is a partition.  Offsets start from the
    append time, 16 for each microsecond, so those of a later append are
    larger without reading what is there.
    """
    out = messages
    if order:
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    if servers:
        (out.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    now = F.current_timestamp()
    # the task number is in the upper bits, the row number within the task in the lower 33
    place = out.select("key", "value", F.monotonically_increasing_id().alias("place"))
    (place.select(F.lit(topic).alias("topic"), F.shiftright("place", 33).cast("int").alias("partition"),
                  (F.unix_micros(now) * 16 + F.col("place").bitwiseAND((1 << 33) - 1)).alias("offset"),
                  now.alias("timestamp"), F.lit(0).alias("timestampType"), "key", "value")
     .write.mode("append").parquet(path))
