"""Jobs on the relay feed, which repeats the stamped topic's lines without their send time.

* ``ingest_once``: a typed check-in table that counts a message once, however
  often its producer sent it;
* ``track_delays``: how much later the relay delivers each stamped record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.functions.text import decode_utf8, is_header, split_fields
from geotally.operators.history import CHECKIN
from geotally.operators.messages import typed_fields
from geotally.sinks.keyed import compact_log, read_log
from geotally.streaming.runner import start

#: micro-batches between two compactions of a job's log
COMPACT_EVERY = 100


# --- messages that count once ---------------------------------------------------

def first_deliveries(sent: DataFrame) -> DataFrame:
    """Each message's earliest record (ties: lowest partition, then lowest offset)."""
    return sent.groupBy("send_id").agg(F.min_by(F.struct(*sent.columns), "arrival").alias("first")).select("first.*")


def ingest_once(relay: DataFrame, table: str, checkpoint: str, compact_every: int = COMPACT_EVERY,
                available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch's messages to ``table``, which ``read_once`` reads.

    The table itself remembers all messages, so the stream keeps no state and a
    message may be sent again after any time.  Of a message in several
    micro-batches the earliest record counts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        line = decode_utf8(F.col("value"))
        typed = typed_fields(split_fields(F.col("line")))
        sent = batch.select("send_id", F.struct("timestamp", "partition", "offset").alias("arrival"), line.alias("line"))
        first_deliveries(sent).select(
            "send_id", "arrival", is_header(F.col("line")).alias("header"), *[typed[c].alias(c) for c in CHECKIN]
        ).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            compact_log(batch.sparkSession, table, first_deliveries)

    return start(relay.writeStream.foreachBatch(write), "relay_once", checkpoint, trigger, available_now)


def read_once(spark: SparkSession, table: str) -> DataFrame:
    """The check-ins of ``ingest_once``: one row per message, without header lines."""
    return first_deliveries(read_log(spark, table)).where("not header").select("send_id", *CHECKIN)


# --- delays ---------------------------------------------------------------------

def without_send_time(value: Column) -> Column:
    """The bytes of a stamped message up to its last comma, or all of them without one."""
    last_field = F.octet_length(F.substring_index(value.cast("string"), ",", -1))
    return F.when(last_field == F.octet_length(value), value).otherwise(
        F.substring(value, F.lit(1), F.octet_length(value) - last_field - 1))


def deliveries(stamped: DataFrame, relay: DataFrame, limit: str = "10 minutes", lateness: str = "1 minute") -> DataFrame:
    """``partition, offset, sent_at, arrived_at``: each stamped record with every relay
    record that delivers it within ``limit``, or with null.

    Works on streams and on tables.  On streams, a record is kept until the
    other feed is past its limit by ``lateness``, and then forgotten.
    """
    lines = stamped.where(~is_header(F.col("value").cast("string"))).select(
        "partition", "offset", F.col("timestamp").alias("sent_at"), without_send_time(F.col("value")).alias("line"))
    arrivals = relay.select(F.col("timestamp").alias("arrived_at"), F.col("value").alias("relayed"))
    return lines.withWatermark("sent_at", lateness).join(
        arrivals.withWatermark("arrived_at", lateness),
        F.expr(f"line = relayed and arrived_at >= sent_at and arrived_at <= sent_at + interval {limit}"),
        "left_outer").select("partition", "offset", "sent_at", "arrived_at")


def earliest_deliveries(found: DataFrame) -> DataFrame:
    return found.groupBy("partition", "offset").agg(F.min("sent_at").alias("sent_at"), F.min("arrived_at").alias("arrived_at"))


def track_delays(stamped: DataFrame, relay: DataFrame, table: str, checkpoint: str, limit: str = "10 minutes",
                 lateness: str = "1 minute", available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Write each delivery as it is found, and each missing one once its time is up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        earliest_deliveries(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_log(batch.sparkSession, table, earliest_deliveries)

    found = deliveries(stamped, relay, limit, lateness)
    return start(found.writeStream.outputMode("append").foreachBatch(write), "relay_delays", checkpoint, trigger, available_now)


def delay_report(found: DataFrame) -> DataFrame:
    """One row per stamped record: seconds to its earliest delivery, null without one."""
    seconds = (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / 1e6
    return earliest_deliveries(found).select("partition", "offset", seconds.alias("delay_seconds"))
