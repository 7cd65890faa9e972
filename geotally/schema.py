"""Record layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven typed check-in columns, in feed order.
CHECKIN_COLUMNS = ["user_id", "check_in_time", "latitude", "longitude",
                   "location_id", "time_spent", "time_stamp"]

CHECKIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("check_in_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("time_spent", T.IntegerType()),
    T.StructField("time_stamp", T.TimestampType()),
])

# A topic record as a broker delivers it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# A record of the relay feed; a message sent again keeps its ``send_id``.
RELAY_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("send_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Topics of the check-in feed: six fields plus the producer's send time,
# six fields, and raw CSV export lines.
STAMPED_TOPIC = "checkins-stamped"
PLAIN_TOPIC = "checkins-plain"
DUMP_TOPIC = "checkins-dump"

# The location id that means "no location".
MISSING_LOCATION = "0"

# Window length and slide used by every job unless told otherwise.
WINDOW = "10 seconds"
