"""Schemas and column orders shared by all jobs."""

from pyspark.sql import types as T

# Payload fields of a trade tick, in the order the feed sends them.
TICK_FIELDS = (
    "symbol", "type", "exchange", "market", "price", "size", "bid", "ask",
    "volume", "isContinuous", "time", "serial", "id", "channel",
)

# Types used to read a tick payload. `time` is read as text so that both a
# bare and a quoted epoch-microsecond number survive; it becomes a timestamp
# in `functions.time.event_time_from_micros`.
TICK_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("isContinuous", T.BooleanType()),
    T.StructField("time", T.StringType()),
    T.StructField("serial", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

# Columns of a decoded tick row: payload fields plus where the record sat.
TICK_COLUMNS = TICK_FIELDS + ("partition", "offset", "broker_time")

# Keyed record layout of a Kafka source (and of its Parquet twin).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A published bar, in wire order.
BAR_COLUMNS = (
    "symbol", "vwap_price_per_sec", "volume_till_now", "size_per_sec",
    "last_data_time", "isContinuous", "start", "end", "current_time",
)

# Types used to read a published bar back from its JSON text. Times are read
# as text and parsed as ISO-8601 afterwards.
BAR_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("vwap_price_per_sec", T.DoubleType()),
    T.StructField("volume_till_now", T.LongType()),
    T.StructField("size_per_sec", T.LongType()),
    T.StructField("last_data_time", T.StringType()),
    T.StructField("isContinuous", T.BooleanType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("current_time", T.StringType()),
])

# A landed feed frame.
FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

# Top level of a feed frame; `data` stays JSON text so unknown payload
# fields survive unchanged.
FRAME_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("id", T.StringType()),
])

SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
