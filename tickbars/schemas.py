"""Declared schemas of the tables and wire formats the library reads and writes.

Streaming sources need a declared schema, and batch reads use the same one so
that a job sees identical types whichever way its input arrives.
"""

from pyspark.sql import types as T

# Kafka source columns; archived topics keep the same layout in Parquet.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]

# Raw text frames from the trade feed, one JSON document per row.
FEED_FRAME = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed trade history, one row per trade.
TICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# Reference list of instruments the feed knows.
INSTRUMENT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("subscribed", T.BooleanType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

# A normalised trade as it travels on the wire, fields in wire order.
WIRE_TRADE_FIELDS = ("price", "currency", "ts", "volume")

# Wire trade with every field read as text (the relay's view).
WIRE_TRADE_STRINGS = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_TRADE_FIELDS])

# Archive of relayed records, each with the position of the record it came from.
RELAY_COPY = T.StructType(
    [
        T.StructField("relay_id", T.LongType()),
        T.StructField("relayed_at", T.TimestampType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Records made from feed frames, each with its frame's id and its position there.
PUBLISHED_TRADE = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "published_trades": PUBLISHED_TRADE,
    "relay_copies": RELAY_COPY,
    "topic_records": TOPIC_RECORD,
    "feed_frames": FEED_FRAME,
    "ticks": TICK,
    "instruments": INSTRUMENT,
}
