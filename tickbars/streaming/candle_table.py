"""A candle table kept up to date by merging deliveries of trade records.

Late records are merged, never dropped: the table stores each candle with the
order keys of its open and close trades, so a new delivery's candles combine
exactly with the stored ones.  The table is kept by day, and a merge rewrites
only the days that the delivery touches.  Replaying a delivery leaves the table
as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import candles, records
from tickbars.streaming.versioned import read_parts, write_parts

TABLE_COLUMNS = ("currency", "window_start", "window_end", "open", "close", "max", "min")


def delivery_state(delivery: DataFrame, size: str = "1 minute", topic: str = "trades") -> DataFrame:
    """Mergeable per-symbol candles of one delivery of topic records."""
    decoded = records.decode_typed(records.on_topic(delivery, topic), keep=("partition", "offset"))
    return candles.candle_state(decoded, size, by=("currency",), tiebreak=("partition", "offset"))


def merge_delivery(spark: SparkSession, delivery: DataFrame, table: str, version: int, size: str = "1 minute") -> DataFrame:
    """Merge a delivery into ``table`` as its ``version``, which must be above those of the deliveries before.

    Candles of (currency, window) pairs the delivery touches are updated, new
    pairs inserted, all others kept.  Returns the new table's candles.
    """
    day = F.floor(F.unix_seconds("window_start") / 86_400).alias("day")
    new = delivery_state(delivery, size)
    # one row for each day, however many records there are
    touched = [str(row["day"]) for row in new.select(day).distinct().collect()]
    stored = read_parts(spark, table, new.schema, before=version, only=touched)
    merged = candles.merge_candle_state([stored, new], by=("currency",))
    write_parts(merged.select("*", day), table, version, "day")
    return read_parts(spark, table, new.schema).select(*TABLE_COLUMNS)
