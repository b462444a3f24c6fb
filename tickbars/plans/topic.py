"""Reports over the topic archive (``topic_records``).

A record is identified by (topic, partition, offset) and its re-landed copies
agree in every column.  Per-record outputs decode first (map side) and then
drop copies with ``distinct`` over their own, smaller, columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import candles, records, stats, topic_log
from tickbars.sinks.writers import staged_table, write_table
from tickbars.sources.tables import read_table
from tickbars.workspace import new_run_dir

# Retention policy applied by the archive clean-up reports.
RETENTION_AS_OF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
RETENTION_MS = 172_800_000  # two days
# Largest lead of event time over publish time a producer clock may have.
CLOCK_ALLOWANCE_SECONDS = 60


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """The archive, optionally one topic."""
    return records.on_topic(read_table(spark, data_dir, "topic_records"), topic)


def value_utf8_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text, flagged when the bytes are not valid UTF-8."""
    return records.value_utf8(_records(spark, data_dir)).distinct()


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded as a typed wire trade (double prices), with its position."""
    return records.decode_typed(_records(spark, data_dir)).distinct()


def decode_typed_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades-topic records decoded with 32-bit float price and volume."""
    return records.decode_typed(_records(spark, data_dir, "trades"), keep=("partition", "offset"), numeric="float", text_times=True).distinct()


def decode_typed_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded as a typed wire trade, accepting numbers quoted as text."""
    return records.decode_typed(_records(spark, data_dir), coerce=True, text_times=True).distinct()


def decode_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded with all four wire fields as text."""
    return records.decode_strings(_records(spark, data_dir)).distinct()


def decode_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value as schemaless JSON (VARIANT)."""
    unique = _records(spark, data_dir).select("topic", "partition", "offset", "value").distinct()
    return records.decode_variant(unique)


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with re-landed copies removed."""
    return _records(spark, data_dir).distinct()


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records whose key is not exactly the symbol inside their payload."""
    d = records.decode_typed(_records(spark, data_dir, "trades"), keep=("partition", "offset", "key"))
    d = d.select("partition", "offset", records.key_text(F.col("key")).alias("key_text"), "currency")
    same = F.col("key_text").isNotNull() & F.col("currency").isNotNull() & (F.col("key_text") == F.col("currency"))
    return d.where(~same).distinct()


def future_ts_guard_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write trade records whose event time runs over a minute ahead of their publish time to ``out``."""
    d = records.decode_typed(_records(spark, data_dir, "trades"), keep=("partition", "offset", "timestamp"))
    flagged = records.ahead_of_publish(d, CLOCK_ALLOWANCE_SECONDS)
    write_table(flagged.select("partition", "offset", "ts", "timestamp", "ahead_ms").distinct(), out)
    return spark.read.parquet(out)


def future_ts_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of records with implausibly early publish times for their event time."""
    return future_ts_guard_table(spark, data_dir, new_run_dir(spark, "future_ts_guard"))


def decode_quarantine_tables(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate trade records into one table partitioned by outcome.

    ``out/outcome=good`` holds decoded trades and ``out/outcome=quarantine``
    the records that cannot give one, with a reason.  One pass writes both, so
    every record lands in exactly one of them.
    """
    v = records.validate(_records(spark, data_dir, "trades")).distinct()
    outcome = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    v.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    table = spark.read.parquet(out)
    good = table.where(F.col("outcome") == "good").select("partition", "offset", "timestamp", "ts", "price", "currency", "volume")
    quarantine = table.where(F.col("outcome") == "quarantine").select("partition", "offset", "timestamp", "reason", "text")
    return good, quarantine


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of trade records that cannot give a usable trade."""
    return decode_quarantine_tables(spark, data_dir, new_run_dir(spark, "decode_quarantine"))[1]


def last_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last trade of every live symbol from the compacted latest-trade topic."""
    live = topic_log.compact(_records(spark, data_dir, "last_trade"))
    d = records.decode_typed(live, keep=("partition", "key", "offset", "timestamp"))
    return d.select(
        "partition", records.key_text(F.col("key")).alias("symbol"), "offset", "timestamp", "ts", "price", "volume"
    )


def _trade_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = records.decode_typed(_records(spark, data_dir, "trades"), keep=("partition", "offset", "timestamp"))
    d = d.where(F.col("ts").isNotNull() & F.col("currency").isNotNull())
    return d.select("partition", "offset", "currency", records.publish_lag_ms().alias("lag_ms")).distinct()


def publish_lag_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: records, records later than the 10 s watermark allows, and lag range and mean."""
    return stats.lag_summary(_trade_lags(spark, data_dir), ("currency",), F.col("lag_ms"), "records")


def publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: record count and approximate median, 95th and 99th percentile lag."""
    return stats.approx_quantiles(
        _trade_lags(spark, data_dir), ("currency",), F.col("lag_ms"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, "records"
    )


def records_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second per-symbol candles from the trades topic, every record counted."""
    d = records.decode_typed(_records(spark, data_dir, "trades"), keep=("partition", "offset"))
    return candles.ohlc(d, "5 seconds", by=("currency",), tiebreak=("partition", "offset"))


def relay_coerce_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second per-symbol candles from the relay topic, its quoted numbers read as doubles."""
    d = records.decode_typed(_records(spark, data_dir, "trades_relay"), keep=("partition", "offset"), coerce=True, text_times=True)
    return candles.ohlc(d, "5 seconds", by=("currency",), tiebreak=("partition", "offset"))


def log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive compacted to the latest live record per key and partition."""
    return topic_log.compact(_records(spark, data_dir))


def log_retain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published within two days before the retention instant."""
    return topic_log.retain(_records(spark, data_dir), RETENTION_AS_OF, RETENTION_MS).distinct()


def log_compact_retain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compaction, then retention of the surviving records."""
    return topic_log.retain(topic_log.compact(_records(spark, data_dir)), RETENTION_AS_OF, RETENTION_MS)


def offset_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets and repeated rows."""
    return topic_log.offset_coverage(_records(spark, data_dir))


def topic_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per record key and topic, with the key's share of the topic's records.

    Shows hot keys before they unbalance a shuffle keyed by symbol.  Copies of
    a record count once; NULL keys form their own row.  The archive is read
    once: distinct offsets are counted per (topic, partition, key) and rolled up
    per key; the topics' totals are summed from that and joined back.
    """
    per_partition = _records(spark, data_dir).groupBy("topic", "partition", "key").agg(
        F.count_distinct("offset").alias("_n")
    )
    per_key = per_partition.groupBy("topic", "key").agg(
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("partitions")
    )
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return per_key.join(totals, "topic").select(
        "topic",
        "key",
        records.key_text(F.col("key")).alias("key_text"),
        "records",
        "partitions",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second candles that a continuous stream gets wrong because its 10 s watermark drops late records, and the right ones."""
    position = ("partition", "offset")
    d = records.decode_typed(_records(spark, data_dir, "trades"), keep=(*position, "timestamp"), numeric="float", text_times=True)
    on_time = records.within_clock_allowance(d, CLOCK_ALLOWANCE_SECONDS).select(*position, "timestamp", "ts", "price").distinct()
    return candles.late_row_effects(staged_table(on_time, "watermark_loss"), tiebreak=position)
