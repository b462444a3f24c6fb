"""Reports and jobs over landed feed frames (``feed_frames``).

Rows with the same ``frame_id`` are copies of one frame.  Normalisation is a
narrow, per-frame transform, so these jobs parse and normalise on the map side
and drop copies afterwards with ``distinct`` over the (smaller) normalised
columns; candle outputs need no de-duplication at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions.timefmt import utc_date
from tickbars.operators import candles, feed, records, stats, symbols
from tickbars.operators.running import with_running_max
from tickbars.sinks.writers import staged_table, write_jsonl, write_table
from tickbars.sources.tables import read_table
from tickbars.workspace import new_run_dir

NORMALIZED = ("frame_id", "pos", "price", "currency", "ts", "volume")


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_frames")


def frames_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that are JSON objects with a data array."""
    return feed.trade_frames(_frames(spark, data_dir)).distinct()


def frames_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data element of each trade frame, with its JSON text."""
    return feed.flatten(_frames(spark, data_dir)).distinct()


def normalize_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed trades normalised with defaults for absent keys, cut at each frame's first bad element."""
    return feed.normalize(_frames(spark, data_dir), strict=False).select(*NORMALIZED).distinct()


def normalize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed trades normalised with every key required, cut at each frame's first bad element."""
    return feed.normalize(_frames(spark, data_dir), strict=True).select(*NORMALIZED).distinct()


def frame_rejects_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames rejected by lenient normalisation, with the first bad position."""
    return feed.rejects(_frames(spark, data_dir), strict=False).distinct()


def frame_rejects_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames rejected by strict normalisation, with the first bad position."""
    return feed.rejects(_frames(spark, data_dir), strict=True).distinct()


def epoch_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element's integer epoch-millisecond time as UTC text with whole seconds."""
    return feed.element_times(_frames(spark, data_dir)).distinct()


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: frames, trade frames, normalised trades, whole-frame and element rejects."""
    per_frame = feed.frame_health(_frames(spark, data_dir)).distinct()
    return (
        per_frame.withColumn("day", utc_date(F.col("received_at")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(F.col("trade_frame"), F.lit(1))).alias("trade_frames"),
            F.sum("trades").cast("bigint").alias("trades"),
            F.count(F.when(F.col("whole_reject"), F.lit(1))).alias("whole_rejects"),
            F.count(F.when(F.col("element_reject"), F.lit(1))).alias("element_rejects"),
        )
    )


def _delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = feed.normalize(_frames(spark, data_dir), strict=False, extra=("received_at",))
    return trades.select(
        "frame_id", "pos", "currency", (F.unix_millis(F.col("received_at")) - F.col("t_ms")).alias("lag_ms")
    ).distinct()


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: delay between each trade's own time and its frame's arrival."""
    return stats.lag_summary(_delivery_lags(spark, data_dir), ("currency",), F.col("lag_ms"), "trades")


def frame_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trade count and approximate median, 95th and 99th percentile arrival delay."""
    return stats.approx_quantiles(
        _delivery_lags(spark, data_dir), ("currency",), F.col("lag_ms"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, "trades"
    )


def frames_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second per-symbol candles straight from raw frames, with each window's open time."""
    trades = feed.normalize(_frames(spark, data_dir), strict=False)
    trades = trades.withColumn("event_time", feed.trade_event_time(F.col("t_ms")))
    out = candles.ohlc(
        trades, "5 seconds", by=("currency",), ts="event_time", tiebreak=("frame_id", "pos"), open_time=True
    )
    return out.select("currency", "window_start", "window_end", "open_time", "open", "close", "max", "min")


def subscribed_feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised feed trades of the subscribed instruments only."""
    trades = feed.normalize(_frames(spark, data_dir), strict=False).select(*NORMALIZED)
    subscribed = symbols.subscribed_symbols(read_table(spark, data_dir, "instruments"))
    return symbols.keep_symbols(trades, subscribed).distinct()


def feed_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received feed trade beside the last price that its symbol was published at by then, and the ratio of the two."""
    trades = feed.normalize(_frames(spark, data_dir), strict=False, extra=("received_at",))
    trades = trades.select("frame_id", "pos", "currency", "price", F.unix_micros("received_at").alias("at")).distinct()
    published = records.decode_typed(
        records.on_topic(read_table(spark, data_dir, "topic_records"), "trades"), keep=("partition", "offset", "timestamp")
    )
    known = published.where(F.col("currency").isNotNull() & (F.col("price") > 0)).select(
        "currency",
        F.unix_micros("timestamp").alias("at"),
        F.struct("timestamp", "partition", "offset", F.col("price").alias("known_price")).alias("known"),
    )
    # copies of a record change no maximum
    both = staged_table(trades.unionByName(known, allowMissingColumns=True), "feed_price_check")
    found = with_running_max(both, "at", "known", "last", by=("currency",), inclusive=True).where("frame_id is not null")
    return found.select(
        "frame_id", "pos", "currency", "price", "last.known_price", F.col("last.timestamp").alias("known_at"),
        (F.col("price") / F.col("last.known_price")).alias("ratio"),
    )


WIRE_TRADE_TYPED = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("volume", T.DoubleType()),
    ]
)


def ingest_frames_to_jsonl_files(spark: SparkSession, frames: DataFrame, out: str) -> tuple[str, str]:
    """Strictly normalise frames into JSON-lines files at ``out/trades`` and
    quarantine rejected frames in a Parquet table at ``out/rejects``."""
    trades_path, rejects_path = f"{out}/trades", f"{out}/rejects"
    cut = feed.cut_frames(frames.distinct(), strict=True)
    cut = cut.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    cut = staged_table(cut, "cut_frames")  # parsed once; each output reads only its own columns
    write_jsonl(feed.trades(cut, strict=True).select("price", "currency", "ts", "volume"), trades_path)
    write_table(feed.rejected(cut).select("frame_id", "pos", "value"), rejects_path)
    return trades_path, rejects_path


def ingest_frames_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON lines written by strict ingestion, read back."""
    trades_path, _ = ingest_frames_to_jsonl_files(spark, _frames(spark, data_dir), new_run_dir(spark, "ingest_jsonl"))
    return spark.read.schema(WIRE_TRADE_TYPED).json(trades_path)
