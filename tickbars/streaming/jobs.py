"""Streaming jobs over topic records and feed frames.

Each job is a function of a streaming DataFrame (a Kafka topic or a folder
of archived Parquet files, with the same columns), a sink and a checkpoint
folder.  By default runs drain what has arrived and stop (``trigger`` changes that); a later run on the same
checkpoint resumes after the last committed input, with its window state,
de-duplication state and watermark intact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators import candles, feed, records
from tickbars.operators.topic_log import compact
from tickbars.schemas import TOPIC_RECORD, TOPIC_RECORD_COLUMNS
from tickbars.sinks.writers import write_topic
from tickbars.streaming.runner import RunResult, run_batches, run_rows, run_to_files
from tickbars.streaming.versioned import complete_versions

RECORD_TIEBREAK = ("partition", "offset")


def trade_candles(
    stream: DataFrame,
    topic: str = "trades",
    size: str = "5 seconds",
    by: Sequence[str] = (),
    numeric: str = "double",
    watermark: str = "10 seconds",
    clock_allowance_seconds: int | None = None,
    text_times: bool = False,
) -> DataFrame:
    """Candles from a stream of topic records, finalised by an event-time watermark.

    Values are decoded as wire trades (prices of type ``numeric``, with
    ``text_times`` only times written as text); records
    without an event time are dropped.  With ``clock_allowance_seconds``,
    records whose event time runs further ahead of their publish time are left
    out first, so one bad clock cannot move the watermark past every open
    window.  Ties in event time are broken by partition and offset.
    """
    decoded = records.decode_typed(
        records.on_topic(stream, topic), keep=("partition", "offset", "timestamp"), numeric=numeric, text_times=text_times
    )
    if clock_allowance_seconds is not None:
        decoded = records.within_clock_allowance(decoded, clock_allowance_seconds)
    return candles.ohlc(decoded, size, by=by, tiebreak=RECORD_TIEBREAK, watermark=watermark)


def run_trade_candles(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, **kwargs) -> RunResult:
    """Append each finished candle once to a Parquet sink."""
    return run_to_files(trade_candles(stream, **kwargs), sink, checkpoint, trigger=trigger)


def clock_quarantine(stream: DataFrame, topic: str = "trades", allowance_seconds: int = 60) -> DataFrame:
    """Records whose event time runs more than ``allowance_seconds`` ahead of their publish time.

    The companion of ``trade_candles(clock_allowance_seconds=...)``: the records
    the candle stream leaves out, with the lead in milliseconds.
    """
    decoded = records.decode_typed(
        records.on_topic(stream, topic), keep=("partition", "offset", "timestamp", "value")
    )
    flagged = records.ahead_of_publish(decoded, allowance_seconds)
    return flagged.select("partition", "offset", "ts", "timestamp", "ahead_ms", "value")


def run_clock_quarantine(stream: DataFrame, sink: str, checkpoint: str, **kwargs) -> RunResult:
    """Append records with implausibly early publish times to a quarantine table."""
    return run_to_files(clock_quarantine(stream, **kwargs), sink, checkpoint)


def frame_candles(frames: DataFrame, size: str = "5 seconds", watermark: str = "10 seconds") -> DataFrame:
    """Per-symbol candles from a stream of feed frames under lenient normalisation.

    Event time is each trade's time truncated to the second; ties are broken
    by frame id and element position.
    """
    trades = feed.normalize(frames, strict=False).withColumn("event_time", feed.trade_event_time(F.col("t_ms")))
    return candles.ohlc(
        trades, size, by=("currency",), ts="event_time", tiebreak=("frame_id", "pos"), watermark=watermark
    )


def relay_strings(stream: DataFrame, source_topic: str, destination_topic: str, unique: bool = True) -> DataFrame:
    """Records of ``source_topic`` re-encoded with all four wire fields as text, without a key.

    A destination equal to the source would feed every record back into the
    relay forever, so it is refused.  With ``unique``, copies of a record (same
    partition and offset) are relayed once; a live topic has none, so its relay
    needs no state.
    """
    if destination_topic == source_topic:
        raise ValueError(f"relay destination must differ from its source topic {source_topic!r}")
    source = records.on_topic(stream, source_topic)
    source = unique_records(source, "value") if unique else source
    return records.encode_unkeyed(records.decode_strings(source, keep=()))


def run_relay_to_archive(stream: DataFrame, source_topic: str, destination_topic: str, archive: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Relay into a Parquet archive of the destination topic (``key, value, topic``)."""
    out = relay_strings(stream, source_topic, destination_topic).withColumn("topic", F.lit(destination_topic))
    return run_to_files(out, archive, checkpoint, trigger=trigger)


def run_relay_to_kafka(stream: DataFrame, source_topic: str, destination_topic: str, servers: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Relay into a live Kafka topic (needs the Kafka connector)."""
    out = relay_strings(stream, source_topic, destination_topic, unique=False)
    options = {"kafka.bootstrap.servers": servers, "topic": destination_topic}
    return run_to_files(out, None, checkpoint, fmt="kafka", options=options, trigger=trigger)


def decoded_messages(stream: DataFrame, topic: str = "trades") -> DataFrame:
    """Each record once with its position, key text and value as schemaless JSON."""
    unique = unique_records(records.on_topic(stream, topic), "timestamp", "key", "value")
    return records.decode_variant(
        unique.withColumn("key_text", records.key_text(F.col("key"))),
        keep=("partition", "offset", "timestamp", "key_text"),
        name="message",
    ).withColumnRenamed("key_text", "key")


def unique_records(stream: DataFrame, *columns: str) -> DataFrame:
    """Each record once, identified by topic, partition and offset, with the named ``columns`` or all.

    Only those columns are shuffled.  The ids seen are kept in the checkpointed
    state store for as long as the query lives, so a copy is dropped however late
    it arrives, across runs and restarts.  For large id sets configure the
    RocksDB state store provider.
    """
    ids = ["topic", "partition", "offset"]
    return (stream.select(*ids, *columns) if columns else stream).dropDuplicates(ids)


def latest_changes(stream: DataFrame) -> DataFrame:
    """Per (topic, partition, key), the record with the greatest offset seen so far.

    Run in update mode, each micro-batch emits only the keys whose latest
    record changed.  The row of a deleted key has a NULL value; it is kept in
    state so that a lower offset arriving later cannot bring the key back.
    """
    return (
        stream.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct(*TOPIC_RECORD_COLUMNS), "offset").alias("r"))
        .select("r.*")
    )


def read_latest_table(spark, table: str) -> DataFrame:
    """The live records of a table that ``run_latest_table`` keeps; empty before its first batch."""
    folds = complete_versions(spark, table, "folded")
    folded, rows = folds[-1] if folds else (-1, None)
    rows = spark.read.schema(TOPIC_RECORD).parquet(rows) if rows else spark.createDataFrame([], TOPIC_RECORD)
    later = [path for batch, path in complete_versions(spark, f"{table}/changes", "batch") if batch > folded]
    return compact(rows.unionByName(spark.read.schema(TOPIC_RECORD).parquet(*later))) if later else rows


def fold_latest_table(spark, table: str) -> None:
    """Write the table's current rows as a new starting point, so that reading it needs only the changes after that.

    Run it now and then, also while the stream goes on. Older changes stay in their folders until they are cleared away.
    """
    batches = complete_versions(spark, f"{table}/changes", "batch")
    if batches:
        # a batch that ends meanwhile is in the folded rows too, and reading its changes again alters nothing
        read_latest_table(spark, table).write.mode("overwrite").parquet(f"{table}/folded={batches[-1][0]}")


def run_latest_table(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Maintain a table of the latest record per key.

    Each micro-batch writes only its changed keys, deletion markers among them, to a folder named by its id, and
    replaces it if it is replayed. Readers take the latest record of each key; ``fold_latest_table`` keeps them fast.
    """

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    return run_batches(latest_changes(stream), append, checkpoint, output_mode="update", trigger=trigger)


def run_ingest_frames(
    frames: DataFrame,
    publish: str | Callable[[DataFrame, int], None],
    quarantine: str,
    checkpoint: str,
    topic: str = "trades",
    trigger: dict | None = None,
) -> RunResult:
    """Publish feed frames as symbol-keyed wire-trade records, quarantining rejects.

    ``publish`` is the folder of a Parquet archive of ``topic``, or a function that
    gets each micro-batch's records and its id, such as ``to_live_topic``.  Frames are
    de-duplicated by id in checkpointed state and parsed once, with the lenient
    rules.  Archived records and rejects go to folders named by the batch id, so a
    restart that replays a batch overwrites it rather than repeating frames.
    """

    def archive(encoded: DataFrame, batch_id: int) -> None:
        encoded.withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(f"{publish}/batch={batch_id}")

    def land(batch: DataFrame, batch_id: int) -> None:
        cut = feed.cut_frames(batch).persist()
        try:
            encoded = records.encode_keyed_text(feed.trades(cut), keep=("frame_id", "pos"))
            (publish if callable(publish) else archive)(encoded, batch_id)
            feed.rejected(cut).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            cut.unpersist()

    return run_batches(frames.dropDuplicates(["frame_id"]), land, checkpoint, trigger=trigger)


def publish_trades(frames: DataFrame, topic: str = "trades") -> DataFrame:
    """A stream of feed frames as symbol-keyed wire-trade records, each with its frame's id and its position there."""
    encoded = records.encode_keyed_text(feed.normalize(frames.dropDuplicates(["frame_id"])), keep=("frame_id", "pos"))
    return encoded.withColumn("topic", F.lit(topic))


def run_publish_trades(frames: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Append the trades of arriving frames to a topic's archive, whose readers see each micro-batch whole or not at all."""
    return run_to_files(publish_trades(frames), archive, checkpoint, trigger=trigger)


def published_candles(stream: DataFrame, size: str = "5 seconds", watermark: str = "10 seconds") -> DataFrame:
    """All-symbol candles with 32-bit prices from a stream of the records that ``publish_trades`` made."""
    decoded = records.decode_typed(stream, keep=("frame_id", "pos"), numeric="float", text_times=True)
    return candles.ohlc(decoded, size, tiebreak=("frame_id", "pos"), watermark=watermark)


def run_published_candles(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Append each finished candle of published trades once to a Parquet sink."""
    return run_to_files(published_candles(stream), sink, checkpoint, trigger=trigger)


def to_live_topic(servers: str, topic: str = "trades") -> Callable[[DataFrame, int], None]:
    """Publish micro-batches to a live Kafka topic (needs the Kafka connector); a replayed batch is sent again."""
    return lambda encoded, _: write_topic(encoded, servers, topic)


def run_preview(stream: DataFrame, archive: str, checkpoint: str, rows: int = 20, trigger: dict | None = None) -> RunResult:
    """Print the first ``rows`` rows of every micro-batch, untruncated, on the driver's console.

    All rows, printed or not, are written to ``archive`` (one folder per batch id).
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        folder = f"{archive}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        batch.sparkSession.read.schema(batch.schema).parquet(folder).show(rows, truncate=False)

    return run_batches(stream, show, checkpoint, trigger=trigger)


class LateTradeAlert:
    """Row callback: write an alert for each trade published later than the watermark allows.

    An example of per-row user code for ``writeStream.foreach``.  Every task
    gathers its alerts and leaves them as one JSON-lines file in ``folder``, named by
    its partition and epoch, so a task that runs again replaces its own file.
    """

    def __init__(self, folder: str, late_ms: int = 10_000):
        self.folder, self.late_ms = folder, late_ms

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._file, self._alerts = f"alerts-{epoch_id}-{partition_id}.json", []
        return True

    def process(self, row) -> None:
        if row.lag_ms is not None and row.lag_ms > self.late_ms:
            self._alerts.append(row.asDict())

    def close(self, error) -> None:
        if error is not None:
            raise error
        if self._alerts:
            store, path = fs.FileSystem.from_uri(self.folder)
            with store.open_output_stream(f"{path}/{self._file}") as out:
                out.write("".join(json.dumps(alert) + "\n" for alert in self._alerts).encode())


def run_late_trade_alerts(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Raise one alert for every late trade, however often its record was landed."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return run_rows(trade_lags(stream), LateTradeAlert(folder), checkpoint, trigger=trigger)


def read_alerts(spark, folder: str) -> DataFrame:
    return spark.read.schema("`partition` int, `offset` bigint, currency string, lag_ms bigint").json(folder)


def trade_lags(stream: DataFrame, topic: str = "trades") -> DataFrame:
    """Decoded trades of ``topic``, each once, with their publish lag in milliseconds."""
    unique = unique_records(records.on_topic(stream, topic), "timestamp", "value")
    decoded = records.decode_typed(unique, keep=("partition", "offset", "timestamp"))
    return decoded.select("partition", "offset", "currency", records.publish_lag_ms().alias("lag_ms"))
