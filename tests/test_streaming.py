"""Streaming jobs: watermark and late data, restarts, de-duplication, latest-value table, relay, ingest."""

import datetime as dt
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from tickbars.operators import records
from tickbars.sources.tables import stream_folder
from tickbars.streaming import jobs
from tickbars.streaming.runner import run_rows, run_to_files

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
B = int(BASE.timestamp())
RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def wire(seconds, price, symbol="AAA"):
    ts = (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")
    return f'{{"price": {price}, "currency": "{symbol}", "ts": "{ts}", "volume": 1}}'.encode()


def land(spark, folder, rows, topic="trades"):
    """rows: (offset, seconds, price[, key, value override])."""
    data = []
    for r in rows:
        offset, seconds, price = r[:3]
        key = r[3] if len(r) > 3 else b"AAA"
        value = r[4] if len(r) > 4 else wire(seconds, price)
        data.append((key, value, topic, 0, offset, BASE + dt.timedelta(seconds=offset), 0))
    spark.createDataFrame(data, RECORD).coalesce(1).write.parquet(folder)


def candle_rows(spark, path):
    df = spark.read.parquet(path)
    return sorted(
        (r.s - B, r.open, r.close, r.max, r.min)
        for r in df.select(F.unix_seconds("window_start").alias("s"), "open", "close", "max", "min").collect()
    )


def test_watermark_late_data_and_restart(spark, work_dir):
    """Three deliveries on one checkpoint: late rows of closed windows are dropped, open windows still merge."""
    run = lambda: jobs.run_trade_candles(stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/out", f"{work_dir}/ck")
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 4, 9), (3, 5, 20), (4, 16, 30)])
    r1 = run()
    assert r1.watermark == "2024-01-01T00:00:06.000Z"
    assert candle_rows(spark, f"{work_dir}/out") == [(0, 10.0, 9.0, 10.0, 9.0)]
    land(spark, f"{work_dir}/in/2", [(5, 2, 99), (6, 5, 21), (7, 30, 40)])
    run()
    assert candle_rows(spark, f"{work_dir}/out") == [(0, 10.0, 9.0, 10.0, 9.0), (5, 20.0, 21.0, 21.0, 20.0), (15, 30.0, 30.0, 30.0, 30.0)]
    land(spark, f"{work_dir}/in/3", [(8, 3, 77), (9, 31, 41)])
    r3 = run()
    assert r3.watermark == "2024-01-01T00:00:21.000Z"
    assert len(candle_rows(spark, f"{work_dir}/out")) == 3


def test_stream_equals_batch_on_closed_windows(spark, work_dir):
    rows = [(i, (i * 7) % 50, float(i)) for i in range(60)]
    land(spark, f"{work_dir}/in/1", rows)
    jobs.run_trade_candles(stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/out", f"{work_dir}/ck", by=("currency",))
    stream = spark.read.parquet(f"{work_dir}/out")
    batch = jobs.trade_candles(spark.read.option("recursiveFileLookup", "true").parquet(f"{work_dir}/in"), by=("currency",))
    watermark = BASE + dt.timedelta(seconds=49 - 10)
    closed = batch.where(F.col("window_end") <= F.lit(watermark))
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, closed.collect()))


def test_clock_guard_keeps_windows_open(spark, work_dir):
    bad_clock = wire(10 ** 6, 1.0)  # event time far ahead of the publish time
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 2, 11, b"AAA", bad_clock), (3, 30, 12)])
    jobs.run_trade_candles(
        stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/out", f"{work_dir}/ck", clock_allowance_seconds=60
    )
    assert candle_rows(spark, f"{work_dir}/out") == [(0, 10.0, 10.0, 10.0, 10.0)]


def test_dedupe_across_deliveries_and_restarts(spark, work_dir):
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 2, 11), (2, 2, 11)])
    land(spark, f"{work_dir}/in/1b", [(3, 3, 12)])
    for _ in range(2):
        run_to_files(jobs.unique_records(stream_folder(spark, f"{work_dir}/in", "topic_records")), f"{work_dir}/out", f"{work_dir}/ck")
    land(spark, f"{work_dir}/in/2", [(1, 1, 10), (4, 4, 13)])
    run_to_files(jobs.unique_records(stream_folder(spark, f"{work_dir}/in", "topic_records")), f"{work_dir}/out", f"{work_dir}/ck")
    assert sorted(r.offset for r in spark.read.parquet(f"{work_dir}/out").collect()) == [1, 2, 3, 4]


def test_latest_table_ignores_arrival_order(spark, work_dir):
    # Delivery 1 has the newest records; delivery 2 brings older offsets that must not win.
    land(spark, f"{work_dir}/in/1", [(5, 5, 0, b"A", b"a5"), (6, 6, 0, b"B", None), (7, 7, 0, b"", b"e")], topic="t")
    table, ck = f"{work_dir}/table", f"{work_dir}/ck"
    jobs.run_latest_table(stream_folder(spark, f"{work_dir}/in", "topic_records"), table, ck)
    land(spark, f"{work_dir}/in/2", [(1, 1, 0, b"A", b"a1"), (2, 2, 0, b"B", b"b2"), (3, 3, 0, b"C", b"c3"), (4, 4, 0, None, b"x")], topic="t")
    jobs.run_latest_table(stream_folder(spark, f"{work_dir}/in", "topic_records"), table, ck)
    live = lambda: {bytes(r.key): bytes(r.value) for r in jobs.read_latest_table(spark, table).collect()}
    assert live() == {b"A": b"a5", b"": b"e", b"C": b"c3"}
    jobs.fold_latest_table(spark, table)
    assert live() == {b"A": b"a5", b"": b"e", b"C": b"c3"}
    land(spark, f"{work_dir}/in/3", [(8, 8, 0, b"A", None), (9, 9, 0, b"D", b"d9")], topic="t")
    jobs.run_latest_table(stream_folder(spark, f"{work_dir}/in", "topic_records"), table, ck)
    assert live() == {b"": b"e", b"C": b"c3", b"D": b"d9"}


def test_relay_refuses_its_own_topic(spark):
    with pytest.raises(ValueError):
        jobs.relay_strings(spark.createDataFrame([], RECORD), "trades", "trades")


def test_relay_writes_unkeyed_string_records(spark, work_dir):
    # Made-up records; the second value is deliberately broken JSON.
    land(spark, f"{work_dir}/in/1", [(1, 1, 185.5), (1, 1, 185.5), (2, 2, 0, b"AAA", b"{bad")])
    jobs.run_relay_to_archive(stream_folder(spark, f"{work_dir}/in", "topic_records"), "trades", "relay", f"{work_dir}/out", f"{work_dir}/ck")
    out = spark.read.parquet(f"{work_dir}/out")
    values = sorted(bytes(r.value).decode() for r in out.collect())
    assert values == sorted(
        [
            '{"price":"185.5","currency":"AAA","ts":"2024-01-01T00:00:01","volume":"1"}',
            '{"price":null,"currency":null,"ts":null,"volume":null}',
        ]
    )
    assert all(r.key is None and r.topic == "relay" for r in out.collect())


def test_ingest_replay_does_not_repeat_frames(spark, work_dir):
    # Made-up frames; frame 2 is deliberately broken JSON and frame 1 is landed twice.
    frames = [(1, "{\"data\":[{\"p\":1,\"s\":\"A\",\"t\":1000,\"v\":2}]}"), (2, "{bad"), (1, "{\"data\":[{\"p\":1,\"s\":\"A\",\"t\":1000,\"v\":2}]}")]
    df = spark.createDataFrame(frames, "frame_id bigint, value string").withColumn("received_at", F.timestamp_seconds(F.lit(5)))
    df.select("frame_id", "received_at", "value").coalesce(1).write.parquet(f"{work_dir}/in/1")
    reader = lambda: spark.readStream.schema("frame_id bigint, received_at timestamp, value string").option("recursiveFileLookup", "true").parquet(f"{work_dir}/in")
    for _ in range(2):
        jobs.run_ingest_frames(reader(), f"{work_dir}/topic", f"{work_dir}/quarantine", f"{work_dir}/ck")
    topic = spark.read.parquet(f"{work_dir}/topic")
    assert [(r.frame_id, r.pos, bytes(r.key)) for r in topic.collect()] == [(1, 0, b"A")]
    decoded = records.decode_typed(topic.withColumnRenamed("pos", "offset"), keep=("offset",)).first()
    assert (decoded.price, decoded.currency, decoded.volume) == (1.0, "A", 2.0)
    assert [(r.frame_id, r.pos) for r in spark.read.parquet(f"{work_dir}/quarantine").collect()] == [(2, None)]


def test_row_callback_sees_every_row(spark, work_dir):
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 2, 11), (3, 3, 12)])
    seen = spark.sparkContext.accumulator(0)

    def on_row(row):
        seen.add(1)

    run_rows(stream_folder(spark, f"{work_dir}/in", "topic_records"), on_row, f"{work_dir}/ck")
    assert seen.value == 3


def test_console_preview_prints_untruncated_rows(work_dir):
    long_symbol = "S" * 40
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {repr(sys.path[0])})
        from pyspark.sql import SparkSession
        from tickbars.streaming.runner import run_console
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        spark.sparkContext.setLogLevel("ERROR")
        spark.createDataFrame([("{long_symbol}", 1)], "currency string, n int").write.parquet("{work_dir}/in/1")
        stream = spark.readStream.schema("currency string, n int").option("recursiveFileLookup", "true").parquet("{work_dir}/in")
        run_console(stream, "{work_dir}/ck")
        """
    )
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=sys.path[0])
    assert long_symbol in out.stdout


def test_each_late_trade_leaves_one_alert(spark, work_dir):
    # Publish time is `offset` seconds after BASE; the second record's trade is 20 s older than that.
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (30, 10, 11), (31, 31, 12), (32, 0, 0, b"AAA", b"{bad")])
    for run in range(2):  # the second run is offered a copy of the late record
        jobs.run_late_trade_alerts(stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/alerts", f"{work_dir}/ck")
        land(spark, f"{work_dir}/in/again-{run}", [(30, 10, 11)])
    assert [(r.offset, r.lag_ms) for r in jobs.read_alerts(spark, f"{work_dir}/alerts").collect()] == [(30, 20_000)]


def test_preview_keeps_every_row(spark, work_dir):
    land(spark, f"{work_dir}/in/1", [(i, i, float(i)) for i in range(30)])
    jobs.run_preview(stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/preview", f"{work_dir}/ck", rows=5)
    assert spark.read.parquet(f"{work_dir}/preview").count() == 30


def test_clock_quarantine_lists_what_the_guard_leaves_out(spark, work_dir):
    bad_clock = wire(10 ** 6, 1.0)  # event time far ahead of the publish time
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 2, 11, b"AAA", bad_clock), (3, 30, 12)])
    jobs.run_clock_quarantine(stream_folder(spark, f"{work_dir}/in", "topic_records"), f"{work_dir}/q", f"{work_dir}/ck")
    out = spark.read.parquet(f"{work_dir}/q").collect()
    assert [(r.offset, r.ahead_ms) for r in out] == [(2, (10 ** 6 - 2) * 1000)]


def test_candle_table_merge_replay_changes_nothing(spark, work_dir):
    from tickbars.streaming import candle_table

    land(spark, f"{work_dir}/d1", [(1, 1, 10), (2, 61, 11), (3, 62, 9)])
    land(spark, f"{work_dir}/d2", [(4, 0, 7), (5, 63, 12)])
    d1, d2 = spark.read.parquet(f"{work_dir}/d1"), spark.read.parquet(f"{work_dir}/d2")
    candle_table.merge_delivery(spark, d1, f"{work_dir}/t", 1)
    v2 = candle_table.merge_delivery(spark, d2, f"{work_dir}/t", 2)
    v3 = candle_table.merge_delivery(spark, d2, f"{work_dir}/t", 3)
    rows = lambda df: sorted((r.s - B, r.open, r.close, r.max, r.min) for r in df.select(F.unix_seconds("window_start").alias("s"), "open", "close", "max", "min").collect())
    assert rows(v2) == rows(v3) == [(0, 7.0, 10.0, 10.0, 7.0), (60, 11.0, 12.0, 12.0, 9.0)]


def test_backlog_read_in_one_run_keeps_rows_a_delivery_would_drop(spark, work_dir):
    """The same three deliveries read as a backlog, one file per micro-batch, in a single run.

    The late-row filter uses the previous micro-batch's watermark, so the row at
    2 s (seq 5) lands in a batch whose watermark is still 6 s and is kept.
    """
    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 4, 9), (3, 5, 20), (4, 16, 30)])
    land(spark, f"{work_dir}/in/2", [(5, 2, 99), (6, 5, 21), (7, 30, 40)])
    land(spark, f"{work_dir}/in/3", [(8, 3, 77), (9, 31, 41)])
    stream = stream_folder(spark, f"{work_dir}/in", "topic_records", max_files_per_trigger=1)
    jobs.run_trade_candles(stream, f"{work_dir}/out", f"{work_dir}/ck")
    first = [r for r in candle_rows(spark, f"{work_dir}/out") if r[0] == 0]
    assert first == [(0, 10.0, 9.0, 99.0, 9.0)]


def test_deleting_the_last_key_empties_the_latest_table(spark, work_dir):
    table, ck = f"{work_dir}/table", f"{work_dir}/ck"
    assert jobs.read_latest_table(spark, table).count() == 0
    for offset, value in enumerate((b"a1", None), start=1):
        land(spark, f"{work_dir}/in/{offset}", [(offset, offset, 0, b"A", value)], topic="t")
        jobs.run_latest_table(stream_folder(spark, f"{work_dir}/in", "topic_records"), table, ck)
    assert jobs.read_latest_table(spark, table).count() == 0


def test_resumed_read_repeats_nothing(spark, work_dir):
    from tickbars.sources.resume import read_on

    land(spark, f"{work_dir}/in/1", [(1, 1, 10), (2, 2, 11), (2, 2, 11)])
    records_in = lambda: spark.read.option("recursiveFileLookup", "true").parquet(f"{work_dir}/in")
    read_on(records_in(), f"{work_dir}/out", f"{work_dir}/progress", 1)
    land(spark, f"{work_dir}/in/2", [(3, 3, 12), (1, 1, 10)])
    read_on(records_in(), f"{work_dir}/out", f"{work_dir}/progress", 2)
    offsets = [sorted(r.offset for r in spark.read.parquet(f"{work_dir}/out/run={n}").collect()) for n in (1, 2)]
    assert offsets == [[1, 2], [3]]


def test_frames_landed_in_a_topic_stream_into_candles(spark, work_dir):
    from tickbars.sources.frames import frames_from_records

    # Made-up frames published one per record; offset 3 is deliberately broken JSON.
    frame = '{{"data":[{{"p":{p},"s":"AAA","t":{t},"v":1}}]}}'
    values = [(1, frame.format(p=10, t=1000)), (2, frame.format(p=12, t=3000)), (3, "{bad"), (4, frame.format(p=30, t=60000))]
    land(spark, f"{work_dir}/in/1", [(o, 0, 0, None, v.encode()) for o, v in values], topic="feed")
    frames = frames_from_records(stream_folder(spark, f"{work_dir}/in", "topic_records"), "feed")
    run_to_files(jobs.frame_candles(frames), f"{work_dir}/out", f"{work_dir}/ck")
    # Trade times are epoch milliseconds near 0, so the closed window is [1970-01-01T00:00:00, +5 s).
    assert candle_rows(spark, f"{work_dir}/out") == [(-B, 10.0, 12.0, 12.0, 10.0)]
