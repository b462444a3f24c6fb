"""Running maxima and what is built on them, against plain replays in Python."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickbars.operators import candles
from tickbars.plans import feed, topic
from tickbars.sources.tables import read_table


def test_late_rows_of_a_continuous_stream(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(4)
    rows = []
    for i in range(300):
        arrived = rng.randint(0, 600)
        rows.append((i, start + dt.timedelta(seconds=arrived), start + dt.timedelta(seconds=arrived - rng.choice([0, 1, 5, 30, 200])), rng.choice([None, float(rng.randint(1, 9))])))
    found = candles.late_row_effects(spark.createDataFrame(rows, "seq int, timestamp timestamp, ts timestamp, price double"), tiebreak=("seq",))
    windows = {}
    for seq, arrived, ts, price in rows:
        newest = max((t for _, a, t, _ in rows if a < arrived), default=None)
        begin = (ts - start).total_seconds() // 5 * 5
        end = start + dt.timedelta(seconds=begin + 5)
        windows.setdefault(begin, []).append((ts, seq, price, newest is not None and end <= newest - dt.timedelta(seconds=10)))
    candle = lambda trades: (trades[0][2], trades[-1][2], max(t[2] for t in trades), min(t[2] for t in trades)) if trades else (None,) * 4
    expected = set()
    for begin, own in windows.items():
        if any(late for *_, late in own):
            priced = sorted(t for t in own if t[2] is not None)
            both = candle(priced), candle([t for t in priced if not t[3]])
            expected.add((begin, len(own), sum(t[3] for t in own), *both[0], *both[1], both[0] != both[1]))
    out = found.select((F.unix_seconds("window_start") - int(start.timestamp())).cast("double"), *found.columns[2:]).collect()
    assert expected and set(map(tuple, out)) == expected


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_feed_trades_meet_the_last_published_price(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    known = {}
    times = read_table(spark, data_dir, "topic_records").where("topic = 'trades'").select("partition", "offset", F.unix_micros("timestamp").alias("at"))
    for r in topic.decode_typed(spark, data_dir).where("topic = 'trades' and currency is not null and price > 0").join(times, ["partition", "offset"]).distinct().collect():
        known.setdefault(r.currency, []).append((r.at, r.partition, r.offset, r.price))
    arrived = {r.frame_id: r.at for r in read_table(spark, data_dir, "feed_frames").select("frame_id", F.unix_micros("received_at").alias("at")).collect()}
    expected = set()
    for r in feed.normalize_lenient(spark, data_dir).collect():
        at, _, _, price = max((k for k in known.get(r.currency, []) if k[0] <= arrived[r.frame_id]), default=(None,) * 4)
        ratio = None if r.price is None or price is None else r.price / price
        expected.add((r.frame_id, r.pos, r.currency, r.price, price, at, ratio))
    found = feed.feed_price_check(spark, data_dir).withColumn("known_at", F.unix_micros("known_at"))
    assert len(expected) > 100 and sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
