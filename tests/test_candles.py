"""Candles: ties, nulls, window bounds, rollups, and laws that hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbars.operators import candles

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "seq bigint, ts timestamp, currency string, price double"

# (seq, seconds after BASE, symbol, price)
F4 = [
    (1, 1, "AAA", 10.0),
    (2, 1, "AAA", 11.0),
    (3, 4, "AAA", 9.0),
    (4, 2, "BBB", 100.0),
    (5, 4, "AAA", 9.5),
    (6, 5, "AAA", None),
    (7, 6, "AAA", 20.0),
    (8, None, "AAA", 50.0),
    (9, 15, "BBB", None),
]


def trades(spark, rows):
    data = [(s, None if t is None else BASE + dt.timedelta(seconds=t), c, p) for s, t, c, p in rows]
    return spark.createDataFrame(data, SCHEMA)


B = int(BASE.timestamp())


def secs(value):
    return value - B


def as_seconds(df):
    """Timestamps as epoch seconds, so comparisons do not depend on the session zone."""
    return df.select([F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])


def table(df, by=()):
    out = []
    for r in as_seconds(df).collect():
        d = r.asDict()
        out.append(tuple([d[b] for b in by] + [secs(d["window_start"]), secs(d["window_end"])] + [d[c] for c in ("open", "close", "max", "min")] + ([secs(d["open_time"])] if "open_time" in d else [])))
    return sorted(out, key=str)


def test_all_symbols(spark):
    out = candles.ohlc(trades(spark, F4), "5 seconds", tiebreak=("seq",))
    assert table(out) == sorted(
        [(0, 5, 10.0, 9.5, 100.0, 9.0), (5, 10, 20.0, 20.0, 20.0, 20.0), (15, 20, None, None, None, None)], key=str
    )


def test_per_symbol_with_open_time(spark):
    out = candles.ohlc(trades(spark, F4), "5 seconds", by=("currency",), tiebreak=("seq",), open_time=True)
    assert table(out, ("currency",)) == sorted(
        [
            ("AAA", 0, 5, 10.0, 9.5, 11.0, 9.0, 1),
            ("BBB", 0, 5, 100.0, 100.0, 100.0, 100.0, 2),
            ("AAA", 5, 10, 20.0, 20.0, 20.0, 20.0, 5),
            ("BBB", 15, 20, None, None, None, None, 15),
        ],
        key=str,
    )


def test_window_bounds_half_open_and_before_epoch(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, epoch - dt.timedelta(seconds=2)), (2, BASE + dt.timedelta(seconds=5))], "seq bigint, ts timestamp")
    out = {r.seq: (r.window_start, r.window_end) for r in as_seconds(candles.window_bounds(df, "5 seconds")).collect()}
    assert out[1] == (-5, 0)
    assert out[2] == (B + 5, B + 10)


rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 400),
        st.sampled_from(["A", "b", "A ", ""]),
        st.one_of(st.none(), st.floats(1, 1000, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
)


def _candle_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@settings(max_examples=6, deadline=None)
@given(rows_strategy)
def test_laws(spark, rows):
    data = [(i, t, c, p) for i, (t, c, p) in enumerate(rows)]
    df = trades(spark, data)
    out = candles.ohlc(df, "5 seconds", by=("currency",), tiebreak=("seq",))
    got = _candle_rows(out)
    for r in out.collect():
        if r.open is not None:
            assert r.min <= r.open <= r.max and r.min <= r.close <= r.max
    # Repeated rows, reversed order and another partitioning change nothing.
    shuffled = df.unionByName(df).orderBy(F.desc("seq")).repartition(3)
    assert _candle_rows(candles.ohlc(shuffled, "5 seconds", by=("currency",), tiebreak=("seq",))) == got
    # Brute force: open and close from a sort of each window's priced trades.
    expected = {}
    for seq, t, c, p in sorted(data, key=lambda x: (x[1], x[0])):
        key = (c, t // 5 * 5)
        e = expected.setdefault(key, {"open": None, "close": None, "max": None, "min": None})
        if p is not None:
            e["open"] = e["open"] if e["open"] is not None else p
            e["close"] = p
            e["max"] = p if e["max"] is None else max(e["max"], p)
            e["min"] = p if e["min"] is None else min(e["min"], p)
    mine = {(r.currency, secs(r.window_start)): r for r in as_seconds(out).collect()}
    assert set(mine) == set(expected)
    for k, e in expected.items():
        r = mine[k]
        assert (r.open, r.close, r.max, r.min) == (e["open"], e["close"], e["max"], e["min"])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3 * 86400), st.sampled_from(["A", "B"]), st.one_of(st.none(), st.floats(1, 9, allow_nan=False))), min_size=1, max_size=40))
def test_rollup_equals_direct(spark, rows):
    df = trades(spark, [(i, t, c, p) for i, (t, c, p) in enumerate(rows)])
    multi = candles.multi_interval(df, by=("currency",), tiebreak=("seq",))
    for size in ("1 hour", "1 day"):
        rolled = multi.where(F.col("interval") == size).drop("interval")
        direct = candles.ohlc(df, size, by=("currency",), tiebreak=("seq",))
        assert _candle_rows(rolled) == _candle_rows(direct)


def test_candle_state_merge_is_exact_and_idempotent(spark):
    df = trades(spark, F4)
    first, second = df.where("seq <= 4"), df.where("seq > 4")
    s1 = candles.candle_state(first, "5 seconds", by=("currency",), tiebreak=("seq",))
    s2 = candles.candle_state(second, "5 seconds", by=("currency",), tiebreak=("seq",))
    merged = candles.merge_candle_state([s1, s2], by=("currency",))
    again = candles.merge_candle_state([merged, s2], by=("currency",))
    direct = candles.candle_state(df, "5 seconds", by=("currency",), tiebreak=("seq",))
    assert _candle_rows(merged) == _candle_rows(direct) == _candle_rows(again)


def test_one_shuffle_and_no_python(spark):
    plan = candles.ohlc(trades(spark, F4), "5 seconds", tiebreak=("seq",))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_rows_of_closed_windows_are_reported_late(spark):
    # Watermark 6 s: the window [0, 5) is closed, [5, 10) is still open.
    df = trades(spark, [(1, 2, "A", 1.0), (2, 4, "A", 1.0), (3, 5, "A", 1.0), (4, 9, "A", 1.0)])
    late = candles.closed_window_rows(df, (BASE + dt.timedelta(seconds=6)).isoformat(), "5 seconds")
    got = sorted((r.seq, r.we - B, r.wm - B) for r in late.select("seq", F.unix_seconds("window_end").alias("we"), F.unix_seconds("watermark").alias("wm")).collect())
    assert got == [(1, 5, 6), (2, 5, 6)]
