"""Open/high/low/close candles over epoch-aligned tumbling event-time windows.

A candle is one aggregation: ``open`` and ``close`` are the prices of the
earliest and latest trade by an order key, ``max`` and ``min`` the extreme
prices.  Trades share whole seconds, so the order key is the event time
followed by a tiebreak that makes it total (a sequence number, a record's
partition and offset, or a frame id and element position).  The key is NULL for
trades without a price, so open and close skip them exactly as max and min do.

Every aggregate is insensitive to repeated rows (re-landed copies of a trade
carry the same key and price), so candles need no de-duplication shuffle, and
Spark runs them as a partial aggregate before the exchange and a final one
after it: a hot symbol is reduced on the map side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.running import with_running_max

CANDLE_COLUMNS = ("window_start", "window_end", "open", "close", "max", "min")


def order_key(ts: str, tiebreak: Sequence[str], price: str = "price") -> Column:
    """Total order of trades inside a window; NULL for trades without a price."""
    return F.when(F.col(price).isNotNull(), F.struct(F.col(ts), *[F.col(c) for c in tiebreak]))


def candle_aggregates(ts: str, tiebreak: Sequence[str], price: str = "price") -> list[Column]:
    key = order_key(ts, tiebreak, price)
    return [
        F.min_by(price, key).alias("open"),
        F.max_by(price, key).alias("close"),
        F.max(price).alias("max"),
        F.min(price).alias("min"),
    ]


def ohlc(
    df: DataFrame,
    size: str = "5 seconds",
    by: Sequence[str] = (),
    ts: str = "ts",
    price: str = "price",
    tiebreak: Sequence[str] = (),
    open_time: bool = False,
    watermark: str | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Candles per window (and per ``by`` columns) over trades in ``df``.

    Windows are ``[start, start + size)`` aligned to 1970-01-01 UTC.  Rows with a
    NULL event time are dropped; windows without trades give no row; a window
    whose prices are all NULL gives NULL prices.  ``open_time`` adds the least
    event time in the window, priced or not.  ``watermark`` (streams only) lets
    Spark finalise a window once the event time passes its end by that delay,
    so append mode emits each candle once.  ``extra`` maps more output column
    names to aggregate expressions.
    """
    rows = df.where(F.col(ts).isNotNull())
    if watermark:
        rows = rows.withWatermark(ts, watermark)
    aggs = candle_aggregates(ts, tiebreak, price)
    if open_time:
        aggs.append(F.min(ts).alias("open_time"))
    extra = extra or {}
    aggs.extend(expr.alias(name) for name, expr in extra.items())
    out = rows.groupBy(*by, F.window(ts, size).alias("window")).agg(*aggs)
    names = ["open", "close", "max", "min"] + (["open_time"] if open_time else []) + list(extra)
    return out.select(
        *by,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *names,
    )


def rollup(candles: DataFrame, size: str, by: Sequence[str] = ()) -> DataFrame:
    """Coarser candles from finer ones of the same ``by`` groups.

    The coarse open is the open of the first finer candle that has prices, the
    close that of the last one; max and min are the extremes of the finer ones.
    Exact because finer windows nest in coarser ones and never straddle them.
    """
    key = F.when(F.col("open").isNotNull(), F.col("window_start"))
    out = candles.groupBy(*by, F.window("window_start", size).alias("window")).agg(
        F.min_by("open", key).alias("open"),
        F.max_by("close", key).alias("close"),
        F.max("max").alias("max"),
        F.min("min").alias("min"),
    )
    return out.select(
        *by,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "open",
        "close",
        "max",
        "min",
    )


def multi_interval(
    df: DataFrame,
    intervals: Sequence[str] = ("1 minute", "1 hour", "1 day"),
    by: Sequence[str] = (),
    ts: str = "ts",
    price: str = "price",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Candles at several resolutions in one table, with an ``interval`` column.

    Only the finest interval reads the trades; each coarser one is rolled up
    from the finest candles.  The finest candles are checkpointed (eagerly, to
    the session's checkpoint folder) so the raw data is scanned and shuffled
    once however many resolutions are derived.  They number symbols x windows,
    not trades.  Each interval must divide the next (minute, hour, day do).
    """
    finest = ohlc(df, intervals[0], by=by, ts=ts, price=price, tiebreak=tiebreak).checkpoint()
    parts = [finest.select(F.lit(intervals[0]).alias("interval"), *finest.columns)]
    for size in intervals[1:]:
        coarse = rollup(finest, size, by)
        parts.append(coarse.select(F.lit(size).alias("interval"), *coarse.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_bounds(df: DataFrame, size: str = "5 seconds", ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of each row's tumbling window."""
    w = F.window(ts, size)
    return df.where(F.col(ts).isNotNull()).withColumn("_w", w).select(
        *df.columns,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def candle_state(
    df: DataFrame,
    size: str,
    by: Sequence[str] = (),
    ts: str = "ts",
    price: str = "price",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Candles that can be merged with later ones: each keeps the order keys of
    its open and close trades (``open_key``, ``close_key``)."""
    key = order_key(ts, tiebreak, price)
    out = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*by, F.window(ts, size).alias("window"))
        .agg(
            F.min_by(price, key).alias("open"),
            F.max_by(price, key).alias("close"),
            F.max(price).alias("max"),
            F.min(price).alias("min"),
            F.min(key).alias("open_key"),
            F.max(key).alias("close_key"),
        )
    )
    return out.select(
        *by,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "open",
        "close",
        "max",
        "min",
        "open_key",
        "close_key",
    )


def merge_candle_state(states: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge candle states of the same windows, as if computed over all their trades at once.

    Merging is associative, commutative and idempotent: merging a state with
    itself, or with a replay of the same trades, changes nothing.
    """
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*by, "window_start", "window_end").agg(
        F.min_by("open", "open_key").alias("open"),
        F.max_by("close", "close_key").alias("close"),
        F.max("max").alias("max"),
        F.min("min").alias("min"),
        F.min("open_key").alias("open_key"),
        F.max("close_key").alias("close_key"),
    ).select(*by, "window_start", "window_end", "open", "close", "max", "min", "open_key", "close_key")


def closed_window_rows(df: DataFrame, watermark: str, size: str = "5 seconds", ts: str = "ts") -> DataFrame:
    """Rows a windowed stream drops as late under ``watermark`` (ISO-8601 instant).

    A row is late when the end of its window is at or before the watermark;
    being older than the watermark alone is not enough.  Adds ``window_end``
    and ``watermark``.
    """
    mark = F.to_timestamp(F.lit(watermark))
    bounded = window_bounds(df, size, ts)
    return bounded.where(F.col("window_end") <= mark).drop("window_start").withColumn("watermark", mark)


def late_row_effects(df: DataFrame, arrived: str = "timestamp", delay_seconds: int = 10, size: str = "5 seconds", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Windows of which a continuous stream drops rows as late, with their candle over all rows and over those it keeps.

    Rows have ``ts``, ``price`` and the time they ``arrived``, and come in that order. A row is late when its window has
    ended by the greatest ``ts`` that arrived earlier, less the delay. ``wrong`` tells whether the ``live_`` values differ.
    """
    timed = window_bounds(df, size).withColumn("_at", F.unix_micros(arrived))
    timed = with_running_max(timed, "_at", "ts", "_newest")
    late = F.coalesce(F.unix_micros("window_end") <= F.unix_micros("_newest") - delay_seconds * 1_000_000, F.lit(False))
    rows = timed.withColumn("_late", late).withColumn("_live", F.when(~late, F.col("price")))
    live = candle_aggregates("ts", tiebreak, "_live")
    names = ("open", "close", "max", "min")
    out = rows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_late").alias("dropped"),
        *candle_aggregates("ts", tiebreak),
        *[value.alias(f"live_{name}") for name, value in zip(names, live)],
    )
    same = reduce(and_, [F.col(name).eqNullSafe(F.col(f"live_{name}")) for name in names])
    return out.where("dropped > 0").withColumn("wrong", ~same)
