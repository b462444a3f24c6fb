"""Topic records: UTF-8 checks, wire-trade decoding and encoding, validation.

A record is identified by ``(topic, partition, offset)``; re-landed copies of a
record agree in every column.  Per-record outputs therefore drop copies with
``distinct`` over the columns they return, which Spark plans as a hash
aggregate with a partial (map-side) step and no per-row buffers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timefmt import timestamp_to_iso
from tickbars.functions.wire import (
    WIRE_FIELDS,
    decode_fields,
    encode_trade,
    strict_json,
    strings_from_fields,
    utf8_text,
)
from tickbars.operators.parsed import with_json, with_parsed

RECORD_ID = ("topic", "partition", "offset")


def on_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """The records of one topic (all records when ``topic`` is None); the filter reaches the scan."""
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


def value_utf8(records: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """``valid`` (NULL for a null value) and ``text``, the value when it is valid UTF-8."""
    text = F.col("value").cast("string")
    return records.select(
        *keep,
        F.is_valid_utf8(text).alias("valid"),
        F.when(F.is_valid_utf8(text), text).alias("text"),
    )


def decode_typed(
    records: DataFrame,
    keep: Sequence[str] = RECORD_ID,
    numeric: str = "double",
    coerce: bool = False,
    text_times: bool = False,
) -> DataFrame:
    """``keep`` columns plus the wire trade ``ts, price, currency, volume`` of each value.

    The value is parsed once into a column of its own; the typed fields are
    read from it, so the parse is not repeated per field or by later filters.
    ``decode_trade`` describes the options.
    """
    parsed = with_json(records, keep, "_w", utf8_text(F.col("value")), WIRE_FIELDS)
    d = decode_fields(F.col("_w"), numeric=numeric, coerce=coerce, text_times=text_times)
    return parsed.select(*keep, d.alias("_d")).select(*keep, "_d.ts", "_d.price", "_d.currency", "_d.volume")


def decode_strings(records: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """``keep`` columns plus the four wire fields read as text."""
    parsed = with_json(records, keep, "_w", utf8_text(F.col("value")), WIRE_FIELDS)
    d = strings_from_fields(F.col("_w"))
    return parsed.select(*keep, d.alias("_d")).select(*keep, "_d.price", "_d.currency", "_d.ts", "_d.volume")


def decode_variant(
    records: DataFrame, keep: Sequence[str] = RECORD_ID, name: str = "payload", fail_on_invalid: bool = False
) -> DataFrame:
    """``keep`` columns plus the value parsed as schemaless JSON (VARIANT).

    Unreadable values (null, empty, invalid UTF-8 or invalid JSON) give NULL;
    with ``fail_on_invalid`` a value that is present but not valid JSON fails
    the job instead, for pipelines that must stop on bad input.
    """
    text = utf8_text(F.col("value"))
    if fail_on_invalid:
        parsed = F.when(F.col("value").isNotNull(), strict_json(F.coalesce(text, F.col("value").cast("string")), F.parse_json))
        return with_parsed(records, keep, name, parsed)
    return with_json(records, keep, name, text)


def key_text(key: Column) -> Column:
    """A record key as text (NULL for a null key)."""
    return key.cast("string")


def encode_keyed(trades: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trades to symbol-keyed wire records (``key``, ``value`` as bytes).

    ``key`` is the symbol's UTF-8 bytes; ``value`` the wire trade JSON with
    ``ts`` as UTC text and nulls written out.
    """
    value = encode_trade(F.col("price"), F.col("currency"), timestamp_to_iso(F.col("ts")), F.col("volume"))
    return trades.select(*keep, F.col("currency").cast("binary").alias("key"), value.alias("value"))


def encode_keyed_text(trades: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``encode_keyed`` for trades whose ``ts`` is already wire text."""
    value = encode_trade(F.col("price"), F.col("currency"), F.col("ts"), F.col("volume"))
    return trades.select(*keep, F.col("currency").cast("binary").alias("key"), value.alias("value"))


def encode_unkeyed(strings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Wire fields already held as text to unkeyed records (``key`` NULL, ``value`` JSON bytes)."""
    value = encode_trade(F.col("price"), F.col("currency"), F.col("ts"), F.col("volume"))
    return strings.select(*keep, F.lit(None).cast("binary").alias("key"), value.alias("value"))


def validate(records: DataFrame) -> DataFrame:
    """Decode trade records and tag each with ``reason``, NULL for a usable trade.

    The first reason that applies wins: ``null_value`` (null or empty value),
    ``bad_utf8``, ``bad_json`` (not a JSON object), ``bad_field`` (ts, price or
    currency missing after decoding, or an empty currency).  ``text`` is the
    value as UTF-8 text.
    """
    text = utf8_text(F.col("value"))
    texts = records.select("partition", "offset", "timestamp", "value", text.alias("text"))
    parsed = with_json(texts, texts.columns, "_w", F.col("text"), WIRE_FIELDS)
    decoded = parsed.withColumn("_d", decode_fields(F.col("_w")))
    reason = (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("null_value"))
        .when(F.col("text").isNull(), F.lit("bad_utf8"))
        .when(F.col("_d").isNull(), F.lit("bad_json"))
        .when(
            F.col("_d.ts").isNull()
            | F.col("_d.price").isNull()
            | F.col("_d.currency").isNull()
            | (F.col("_d.currency") == ""),
            F.lit("bad_field"),
        )
    )
    return decoded.select(
        "partition", "offset", "timestamp", "_d.ts", "_d.price", "_d.currency", "_d.volume",
        reason.alias("reason"), "text",
    )


def ahead_of_publish(decoded: DataFrame, allowance_seconds: int = 60) -> DataFrame:
    """Records whose event time runs more than ``allowance_seconds`` ahead of publish time.

    Such a clock would push the watermark forward and close every window early.
    Needs ``ts`` and ``timestamp``; adds ``ahead_ms``.
    """
    ahead = F.unix_millis(F.col("ts")) - F.unix_millis(F.col("timestamp"))
    return decoded.where(F.col("ts").isNotNull() & (ahead > F.lit(allowance_seconds * 1000))).withColumn(
        "ahead_ms", ahead
    )


def within_clock_allowance(decoded: DataFrame, allowance_seconds: int = 60) -> DataFrame:
    """The complement of ``ahead_of_publish`` among records with an event time."""
    ahead = F.unix_millis(F.col("ts")) - F.unix_millis(F.col("timestamp"))
    return decoded.where(F.col("ts").isNotNull() & (ahead <= F.lit(allowance_seconds * 1000)))


def publish_lag_ms() -> Column:
    """Publish time minus event time in milliseconds (negative when the event time is ahead)."""
    return F.unix_millis(F.col("timestamp")) - F.unix_millis(F.col("ts"))
