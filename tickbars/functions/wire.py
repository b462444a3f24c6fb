"""Codecs for wire trades: JSON objects ``{price, currency, ts, volume}``.

Decoding never fails a job.  A value that is null, empty, not valid UTF-8 or
not a complete JSON object decodes to four NULLs, and a field of the wrong JSON
type becomes NULL without touching the others.  Values are parsed once into
Spark's VARIANT (``try_parse_json``), which keeps each field's JSON type, so
a quoted number can be told from a number and absent from null; everything
runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.timefmt import END_EPOCH_MS, MIN_EPOCH_MS, iso_to_timestamp

# A quoted number the relay writes: decimal or scientific notation, whole text.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def utf8_text(value: Column) -> Column:
    """Bytes to text when they are valid UTF-8, else NULL (no byte is replaced)."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def variant_is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def variant_is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def variant_string(v: Column) -> Column:
    """The content of a JSON string held in a variant; NULL for any other JSON type."""
    return F.when(variant_is_string(v), F.variant_get(v, "$", "string"))


# Stands behind a text in an array, to show where its value ends.
_END = "\u2403 end of text"


def end_marked(text: Column, parse: Callable[[Column], Column] = F.try_parse_json) -> Column:
    """``text`` parsed as the first of two array elements, the other a mark; read it with ``value_before_mark``.

    Spark's parser stops after the first value and ignores what follows.  Here
    whatever follows the text's value either breaks the array or moves the mark.
    """
    return parse(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def value_before_mark(marked: Column, kind: str = "variant") -> Column:
    """The one JSON value that ``end_marked`` text holds, as ``kind``; NULL if it holds anything else."""
    alone = (F.try_variant_get(marked, "$[1]", "string") == _END) & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(marked, "$[0]", kind))


def strict_json(text: Column, parse: Callable[[Column], Column] = F.try_parse_json, kind: str = "variant") -> Column:
    """Text that holds exactly one JSON value, white space around it allowed, as a variant; else NULL.

    For use inside an expression: a lambda binds the parsed text, so that it is
    parsed once.  Where the parsed text can be a column of its own,
    ``parsed.with_json`` is faster.
    """
    return F.get(F.transform(F.array(end_marked(text, parse)), lambda m: value_before_mark(m, kind)), F.lit(0))


# The four wire fields, each kept as a variant so its JSON type can be checked.
WIRE_FIELDS = "struct<ts: variant, price: variant, currency: variant, volume: variant>"


def wire_fields(text: Column) -> Column:
    """The wire fields of JSON text as ``struct<ts, price, currency, volume>`` of variants.

    NULL when the text is not a complete, valid JSON object (truncated text
    included); an absent key is a SQL NULL field and JSON null a variant null.
    """
    return strict_json(text, kind=WIRE_FIELDS)


def decode_trade(text: Column, numeric: str = "double", coerce: bool = False, text_times: bool = False) -> Column:
    """Decode wire-trade JSON text into ``struct<ts, price, currency, volume>``.

    ``ts`` is a JSON string ``yyyy-MM-ddTHH:mm:ss`` read as UTC or, unless only
    ``text_times`` are accepted, a JSON integer of seconds since 1970; times
    outside the years 1 to 9999 give NULL.  ``price`` and
    ``volume`` are JSON numbers of type ``numeric`` (``double`` or ``float``);
    with ``coerce`` a JSON string holding a whole decimal or scientific number is
    accepted too, as the relay writes them.  ``currency`` is a JSON string.
    Any other JSON type gives NULL for that field only.
    """
    return decode_fields(wire_fields(text), numeric=numeric, coerce=coerce, text_times=text_times)


def decode_fields(d: Column, numeric: str = "double", coerce: bool = False, text_times: bool = False) -> Column:
    """``decode_trade`` applied to the output of ``wire_fields``."""

    def number(v: Column) -> Column:
        value = F.when(variant_is_number(v), F.variant_get(v, "$", numeric))
        if coerce:
            quoted = variant_string(v)
            value = value.when(quoted.rlike(NUMERIC_TEXT), quoted.try_cast(numeric))
        return value

    ts = iso_to_timestamp(variant_string(d["ts"]))
    if not text_times:
        seconds = F.when(F.schema_of_variant(d["ts"]) == F.lit("BIGINT"), F.variant_get(d["ts"], "$", "bigint"))
        in_calendar = (seconds >= F.lit(MIN_EPOCH_MS // 1000)) & (seconds < F.lit(END_EPOCH_MS // 1000))
        ts = F.coalesce(ts, F.timestamp_seconds(F.when(in_calendar, seconds)))
    return F.when(
        d.isNotNull(),
        F.struct(
            ts.alias("ts"),
            number(d["price"]).alias("price"),
            variant_string(d["currency"]).alias("currency"),
            number(d["volume"]).alias("volume"),
        ),
    )


def decode_trade_strings(text: Column) -> Column:
    """Decode wire-trade JSON with all four fields as text, as the relay reads them.

    A JSON string gives its content, a JSON number the text of its value, and
    null or an absent key gives NULL.
    """
    return strings_from_fields(wire_fields(text))


def strings_from_fields(d: Column) -> Column:
    """``decode_trade_strings`` applied to the output of ``wire_fields``."""

    def as_text(v: Column) -> Column:
        return F.when(~F.is_variant_null(v), F.variant_get(v, "$", "string"))

    return F.when(
        d.isNotNull(),
        F.struct(
            as_text(d["price"]).alias("price"),
            as_text(d["currency"]).alias("currency"),
            as_text(d["ts"]).alias("ts"),
            as_text(d["volume"]).alias("volume"),
        ),
    )


def encode_trade(price: Column, currency: Column, ts_text: Column, volume: Column) -> Column:
    """A wire trade as UTF-8 JSON bytes, fields in wire order, nulls written as JSON null."""
    body = F.struct(
        price.alias("price"), currency.alias("currency"), ts_text.alias("ts"), volume.alias("volume")
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
