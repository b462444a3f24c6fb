"""Trade-feed frames: guard, flatten, normalise and reject.

A frame is a JSON document; trade frames hold a ``data`` array whose elements
are raw trades ``{"p": price, "s": symbol, "t": epoch ms, "v": volume}``.
Normalisation renames them to wire trades ``price, currency, ts, volume``.

Elements are handled in order and the first bad element ends its frame: the
trades before it stand, the frame is reported as a reject at that position,
and later frames carry on.  The cut is computed on the parsed array with
``transform``/``array_position``/``slice`` before the explode, so it needs no
window or shuffle; frames are independent rows and normalisation is a narrow,
map-only stage.

Two rule sets exist.  *Lenient*: absent keys take defaults (price 0, symbol
'', time 0, volume 0), data that is not an array is ignored, and an element is
bad when it is not an object or its ``t`` is null, not a number or outside
years 1-9999.  *Strict*: any absent key is also bad, and a ``data`` member
that is present but not an array rejects the whole frame.  In both, text that
is not JSON rejects the whole frame, and an explicit null price or volume
stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timefmt import END_EPOCH_MS, MIN_EPOCH_MS, epoch_ms_to_iso, epoch_ms_to_second
from tickbars.functions.wire import variant_is_number
from tickbars.operators.parsed import with_json

# Raw trade keys, each kept as a variant so that absent (SQL NULL), JSON null
# and the JSON type of each value can be told apart.
_ELEMENT = "struct<p: variant, s: variant, t: variant, v: variant>"


def _explode_positions(df: DataFrame, array_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``pos`` and ``_e`` for every element of ``array_col``.

    ``posexplode_outer`` followed by a filter on the position, rather than
    ``posexplode``: for the latter the optimizer infers a ``size(array) > 0``
    filter and pushes it beneath the projections, which repeats the whole JSON
    parse and cut inside the filter.
    """
    return df.select(*keep, F.posexplode_outer(array_col).alias("pos", "_e")).where(F.col("pos").isNotNull())


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``doc`` (the frame as VARIANT, NULL when not JSON), ``data`` and ``elements``.

    ``data`` is the data member (SQL NULL when absent, a variant null when
    null); ``elements`` is the array of raw trades as structs of variants
    (NULL unless data is an array; an element that is not an object is NULL).
    """
    parsed = with_json(frames, frames.columns, "doc", F.col("value"))
    return (
        parsed.withColumn("data", F.variant_get(F.col("doc"), "$.data", "variant"))
        .withColumn("_raw", F.try_variant_get(F.col("doc"), "$.data", "array<variant>"))
        .withColumn("elements", F.transform("_raw", lambda e: F.try_variant_get(e, "$", _ELEMENT)))
    )


def _t_fault(t: Column, strict: bool) -> Column:
    """Why an element's ``t`` is unusable, or NULL when it is fine."""
    ms = F.try_variant_get(t, "$", "double")
    absent = F.lit("t absent") if strict else F.lit(None).cast("string")
    return (
        F.when(t.isNull(), absent)
        .when(F.is_variant_null(t), F.lit("t null"))
        .when(~variant_is_number(t), F.lit("t not a number"))
        .when((ms < F.lit(MIN_EPOCH_MS)) | (ms >= F.lit(END_EPOCH_MS)), F.lit("t outside years 1-9999"))
    )


def element_fault(e: Column, strict: bool) -> Column:
    """Why a raw trade is bad, or NULL when it gives a trade."""
    fault = F.when(e.isNull(), F.lit("element not an object"))
    if strict:
        for key in ("p", "s", "t", "v"):
            fault = fault.when(e[key].isNull(), F.lit(f"{key} absent"))
    return F.coalesce(fault, _t_fault(e["t"], strict))


def with_cut(parsed: DataFrame, strict: bool) -> DataFrame:
    """Add ``first_bad`` (1-based position of the first bad element, 0 when none),
    ``fault`` (its reason) and ``kept`` (the elements before it)."""
    faults = F.transform("elements", lambda e: element_fault(e, strict))
    first_bad = F.array_position(F.transform(faults, lambda f: f.isNotNull()), True)
    return (
        parsed.withColumn("_faults", faults)
        .withColumn("first_bad", first_bad)
        .withColumn("fault", F.when(F.col("first_bad") > 0, F.element_at("_faults", F.col("first_bad").cast("int"))))
        .withColumn(
            "kept",
            F.when(F.col("first_bad") == 0, F.col("elements")).otherwise(
                F.slice("elements", F.lit(1), (F.col("first_bad") - 1).cast("int"))
            ),
        )
    )


def _number(v: Column, default: float | None) -> Column:
    value = F.when(v.isNotNull() & variant_is_number(v), F.try_variant_get(v, "$", "double"))
    if default is None:
        return value
    return F.when(v.isNull(), F.lit(default)).otherwise(value)


def _trade_fields(e: Column, strict: bool) -> list[Column]:
    t_ms = F.floor(F.try_variant_get(e["t"], "$", "double")).cast("bigint")
    if not strict:
        t_ms = F.when(e["t"].isNull(), F.lit(0).cast("bigint")).otherwise(t_ms)
    currency = F.try_variant_get(e["s"], "$", "string")
    if not strict:
        currency = F.when(e["s"].isNull(), F.lit("")).otherwise(currency)
    default = None if strict else 0.0
    return [
        _number(e["p"], default).alias("price"),
        currency.alias("currency"),
        epoch_ms_to_iso(t_ms).alias("ts"),
        _number(e["v"], default).alias("volume"),
        t_ms.alias("t_ms"),
    ]


def cut_frames(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Each frame parsed once: its columns, ``kept`` (the raw trades to use), and ``reason`` and ``bad_pos`` if it is rejected.

    Both ``trades`` and ``rejected`` read it, so a job that writes both can
    persist it.
    """
    cut = with_cut(parse_frames(frames), strict)
    whole = F.when(F.col("doc").isNull(), F.lit("frame is not valid JSON"))
    if strict:
        whole = whole.when(
            F.col("data").isNotNull() & F.col("elements").isNull(), F.lit("data is not an array")
        )
    pos = F.when(whole.isNull() & (F.col("first_bad") > 0), (F.col("first_bad") - 1).cast("int"))
    return cut.select(*frames.columns, "kept", F.coalesce(whole, F.col("fault")).alias("reason"), pos.alias("bad_pos"))


def trades(cut: DataFrame, strict: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The trades of ``cut_frames``, as ``normalize`` describes them."""
    exploded = _explode_positions(cut, "kept", ("frame_id", *extra))
    return exploded.select("frame_id", "pos", *_trade_fields(F.col("_e"), strict), *extra)


def rejected(cut: DataFrame) -> DataFrame:
    """The rejects of ``cut_frames``, as ``rejects`` describes them."""
    return cut.where(F.col("reason").isNotNull()).select("frame_id", F.col("bad_pos").alias("pos"), "reason", "value")


def normalize(frames: DataFrame, strict: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per trade: ``frame_id, pos, price, currency, ts, volume`` plus ``t_ms``
    (the trade time in epoch milliseconds) and any ``extra`` frame columns.

    ``pos`` is the 0-based index of the trade in its frame's data array.
    """
    return trades(cut_frames(frames, strict), strict, extra)


def rejects(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Frames that normalisation rejects: ``frame_id, pos, reason, value``.

    ``pos`` is NULL for a whole-frame reject (not JSON; in strict mode also a
    data member that is not an array), else the 0-based position of the first
    bad element.  At most one row per frame.
    """
    return rejected(cut_frames(frames, strict))


def trade_frames(frames: DataFrame) -> DataFrame:
    """Frames that are JSON objects whose data member is an array (empty included)."""
    return parse_frames(frames).where(F.col("elements").isNotNull()).select(*frames.columns)


def flatten(frames: DataFrame) -> DataFrame:
    """One row per data element of each trade frame: ``frame_id, pos, element`` (its JSON text)."""
    doc = with_json(frames, ("frame_id",), "_doc", F.col("value"))
    parsed = doc.select("frame_id", F.try_variant_get("_doc", "$.data", "array<variant>").alias("_a"))
    return _explode_positions(parsed, "_a", ("frame_id",)).select(
        "frame_id", "pos", F.to_json("_e").alias("element")
    )


def element_times(frames: DataFrame) -> DataFrame:
    """Every data element that is an object with an integer ``t`` inside years 1-9999:
    ``frame_id, pos, t, iso`` (``t`` as UTC text, truncated to the second)."""
    doc = with_json(frames, ("frame_id",), "_doc", F.col("value"))
    parsed = doc.select("frame_id", F.try_variant_get("_doc", "$.data", "array<variant>").alias("_a"))
    elems = _explode_positions(parsed, "_a", ("frame_id",))
    t = F.try_variant_get(F.col("_e"), "$.t", "variant")
    is_object = F.try_variant_get(F.col("_e"), "$", _ELEMENT).isNotNull()
    t_ms = F.try_variant_get(t, "$", "bigint")
    ok = (
        is_object
        & (F.schema_of_variant(t) == F.lit("BIGINT"))
        & (t_ms >= F.lit(MIN_EPOCH_MS))
        & (t_ms < F.lit(END_EPOCH_MS))
    )
    return elems.where(ok).select("frame_id", "pos", t_ms.alias("t"), epoch_ms_to_iso(t_ms).alias("iso"))


def frame_health(frames: DataFrame) -> DataFrame:
    """Per frame: whether it is JSON, a trade frame, how many trades it gives under
    lenient rules and whether it is cut at a bad element."""
    cut = with_cut(parse_frames(frames), strict=False)
    return cut.select(
        "frame_id",
        "received_at",
        F.col("doc").isNull().alias("whole_reject"),
        F.col("elements").isNotNull().alias("trade_frame"),
        F.when(F.col("kept").isNotNull(), F.size("kept")).otherwise(F.lit(0)).alias("trades"),
        (F.coalesce(F.col("first_bad"), F.lit(0)) > 0).alias("element_reject"),
    )


def trade_event_time(t_ms: Column) -> Column:
    """A normalised trade's event time: its ``ts`` text read back as a UTC instant."""
    return epoch_ms_to_second(t_ms)
