"""Wire-trade decoding and encoding."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbars.operators import records

T = "2024-01-01T00:00:01"
T_INSTANT = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)

# Made-up wire values for the test; several are deliberately broken JSON.
VALUES = [
    '{"price": 185.5, "currency": "AAA", "ts": "T", "volume": 10}',
    '{"price": 43210.123, "currency": "B", "ts": "T", "volume": 1e-05}',
    '{"price": "185.5", "currency": "AAA", "ts": "T", "volume": "10"}',
    '{"price": 1.50, "currency": "A", "ts": "nope", "x": 1}',
    '{"price": 1, "ts": 1704067201}',
    '{bad',
    "",
    None,
    '{"price": 47.0, "currency": "MERD", "ts": "T',
    '{"price": 2, "currency": "\\u00c5RSTA", "ts": "T", "volume": null, "note": "x"}',
    "[1, 2]",
]


def records_df(spark, values=VALUES):
    data = [(i, None if v is None else v.replace('"T"', f'"{T}"').replace('"T', f'"{T[:10]}').encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "offset bigint, value binary").select(
        F.lit("trades").alias("topic"), F.lit(0).alias("partition"), "offset", "value",
        F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(None).cast("binary").alias("key"),
    )


def micros(ts):
    return None if ts is None else int(ts.timestamp() * 1_000_000)


def decoded(df):
    out = df.select("offset", F.unix_micros("ts").alias("ts"), "price", "currency", "volume").orderBy("offset")
    return [tuple(r) for r in out.collect()]


def test_typed_double(spark):
    t = micros(T_INSTANT)
    assert decoded(records.decode_typed(records_df(spark))) == [
        (0, t, 185.5, "AAA", 10.0),
        (1, t, 43210.123, "B", 1e-05),
        (2, t, None, "AAA", None),
        (3, None, 1.5, "A", None),
        (4, t, 1.0, None, None),
        (5, None, None, None, None),
        (6, None, None, None, None),
        (7, None, None, None, None),
        (8, None, None, None, None),
        (9, t, 2.0, "ÅRSTA", None),
        (10, None, None, None, None),
    ]


def test_integer_times_are_seconds_unless_only_text_is_accepted(spark):
    times = ["1704067201", "-62135596800", "253402300799", "253402300800", "-62135596801", "1.0", "9" * 19, "9" * 30, '"1704067201"', "true"]
    df = records_df(spark, [f'{{"price": 1, "ts": {t}}}' for t in times])
    expected = [1704067201, -62135596800, 253402300799] + [None] * 7
    assert [r[1] for r in decoded(records.decode_typed(df))] == [None if s is None else s * 1_000_000 for s in expected]
    assert {r[1] for r in decoded(records.decode_typed(df, text_times=True))} == {None}


def test_typed_float_rounds_to_32_bits(spark):
    out = records.decode_typed(records_df(spark), numeric="float").where("offset = 1").first()
    assert out.price == 43210.12109375
    assert dict(records.decode_typed(records_df(spark), numeric="float").dtypes)["price"] == "float"


def test_coerce_reads_quoted_numbers(spark):
    out = {r.offset: (r.price, r.volume) for r in records.decode_typed(records_df(spark), coerce=True).collect()}
    assert out[2] == (185.5, 10.0)
    assert out[0] == (185.5, 10.0)


def test_strings(spark):
    out = {r.offset: (r.price, r.currency, r.ts, r.volume) for r in records.decode_strings(records_df(spark)).collect()}
    assert out[2] == ("185.5", "AAA", T, "10")
    assert float(out[1][0]) == 43210.123 and float(out[1][3]) == 1e-05
    assert out[4] == ("1", None, "1704067201", None)
    assert out[5] == (None, None, None, None) and out[8] == (None, None, None, None)


def test_variant_keeps_unknown_keys(spark):
    out = {r.offset: r.j for r in records.decode_variant(records_df(spark)).select("offset", F.to_json("payload").alias("j")).collect()}
    assert '"note":"x"' in out[9]
    assert out[5] is None and out[6] is None and out[7] is None
    assert out[10] == "[1,2]"


def test_utf8_check(spark):
    # Made-up values; b"\xc3\x28" is a deliberately invalid UTF-8 sequence.
    df = spark.createDataFrame([(0, b"ok"), (1, b""), (2, b"\xc3\x28"), (3, None)], "offset bigint, value binary")
    out = {r.offset: (r.valid, r.text) for r in records.value_utf8(df, keep=("offset",)).collect()}
    assert out == {0: (True, "ok"), 1: (True, ""), 2: (False, None), 3: (None, None)}


def test_encode_then_decode_round_trip(spark):
    trades = spark.createDataFrame(
        [(1, T_INSTANT, "AAA", 185.5, 10.0), (2, T_INSTANT, None, None, None), (3, T_INSTANT, "", 0.00012136, 1e-05), (4, T_INSTANT, "ÅRSTA", 1.0, 0.0)],
        "seq bigint, ts timestamp, currency string, price double, volume double",
    )
    enc = records.encode_keyed(trades, keep=("seq", "ts", "currency", "price", "volume"))
    assert enc.where("seq = 2").first().key is None and enc.where("seq = 3").first().key == bytearray(b"")
    back = records.decode_typed(enc.withColumnRenamed("seq", "offset").select("offset", "value"), keep=("offset",))
    got = sorted(tuple(r) for r in back.select("offset", "ts", "currency", "price", "volume").collect())
    want = sorted(tuple(r) for r in trades.collect())
    assert got == want
    first = enc.where("seq = 2").first().value.decode()
    assert first == '{"price":null,"currency":null,"ts":"2024-01-01T00:00:01","volume":null}'


def test_variant_decode_can_fail_on_invalid_json(spark):
    import pytest

    good = records_df(spark, ['{"a": 1}', None])
    assert records.decode_variant(good, fail_on_invalid=True).count() == 2
    with pytest.raises(Exception):
        records.decode_variant(records_df(spark, ["{bad"]), fail_on_invalid=True).collect()


symbols = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12))
numbers = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
seconds = st.integers(-62135596800, 253402300799)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(seconds, symbols, numbers, numbers), min_size=1, max_size=30))
def test_decode_inverts_encode(spark, trades):
    rows = [
        (i, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(seconds=s), c, p, v)
        for i, (s, c, p, v) in enumerate(trades)
    ]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, currency string, price double, volume double")
    enc = records.encode_keyed(df, keep=("seq",)).withColumnRenamed("seq", "offset")
    back = records.decode_typed(enc, keep=("offset",))
    got = sorted(tuple(r) for r in back.select("offset", F.unix_seconds("ts"), "currency", "price", "volume").collect())
    want = sorted(tuple(r) for r in df.select("seq", F.unix_seconds("ts"), "currency", "price", "volume").collect())
    assert got == want


# Made-up values; the first six are deliberately no single JSON value.
@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"price":1} x', False),
        ('{"price":1}}', False),
        ('{"price":1},{"price":2}', False),
        ('{"price":1},0] x', False),
        ("", False),
        ("[1", False),
        (' \n{"price":1}\t ', True),
        ("null", True),
    ],
)
def test_only_a_whole_value_is_json(spark, text, valid):
    from tickbars.functions.wire import strict_json

    row = spark.createDataFrame([(text,)], "t string").select(strict_json(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok == valid


def test_repeated_key_gives_its_last_value(spark):
    from tickbars.functions.wire import decode_trade

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        df = spark.createDataFrame([('{"price":1,"price":2,"currency":"A"}',)], "t string")
        assert df.select(decode_trade(F.col("t")).alias("d")).first().d.price == 2.0
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
