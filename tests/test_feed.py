"""Feed normalisation, lenient and strict, on hand-made frames covering each fault."""

from pyspark.sql import functions as F

from tickbars.operators import feed

# A well-formed raw trade and its normalised form.
G = '{"p":1.5,"s":"AAA","t":1000,"v":2}'
g = (1.5, "AAA", "1970-01-01T00:00:01", 2.0)

# Made-up feed frames for the test; several are deliberately malformed.
FRAMES = [
    (1, '{"type":"trade","data":[{"p":1.5,"s":"AAA","t":1704067201999,"v":2,"c":["1"]},{"p":2,"s":"BBB","t":1704067202000,"v":0.5}]}'),
    (2, '{"type":"ping"}'),
    (3, '{"data":[]}'),
    (4, '{"data":null}'),
    (5, '{"data":' + G + "}"),
    (6, '{"data":[{}]}'),
    (7, '{"data":[{"p":null,"s":"AAA","t":1000,"v":2}]}'),
    (8, '{"data":[' + G + ',{"p":3,"s":"AAA","t":null,"v":1},' + G + "]}"),
    (9, '{"data":[' + G + ",7," + G + "]}"),
    (10, '{"data":[' + G + ',{"p":3,"s":"AAA","t":2000},' + G + "]}"),
    (11, '{"data":[{"p":3,"s":"AAA","t":"1000","v":1}]}'),
    (12, "{bad"),
    (13, '  {"data":[{"p":1,"s":"X","t":-1500,"v":1}, {"p":1,"s":"X","t":253402300800000,"v":1}]} \n'),
    (14, '{"data":[{"p":"1.5","s":5,"t":1.5e3,"v":true}]}'),
]


def frames_df(spark):
    return spark.createDataFrame(
        [(i, v) for i, v in FRAMES], "frame_id bigint, value string"
    ).withColumn("received_at", F.timestamp_seconds(F.lit(1704067210)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lenient(spark):
    out = feed.normalize(frames_df(spark), strict=False).select("frame_id", "pos", "price", "currency", "ts", "volume")
    assert rows(out) == sorted(
        [
            (1, 0, 1.5, "AAA", "2024-01-01T00:00:01", 2.0),
            (1, 1, 2.0, "BBB", "2024-01-01T00:00:02", 0.5),
            (6, 0, 0.0, "", "1970-01-01T00:00:00", 0.0),
            (7, 0, None, "AAA", "1970-01-01T00:00:01", 2.0),
            (8, 0, *g),
            (9, 0, *g),
            (10, 0, *g),
            (10, 1, 3.0, "AAA", "1970-01-01T00:00:02", 0.0),
            (10, 2, *g),
            (13, 0, 1.0, "X", "1969-12-31T23:59:58", 1.0),
            (14, 0, None, "5", "1970-01-01T00:00:01", None),
        ]
    )


def test_strict(spark):
    out = feed.normalize(frames_df(spark), strict=True).select("frame_id", "pos", "price", "currency", "ts", "volume")
    assert rows(out) == sorted(
        [
            (1, 0, 1.5, "AAA", "2024-01-01T00:00:01", 2.0),
            (1, 1, 2.0, "BBB", "2024-01-01T00:00:02", 0.5),
            (7, 0, None, "AAA", "1970-01-01T00:00:01", 2.0),
            (8, 0, *g),
            (9, 0, *g),
            (10, 0, *g),
            (13, 0, 1.0, "X", "1969-12-31T23:59:58", 1.0),
            (14, 0, None, "5", "1970-01-01T00:00:01", None),
        ]
    )


def test_rejects(spark):
    lenient = {r.frame_id: r.pos for r in feed.rejects(frames_df(spark), strict=False).collect()}
    strict = {r.frame_id: r.pos for r in feed.rejects(frames_df(spark), strict=True).collect()}
    assert lenient == {8: 1, 9: 1, 11: 0, 12: None, 13: 1}
    assert strict == {4: None, 5: None, 6: 0, 8: 1, 9: 1, 10: 1, 11: 0, 12: None, 13: 1}


def test_guard_flatten_and_times(spark):
    df = frames_df(spark)
    assert sorted(r.frame_id for r in feed.trade_frames(df).collect()) == [1, 3, 6, 7, 8, 9, 10, 11, 13, 14]
    flat = {(r.frame_id, r.pos): r.element for r in feed.flatten(df).collect()}
    assert flat[(9, 1)] == "7" and len(flat) == 17
    times = {(r.frame_id, r.pos): (r.t, r.iso) for r in feed.element_times(df).collect()}
    assert times[(1, 0)] == (1704067201999, "2024-01-01T00:00:01")
    assert times[(13, 0)] == (-1500, "1969-12-31T23:59:58")
    assert (13, 1) not in times and (14, 0) not in times and (11, 0) not in times


def test_normalisation_needs_no_shuffle(spark):
    plan = feed.normalize(frames_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_frames_landed_in_a_topic(spark):
    from tickbars.sources.frames import PARTITION_SHIFT, frames_from_records

    # Made-up topic records, each holding one frame; the last is deliberately not UTF-8.
    data = [
        (None, FRAMES[0][1].encode(), "feed", 0, 7, 0),
        (None, FRAMES[0][1].encode(), "feed", 0, 7, 0),
        (None, FRAMES[7][1].encode(), "feed", 1, 7, 0),
        (None, b"\xff{", "feed", 1, 8, 0),
    ]
    records = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, timestampType int").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1704067210))
    )
    frames = frames_from_records(records, "feed")
    trades = feed.normalize(frames.distinct()).select("frame_id", "pos", "price").collect()
    assert sorted(tuple(r) for r in trades) == [(7, 0, 1.5), (7, 1, 2.0), (PARTITION_SHIFT + 7, 0, 1.5)]
    rejected = {r.frame_id: r.pos for r in feed.rejects(frames.distinct()).collect()}
    assert rejected == {PARTITION_SHIFT + 7: 1, PARTITION_SHIFT + 8: None}
