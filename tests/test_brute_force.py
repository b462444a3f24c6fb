"""Queries without reference SQL against brute-force Python, at sf0.01 and on the odd tables.

Records are decoded one by one with the standard ``json`` module and compared
with what the Spark jobs return, numbers by value.
"""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tickbars.plans import feed, topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _object(value):
    """The JSON object a record value holds, or None."""
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def _same_value(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and not isinstance(a, bool):
        return isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-12, abs_tol=0)
    if isinstance(a, str):
        return a == b
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    if isinstance(a, dict):
        return isinstance(b, dict) and a.keys() == b.keys() and all(_same_value(a[k], b[k]) for k in a)
    return a == b


def _text_matches(expected, got):
    if expected is None:
        return got is None
    if isinstance(expected, str):
        return got == expected
    if isinstance(expected, bool):
        return got == json.dumps(expected)
    if isinstance(expected, (int, float)):
        return got is not None and math.isclose(float(got), float(expected), rel_tol=1e-12)
    return got is not None and _same_value(json.loads(got), expected)


def test_decode_strings(spark, data_dir):
    expected = {}
    for r in _rows(data_dir, "topic_records"):
        doc = _object(r["value"])
        expected[(r["topic"], r["partition"], r["offset"])] = tuple(
            (doc or {}).get(f) if doc is not None else None for f in ("price", "currency", "ts", "volume")
        )
    got = {(r.topic, r.partition, r.offset): (r.price, r.currency, r.ts, r.volume) for r in topic.decode_strings(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in expected if not all(_text_matches(e, g) for e, g in zip(expected[k], got[k]))]
    assert not bad, bad[:5]


def test_frames_flatten(spark, data_dir):
    expected = {}
    for r in _rows(data_dir, "feed_frames"):
        try:
            doc = json.loads(r["value"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for pos, e in enumerate(doc["data"]):
                expected[(r["frame_id"], pos)] = e
    got = {(r.frame_id, r.pos): json.loads(r.element) for r in feed.frames_flatten(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(_same_value(expected[k], got[k]) for k in expected)
