"""Approximate reports stay within their error bounds against exact brute-force answers."""

import math
import os

import duckdb

from tests.conftest import data_root
from tickbars.plans import topic


def duck(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ticks", "topic_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _ranks_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    allowed = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= allowed for r in ranks)


def test_lag_quantiles_within_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    lags = {}
    for r in topic._trade_lags(spark, data_dir).collect():
        lags.setdefault(r.currency, []).append(r.lag_ms)
    out = topic.publish_lag_quantiles(spark, data_dir).collect()
    assert {r.currency for r in out} == set(lags)
    for r in out:
        assert r.records == len(lags[r.currency])
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _ranks_ok(lags[r.currency], est, q)


def test_frame_lag_quantiles_within_rank_error(spark):
    from tickbars.plans import feed

    data_dir = os.path.join(data_root(), "sf0.01")
    lags = {}
    for r in feed._delivery_lags(spark, data_dir).collect():
        lags.setdefault(r.currency, []).append(r.lag_ms)
    out = feed.frame_lag_quantiles(spark, data_dir).collect()
    assert {r.currency for r in out} == set(lags)
    for r in out:
        assert r.trades == len(lags[r.currency])
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _ranks_ok(lags[r.currency], est, q)
