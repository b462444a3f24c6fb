"""Physical plans: pruning and pushdown reach the scan, joins with the instrument list broadcast, no Python."""

import os

from tests.conftest import data_root
from tickbars.plans import feed, topic


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(topic.records_to_candles(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,trades)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_json_is_parsed_once(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    for fn in (topic.publish_lag_by_symbol, topic.records_to_candles, feed.normalize_lenient, feed.frame_rejects_strict):
        plan = fn(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1, fn.__name__


def test_quarantine_and_trades_split_every_record_once(spark, work_dir):
    from pyspark.sql import functions as F

    from tickbars.plans import topic as topic_plans
    from tickbars.sources.tables import read_table

    data_dir = os.path.join(data_root(), "sf0.01")
    good, quarantine = topic_plans.decode_quarantine_tables(spark, data_dir, f"{work_dir}/validated")
    trades = read_table(spark, data_dir, "topic_records").where(F.col("topic") == "trades")
    ids = trades.select("partition", "offset").distinct()
    g, q = good.select("partition", "offset"), quarantine.select("partition", "offset")
    assert g.count() + q.count() == ids.count()
    assert g.intersect(q).count() == 0
    assert ids.subtract(g.union(q)).count() == 0
    assert good.where(F.col("ts").isNull() | F.col("price").isNull() | (F.col("currency") == "")).count() == 0
