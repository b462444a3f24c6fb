"""Command line and connector options."""

import subprocess
import sys
from tickbars.sources.kafka import topic_options


def test_topic_reader_options_start_at_earliest():
    opts = topic_options("broker:9092", "trades")
    assert opts["subscribe"] == "trades"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_second_stream_run_resumes(spark, work_dir):
    import os

    from tests.conftest import data_root

    source = spark.read.parquet(f"{data_root()}/sf0.001/topic_records.parquet").where("topic = 'trades'").limit(50)
    counts = []
    for run in (1, 2):
        source.coalesce(1).write.mode("append").parquet(f"{work_dir}/topic_records.parquet")
        args = [sys.executable, "-m", "tickbars", "stream", "relay", work_dir, f"{work_dir}/out", f"{work_dir}/checkpoint"]
        done = subprocess.run(args, capture_output=True, text=True, timeout=300, env=os.environ)
        assert done.returncode == 0, done.stderr[-2000:]
        counts.append(spark.read.parquet(f"{work_dir}/out").count())
    assert counts[0] > 0 and counts[0] == counts[1]
