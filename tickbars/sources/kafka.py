"""Kafka topics as sources, with the broker's record columns.

Spark's Kafka connector (``org.apache.spark:spark-sql-kafka-0-10_2.13``) must be
on the classpath.  Its rows have the same columns as ``schemas.TOPIC_RECORD``,
so every transform in the library accepts a live topic or its Parquet archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_options(
    servers: str, topic: str, starting_offsets: str = "earliest", min_partitions: int | None = None, **extra: str
) -> dict[str, str]:
    """Reader options for one topic.

    ``earliest`` starts a new query at the first retained record; once a
    checkpoint exists, Spark resumes from the offsets saved in it instead.
    Records that aged out before they were read fail the query, unless
    ``failOnDataLoss="false"`` is passed.  ``min_partitions`` splits large topic partitions into more Spark tasks, so
    a topic with few partitions still decodes on every core.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra)
    return opts


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **extra: str) -> DataFrame:
    """A topic as an unbounded stream of records."""
    return spark.readStream.format("kafka").options(**topic_options(servers, topic, starting_offsets, **extra)).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """The records a topic holds now, as a batch DataFrame."""
    opts = topic_options(servers, topic, "earliest", **extra)
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load()
