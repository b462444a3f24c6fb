"""Feed frames that land as records of a topic rather than as a table.

A feed client can publish each raw frame it receives to a topic.  These
records become the ``frame_id, received_at, value`` rows the feed jobs take,
in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.wire import utf8_text

# frame_id = partition * 2**40 + offset: unique across partitions and increasing
# with the offset inside each partition, for offsets below about 1.1e12.
PARTITION_SHIFT = 1 << 40


def frames_from_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Topic records holding one raw frame each, as feed frames.

    ``received_at`` is the record's publish time and ``value`` its UTF-8 text
    (NULL when the bytes are not UTF-8, which normalisation rejects as a whole
    frame).  Copies of a record get the same ``frame_id``, as copies of a
    landed frame do.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    frame_id = F.col("partition").cast("bigint") * F.lit(PARTITION_SHIFT) + F.col("offset")
    return records.select(
        frame_id.alias("frame_id"),
        F.col("timestamp").alias("received_at"),
        utf8_text(F.col("value")).alias("value"),
    )
