"""Read a topic archive in runs, each from where the one before it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
_PROGRESS = "topic string, `partition` int, last_offset bigint"


def unread(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Records beyond their partition's ``last_offset``, and all of partitions without one; each record once.

    ``progress`` has a row for each partition and run, of which the greatest holds.
    """
    reached = progress.groupBy(*PARTITION).agg(F.max("last_offset").alias("last_offset"))
    new = records.join(reached, PARTITION, "left").where("last_offset is null or offset > last_offset")
    return new.select(*records.columns).dropDuplicates([*PARTITION, "offset"])


def read_on(records: DataFrame, out: str, progress: str, run: int) -> None:
    """Write the unread records to ``out/run=N``, then save each partition's greatest offset in ``progress/run=N``.

    A run that failed before it saved its progress is repeated with the same number and replaces what it wrote.
    """
    spark = records.sparkSession
    # one scan, however many runs there were; this run's own progress is there if it failed after saving it
    before = spark.read.schema(f"{_PROGRESS}, run int").parquet(progress).where(F.col("run") < run) if run > 1 else spark.createDataFrame([], _PROGRESS)
    unread(records, before).write.mode("overwrite").parquet(f"{out}/run={run}")
    written = spark.read.schema(records.schema).parquet(f"{out}/run={run}")
    reached = written.groupBy(*PARTITION).agg(F.max("offset").alias("last_offset"))
    reached.write.mode("overwrite").parquet(f"{progress}/run={run}")
