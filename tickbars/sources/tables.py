"""Read the project's tables from a folder of Parquet files, as batch or stream.

Each table is ``<folder>/<name>.parquet``.  Reads declare the schema, so a job
sees the same types in batch and streaming, and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder``; the table may be one file or a folder of them."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a stream of appended files, whether it is one file or a folder of them.

    A stream takes no single file as its path but does take a pattern, so the
    last letter of the name is written as one.  New files that land in the
    table's folder, or in folders of it, are picked up by later runs on the same checkpoint.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}.parque[t]")


def stream_folder(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file under ``path`` (sub-folders included) as a stream of table ``name`` rows."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
