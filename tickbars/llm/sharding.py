"""Deal records to weighted shards by rendezvous hashing of their keys.

Every shard draws a score from the key's hash, and the best one takes the
record.  A new shard can only win records for itself; none move between the
old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.text import read_documents

SHARDS = 24
#: Each shard's rows are numbered in so many parts at once.
PARTS = 1024


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, counted from 0, that wins ``key``; a shard's share of all keys is that of its weight. Null is a key too."""
    name = F.coalesce(key.cast("string"), F.lit(""))

    def arrival(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + F.lit(1)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[arrival(shard, weight) for shard, weight in enumerate(weights)]))["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", part_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, which counts each shard's rows from 0 without gaps.

    ``part_by`` columns deal a shard's rows to parts, numbered at the same time from where the parts before them end.
    """
    parted = rows.withColumn("slot_part", F.pmod(F.hash(*part_by), F.lit(PARTS)))
    sizes = parted.groupBy(shard, "slot_part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(shard).orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "slot_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slot_start"))
    within = F.row_number().over(Window.partitionBy(shard, "slot_part").orderBy(*part_by))
    # at most PARTS rows for each shard, whatever the input
    numbered = parted.withColumn("slot", within).join(F.broadcast(starts), [shard, "slot_part"])
    return numbered.withColumn("slot", F.col("slot_start") + F.col("slot") - 1).drop("slot_part", "slot_start")


def write_shards(docs: DataFrame, folder: str, weights: list[float]) -> None:
    """Write ``docs`` as Parquet with one sub-folder for each shard."""
    docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).write.partitionBy("shard").parquet(folder)


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard out of 24, its place there, and where it would go if there were one more."""
    text = F.col("text").cast("binary")
    key = F.col("doc_id")
    docs = read_documents(spark, sf_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    slots = number_slots(docs, part_by=("doc_id", "text_crc32"))
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
