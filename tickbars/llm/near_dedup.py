"""Group near-copies of documents: five-word shingles, weighted similarity of 0.8 or more.

Signatures are made by throwing darts.  Every occurrence of a shingle owns a
region of unit width, and hashed darts fall into it at a steady rate over
time.  A document sees the darts that fall early enough into its regions and
keeps, for each signature coordinate, the earliest.  Two documents agree on a
coordinate with the probability of their weighted Jaccard similarity, and a
long document costs hardly more than a short one, since its many regions need
little time to yield enough darts.

Documents with the same shingles form one class before anything is compared.
Classes that agree on a band of coordinates share a bucket.  A crowded bucket,
such as that of a form filled in many times, is first divided by the rarest
shingles of its classes, which two similar classes must share.  Then all classes
of a bucket are compared by their exact shingle weights: pair by pair in a small
one, block by block as products of matrices in one that is still crowded.  Linked
classes are joined into groups by label propagation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.text import ROW_KEY, RollingHash, LOWER, mix, read_documents, row_key, staged, text_blocks, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 coordinates: a pair at the threshold is missed with a probability of about 5 in 100,000.
BANDS, BAND_ROWS = 25, 5
_COORDINATES = BANDS * BAND_ROWS
#: Darts that a document expects to see before the first look; coordinates still empty then double its time.
_DARTS = _COORDINATES * (np.log(_COORDINATES) + 2)
_SHINGLE_BITS = np.uint64(40)
#: Counters that tell rare regions from common ones, a power of two; the driver holds them all.
REGION_COUNTERS = 1 << 20
#: Classes in a bucket that are still compared pair by pair.
PAIRED_CLASSES = 16
#: Classes and regions in a block of a crowded bucket, on average; every two blocks meet in one step, which holds both.
BLOCK_CLASSES, BLOCK_REGIONS = 512, 1 << 20


def shingle_regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, region) for every occurrence of a shingle, sorted; the n-th occurrence is a region of its own.

    Words are compared in lower case (A-Z).  A text of one to four words is one shingle.
    """
    starts, ends, first = words(data, offsets)
    hashes = RollingHash(LOWER[data]).ranges(starts, ends)
    counts = np.diff(first)
    width = np.minimum(SHINGLE_WORDS, np.maximum(counts, 1))
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.flatnonzero(np.arange(len(starts)) + width[text] <= first[1:][text])
    text = text[begins]
    shingle = np.zeros(len(begins), np.uint64)
    for i in range(SHINGLE_WORDS):
        there = i < width[text]
        shingle[there] = mix(shingle[there] + hashes[begins[there] + i] * np.uint64(2 * i + 3))
    order = (text.astype(np.uint64) << _SHINGLE_BITS) | (shingle >> (np.uint64(64) - _SHINGLE_BITS))
    order.sort()
    new = np.concatenate(([True], order[1:] != order[:-1])) if len(order) else np.zeros(0, bool)
    occurrence = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order.astype(np.int64)
    text, region = (order >> _SHINGLE_BITS).astype(np.int64), order & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1))
    return text, mix(region + (occurrence.astype(np.uint64) << _SHINGLE_BITS))


def dart_signatures(text: np.ndarray, region: np.ndarray, count: int) -> np.ndarray:
    """A row of coordinates for each of ``count`` texts; texts without regions have zeros."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full(count * _COORDINATES, empty, np.uint64)
    weight = np.bincount(text, minlength=count)
    until = np.where(weight, _DARTS / np.maximum(weight, 1), 0)
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[text]
        owner, dart, time = text[mine], region[mine], np.zeros(int(mine.sum()))
        while len(owner):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            early = time < until[owner]
            owner, dart, time = owner[early], dart[early], time[early]
            code = mix(dart)
            # the time's leading bits, then the dart's own, so that the smallest is the earliest dart
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (code >> np.uint64(32))
            np.minimum.at(signature, owner * _COORDINATES + (code % np.uint64(_COORDINATES)).astype(np.int64), value)
        open_texts &= (signature.reshape(count, -1) == empty).any(1)
        until[open_texts] *= 2
    signature[signature == empty] = 0
    return signature.reshape(count, _COORDINATES)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def signatures(texts: pa.Array) -> pa.Array:
    """Per text: ``shingles``, a hash of all regions, and ``bands``; null for a text without words."""
    keys, bands, known = [], [], []
    for _, offsets, data in text_blocks(texts):
        count = len(offsets) - 1
        text, region = shingle_regions(data, offsets)
        weight = np.bincount(text, minlength=count)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(region))))
        ends = np.cumsum(weight)
        keys.append(mix(total[ends] - total[ends - weight] + weight.astype(np.uint64)))
        rows = dart_signatures(text, region, count).reshape(count, BANDS, BAND_ROWS)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (count, 1))
        for i in range(BAND_ROWS):
            band = mix(band + rows[:, :, i])
        bands.append(band.reshape(-1))
        known.append(weight > 0)
    keys, bands, known = (np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in ((np.uint64, keys), (np.uint64, bands), (bool, known)))
    listed = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(_signed(bands)))
    return pa.StructArray.from_arrays([pa.array(_signed(keys)), listed], ["shingles", "bands"], mask=pa.array(~known))


def region_sets(texts: pa.Array) -> pa.Array:
    """Per text its regions as sorted 32-bit numbers, packed."""
    out = []
    for _, offsets, data in text_blocks(texts):
        text, region = shingle_regions(data, offsets)
        short = np.sort((text.astype(np.uint64) << np.uint64(32)) | (region >> np.uint64(32))).astype(np.uint32)
        out += [part.tobytes() for part in np.split(short, np.cumsum(np.bincount(text, minlength=len(offsets) - 1))[:-1])]
    return pa.array(out, pa.binary())


def region_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``counter`` and ``times``: how many regions of a task's packed sets fall to each counter that has any."""
    times = np.zeros(REGION_COUNTERS, np.int64)
    for batch in batches:
        for one in batch.column("regions"):
            np.add.at(times, np.frombuffer(one.as_py(), np.uint32) % REGION_COUNTERS, 1)
    counters = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(counters), pa.array(times[counters])], ["counter", "times"])


def rarest_regions(packed: pa.Array, times: np.ndarray, similarity: float) -> pa.Array:
    """Per packed set the ``regions`` among which it first meets every similar set, from rare to common.

    The first ``smaller`` of them are enough if the other set is the larger one.  Region r is as common as
    ``times[r % len(times)]`` says.  Regions that share a counter only seem more common than they are: any order
    that all sets have in common finds every similar pair.
    """
    regions, smaller = [], []
    for one in packed:
        one = np.frombuffer(one.as_py(), np.uint32)
        seen = times[one % len(times)]
        order = np.lexsort((one, seen))
        as_larger, as_smaller = (
            len(one) - int(np.ceil(share * len(one) - 1e-6)) + 1 for share in (similarity, 2 * similarity / (1 + similarity))
        )
        # a region that was counted once is in no other set
        alone = int((seen == 1).sum())
        regions.append(one[order[alone:as_larger]].view(np.int32))
        smaller.append(max(as_smaller - alone, 0))
    return pa.StructArray.from_arrays([pa.array(regions, pa.list_(pa.int32())), pa.array(smaller, pa.int32())], ["regions", "smaller"])


def similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two packed sets of regions."""
    out = []
    for one, other in zip(ones, others):
        one, other = np.frombuffer(one.as_py(), np.uint32), np.frombuffer(other.as_py(), np.uint32)
        both = np.sort(np.concatenate((one, other)), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(len(both) - shared, 1))
    return pa.array(out, pa.float64())


def shared_regions(sets: list[np.ndarray], ones: np.ndarray, others: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many regions each of the sets numbered ``ones`` shares with each of ``others``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, region, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    kept = common[region]
    owner, region = owner[kept], (np.cumsum(common) - 1)[region[kept]]
    order = np.argsort(region, kind="stable")
    owner, region = owner[order], region[order]
    out = np.zeros((len(ones), len(others)), np.float32)
    for first in range(0, int(common.sum()), columns):
        part = slice(*np.searchsorted(region, (first, first + columns)))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[part], region[part] - first] = 1
        out += held[ones] @ held[others].T
    return out


def block_links(bands: np.ndarray, sets: list[np.ndarray], block: np.ndarray, number: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the classes of one block with each other, or those of two blocks across.

    Gives each class the first one that it is linked with over any number of links, and its number of links.  Pairs
    that already share a band before ``number`` are left to that band.
    """
    ones, others = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    new = ones[:, None] != others
    for i in range(number):
        new &= bands[ones, i][:, None] != bands[others, i]
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if not new.any():
        return label, links
    sizes = np.array([len(s) for s in sets])
    shared = shared_regions(sets, ones, others)
    alike = new & (shared / (sizes[ones][:, None] + sizes[others] - shared) >= similarity)
    links[ones] = alike.sum(1)
    if block.min() != block.max():
        links[others] = alike.sum(0)
    one, other = np.nonzero(alike)
    one, other = ones[one], others[other]
    while (label[one] != label[other]).any():
        least = np.minimum(label[one], label[other])
        np.minimum.at(label, one, least)
        np.minimum.at(label, other, least)
        label = label[label]
    return label, links


def crowded_links(crowded: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a``, ``b`` and ``n_links`` from each step over blocks of crowded buckets: b has so many links and is joined with a."""
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_CLASSES, F.col("regions") / BLOCK_REGIONS))
    own = F.pmod(F.xxhash64("shingles", "number"), blocks)
    placed = crowded.select("shingles", "number", "band", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("met"))
    step = ["number", "band", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shingles")
        regions = [np.frombuffer(r, np.uint32) for r in rows["regions"]]
        block = rows["block"].to_numpy()
        shingles = rows["shingles"].to_numpy()
        label, links = block_links(np.stack(rows["bands"]), regions, block, int(rows["number"].iloc[0]), similarity)
        return pd.DataFrame({"a": shingles[label], "b": shingles, "n_links": links})[links > 0]

    met = placed.select("shingles", "block", *step).join(sets, "shingles")
    return met.groupBy("number", "band", "low", "high").applyInPandas(compare, "a bigint, b bigint, n_links bigint")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it is linked with over any number of links.

    ``links`` has columns a and b.  Each round takes the smallest label among neighbours, then that label's own label.
    """
    edges = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "near-copy-links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "near-copy-labels")
    while True:
        best = edges.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(best, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        labels = staged(nearer.join(jump, "label").select("node", "old", F.least("label", "far").alias("label")), "near-copy-labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("node", "label")


def parted(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``buckets`` without the pairs that can't be similar: each is divided into parts, which are buckets of their own.

    Let all regions be ordered from rare to common.  The first one that two similar classes share is then among the
    first ``n - similarity * n + 1`` of the larger class, and ``m - 2 * similarity / (1 + similarity) * m + 1`` of the
    smaller one, for n and m regions.  Classes that meet there, over any number of others, form a part, so no similar
    pair is lost.  A class that meets no other leaves its bucket.  Each task counts its regions in a table of fixed
    size, and then holds the sum of all tables, so only these first regions become rows and are shuffled to meet.
    """
    sets = sets.join(buckets.select("shingles").distinct(), "shingles", "left_semi")
    counted = sets.select("regions").mapInArrow(region_counts, "counter bigint, times bigint")
    counted = counted.groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(REGION_COUNTERS, np.int64)
    times[counted["counter"].to_numpy()] = counted["times"].to_numpy()
    rarest = F.arrow_udf(lambda regions: rarest_regions(regions, times, similarity), "struct<regions: array<int>, smaller: int>")
    first = sets.select("shingles", rarest("regions").alias("r")).select("shingles", "r.smaller", F.posexplode("r.regions").alias("place", "region"))
    first = staged(first.select("shingles", "region", (F.col("place") < F.col("smaller")).alias("smaller")), "near-copy-rare-regions")
    hubs = first.where("smaller").groupBy("region").agg(F.min("shingles").alias("a"))
    parts = connected(first.join(hubs, "region").select("a", F.col("shingles").alias("b")).where("a <> b"))
    divided = buckets.join(parts.withColumnRenamed("node", "shingles"), "shingles")
    return divided.select("shingles", "number", F.xxhash64("band", "label").alias("band"))


def sized(buckets: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Buckets of two classes or more with their ``size``, and the sum of their classes' ``regions`` if ``sizes`` has these."""
    rows = buckets if sizes is None else buckets.join(sizes, "shingles")
    sums = [F.count("*").alias("size"), *([] if sizes is None else [F.sum("n").alias("regions")])]
    return buckets.join(rows.groupBy("number", "band").agg(*sums).where("size > 1"), ["number", "band"])


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Row key, doc_id, group_id and n_links of every document.

    group_id is the smallest doc_id of the group, and n_links counts the classes of other shingles that are
    similar to the document's own.  A text without words, null included, has no copies: it is in no group, and its group_id is null.
    """
    signed = docs.select("doc_id", *row_key(), F.arrow_udf(signatures, "struct<shingles: bigint, bands: array<bigint>>")("text").alias("s"))
    members = staged(signed.select("doc_id", *ROW_KEY, "s.*"), "near-copy-signatures")
    classes = members.where("shingles is not null").groupBy("shingles").agg(F.min("doc_id").alias("first_id"))
    bands = members.select("shingles", F.posexplode("bands").alias("number", "band")).distinct()
    buckets = staged(sized(bands), "near-copy-buckets")
    wanted = buckets.select("shingles").distinct()
    one_each = members.groupBy("shingles").agg(F.min(F.struct(*ROW_KEY, "bands")).alias("k")).join(wanted, "shingles").select("shingles", "k.*")
    sets = docs.select(*row_key(), F.arrow_udf(region_sets, "binary")("text").alias("regions"))
    sets = sets.join(one_each.hint("shuffle_hash"), ROW_KEY).select("shingles", "regions", "bands").dropDuplicates(["shingles"])
    sets = staged(sets, "near-copy-regions")
    parts = parted(buckets.where(F.col("size") > PAIRED_CLASSES), sets, similarity)
    parts = staged(sized(parts, sets.select("shingles", (F.octet_length("regions") / 4).alias("n"))), "near-copy-parts")
    small = buckets.unionByName(parts.drop("regions")).where(F.col("size") <= PAIRED_CLASSES)
    small = small.groupBy("number", "band").agg(F.collect_list("shingles").alias("others"))
    each = small.select("number", F.explode("others").alias("a"), "others").select("number", "a", F.explode("others").alias("b"))
    pairs = staged(each.where("a < b").groupBy("a", "b").agg(F.min("number").alias("number")), "near-copy-candidates")
    one, other = (sets.select(F.col("shingles").alias(n), F.col("regions").alias(f"{n}_regions"), F.col("bands").alias(f"{n}_bands")) for n in "ab")
    compared = pairs.join(other, "b").join(one, "a")
    alike = F.arrow_udf(similarities, "double")("a_regions", "b_regions")
    # A pair counts in the first band that it shares, which may be one where its bucket is crowded.
    first_shared = F.array_position(F.zip_with("a_bands", "b_bands", lambda x, y: x == y), F.lit(True)) - 1
    similar = compared.select("a", "b", (first_shared == F.col("number")).cast("bigint").alias("n_links"), alike.alias("similarity"))
    links = staged(similar.where(F.col("similarity") >= similarity).drop("similarity"), "near-copy-similar")
    crowded = staged(crowded_links(parts.where(F.col("size") > PAIRED_CLASSES), sets, similarity), "near-copy-crowded")
    labels = connected(links.select("a", "b").unionByName(crowded.where("a <> b").select("a", "b")))
    counted = links.select(F.explode(F.array("a", "b")).alias("shingles"), "n_links").unionByName(crowded.select(F.col("b").alias("shingles"), "n_links"))
    degree = counted.groupBy("shingles").agg(F.sum("n_links").alias("n_links"))
    labelled = classes.join(labels.withColumnRenamed("node", "shingles"), "shingles", "left").withColumn("label", F.coalesce("label", "shingles"))
    named = labelled.groupBy("label").agg(F.min("first_id").alias("group_id"))
    groups = labelled.join(named, "label").join(degree, "shingles", "left").select("shingles", "group_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return members.select("doc_id", *ROW_KEY, "shingles").join(groups, "shingles", "left").drop("shingles")


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; texts without words all stay."""
    groups = near_copy_groups(docs, similarity).where("group_id is null or doc_id = group_id").select(*ROW_KEY, "group_id").distinct()
    rows = docs.select(*row_key(), F.struct("*").alias("doc")).join(groups, ROW_KEY)
    # rows repeated with the same doc_id and text share a key; of those one stays too
    copy = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_hash"))
    return rows.withColumn("copy", copy).where("copy = 1 or group_id is null").select("doc.*")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id of its group of near-copies."""
    return near_copy_groups(read_documents(spark, sf_dir)).select("doc_id", "group_id", "n_links")
