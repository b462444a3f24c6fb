"""Remove every byte covered by a long string that occurs more than once in the corpus.

This is prefix-free parsing for a corpus that doesn't fit one machine.  A
rolling hash picks triggers, and each text falls into phrases from one trigger
to the next.  The choice depends on nearby bytes alone, and every string of the
searched length holds a trigger, so equal strings hold equal triggers.

The parse is sorted by trigger, then by phrase with the bytes that follow it.
Phrases that occur again with what follows need no closer look: all strings
that start in them repeat.  Where a trigger is shared but the phrases differ,
one of each kind goes to the dictionary, whose strings are then sorted
themselves.  Strings are ordered by hash instead of by their bytes, since only
equal neighbours matter.  Repetitive text thus costs one dictionary phrase
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import ROW_KEY, RollingHash, read_documents, row_key, staged, text_blocks

REPEAT_BYTES = 200
#: Bytes that a trigger's hash covers. Longer ones tell more strings apart at once but lie closer together:
#: from 48 to 130 bytes, prose in four languages gave nearly twice the phrases and under half the dictionary's strings.
TRIGGER_BYTES = 120
_PARSED = ["trigger", "context", *ROW_KEY, "begin"]


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def parse(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of one text: hash of the trigger, hash of the phrase with what follows, and where its strings start.

    A string of ``length`` bytes belongs to its first smallest trigger, and a phrase is where strings with the same
    one start, from ``begin`` to before ``end``.  No string occurs twice in a phrase.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolling = RollingHash(data)
    hashes = rolling.windows(min(TRIGGER_BYTES, length))
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    trigger = (smallest_ahead(ranked, len(hashes) - starts + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
    end = np.append(begin[1:], starts)
    return hashes[trigger[begin]], rolling.ranges(begin, end - 1 + length), begin, end


def parse_texts(length: int):
    """Map batches of row key and text to the texts' phrases, one row each."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in ROW_KEY]
            for first, offsets, data in text_blocks(batch.column("text")):
                found = [parse(data[start:stop], length) for start, stop in zip(offsets[:-1], offsets[1:])]
                row = np.repeat(np.arange(first, first + len(found)), [len(part[0]) for part in found])
                trigger, context, begin, end = map(np.concatenate, zip(*found))
                columns = [*(key[row] for key in keys), trigger.view(np.int64), context.view(np.int64)]
                columns += [begin.astype(np.int32), end.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*ROW_KEY, "trigger", "context", "begin", "end"])

    return phrases


def _run_of_each(*columns: np.ndarray) -> np.ndarray:
    """The number of the run of equal rows that each row belongs to."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _sorted_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield phrases that occur again (``repeated``) and those whose strings must be looked at one by one.

    Every batch stands for itself: what lies at its edge may go on in the next one and so counts as shared.
    """
    for batch in batches:
        if not len(batch):
            continue
        trigger, context = batch["trigger"].to_numpy(), batch["context"].to_numpy()
        by_trigger, by_context = _run_of_each(trigger), _run_of_each(trigger, context)
        repeated = np.bincount(by_context)[by_context] > 1
        first = np.concatenate(([True], by_context[1:] != by_context[:-1]))
        shared = np.bincount(by_trigger, first)[by_trigger] > 1
        shared |= (by_trigger == 0) | (by_trigger == by_trigger[-1])
        yield batch[repeated].assign(repeated=True)
        yield batch[shared & first].assign(repeated=False)


def _bytes_left(length: int):
    """Column function from packed text and its repeated ranges to what removing them gives."""

    def cut(texts: pa.Array, sizes: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for text, size, begin, end in zip(texts, sizes, begins, ends):
            size = size.as_py()
            data = np.frombuffer(pa.decompress(text.as_py(), size, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
            change = np.zeros(size + 1, np.int32)
            if begin.is_valid:
                np.add.at(change, begin.values.to_numpy(), 1)
                np.add.at(change, end.values.to_numpy() - 1 + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return F.arrow_udf(cut, "struct<n_removed: bigint, n_spans: bigint, kept: binary>")


def packed_texts(docs: DataFrame) -> DataFrame:
    """Row key, doc_id, n_bytes and the compressed text, which is what the joins move."""

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([pa.compress(t.as_py() or b"", "zstd", asbytes=True) for t in texts.cast(pa.binary())], pa.binary())

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select(*row_key(), "doc_id", size.alias("n_bytes"), F.arrow_udf(pack, "binary")("text").alias("packed"))


def repeated_ranges(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Row key, begin and end: strings of ``length`` bytes that start from begin to before end occur elsewhere too."""
    kinds = "row_hash bigint, row_check int, trigger bigint, context bigint, begin int, end int"
    phrases = docs.select(*row_key(), "text").mapInArrow(parse_texts(length), kinds)
    ordered = phrases.repartitionByRange(*_PARSED).sortWithinPartitions(*_PARSED)
    sorted_parse = staged(ordered.mapInPandas(_sorted_phrases, f"{kinds}, repeated boolean").select(*ROW_KEY, "begin", "end", "repeated"), "repeated-phrases")

    def strings(texts: pa.Array, sizes: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for text, size, begin, end in zip(texts, sizes, begins, ends):
            hashes = RollingHash(np.frombuffer(pa.decompress(text.as_py(), size.as_py(), "zstd"), np.uint8)).windows(length)
            begin, end = begin.values.to_numpy(), end.values.to_numpy()
            counts = end - begin
            at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            out.append({"string": hashes[at].view(np.int64), "begin": at.astype(np.int32)})
        return pa.array(out, pa.struct([("string", pa.list_(pa.int64())), ("begin", pa.list_(pa.int32()))]))

    dictionary = sorted_parse.where("not repeated").groupBy(*ROW_KEY).agg(*_lists())
    placed = packed_texts(docs).join(dictionary.hint("shuffle_hash"), ROW_KEY)
    hashed = F.arrow_udf(strings, "struct<string: array<bigint>, begin: array<int>>")("packed", "n_bytes", "begins", "ends")
    each = placed.select(*ROW_KEY, hashed.alias("s")).select(*ROW_KEY, F.explode(F.arrays_zip("s.string", "s.begin")).alias("s"))
    each = staged(each.select(*ROW_KEY, "s.*"), "repeated-strings")
    again = each.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    found = each.join(again, "string").select(*ROW_KEY, "begin", (F.col("begin") + 1).alias("end"))
    return sorted_parse.where("repeated").select(*ROW_KEY, "begin", "end").unionByName(found)


def _lists() -> list:
    both = F.collect_list(F.struct("begin", "end"))
    return [both["begin"].alias("begins"), both["end"].alias("ends")]


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the UTF-8 bytes left of each text.

    A byte goes if any string of ``length`` bytes over it starts anywhere else, in the same text or another, as the
    texts were before.  Repeated rows are each other's copies.  Null and short texts have no such string.
    """
    ranges = repeated_ranges(docs, length).groupBy(*ROW_KEY).agg(*_lists())
    rows = packed_texts(docs).join(ranges.hint("shuffle_hash"), ROW_KEY, "left")
    left = rows.select("doc_id", "n_bytes", _bytes_left(length)("packed", "n_bytes", "begins", "ends").alias("left"))
    return left.select("doc_id", "n_bytes", "left.*")


def substring_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and the SHA-256 of the bytes that are left."""
    left = without_repeats(read_documents(spark, sf_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
