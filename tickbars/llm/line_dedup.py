"""Remove lines that many documents repeat, such as menus, notices and licence headers.

Only 64-bit line hashes are moved, never text.  They are range-partitioned by
hash and document, so even one very common line is spread over many tasks, and
sorted within each partition.  One streaming pass then decides each run of
equal hashes; runs that touch a partition's edge may continue in the next one
and are settled afterwards from a few rows per partition.  The result is a
compressed bitmap per document that says which of its lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.text import ROW_KEY, read_documents, row_key, staged

MIN_DOCS = 10
MIN_CHARS = 1
_BLANKS = b" \t\n\x0b\x0c\r"
_SORTED = ["line_hash", *ROW_KEY, "position"]


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """line_hash, row key and position of each line with at least ``min_chars`` characters.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case.
    """

    def keys(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            lines = [line.strip(_BLANKS) for line in (text.as_py() or b"").lower().split(b"\n")]
            enough = [len(line) >= min_chars and (min_chars < 2 or len(line.decode()) >= min_chars) for line in lines]
            out.append([xxhash.xxh3_64_intdigest(line) - (1 << 63) if ok else None for line, ok in zip(lines, enough)])
        return pa.array(out, pa.list_(pa.int64()))

    lines = docs.select(*row_key(), F.posexplode(F.arrow_udf(keys, "array<bigint>")("text")).alias("position", "line_hash"))
    return lines.where("line_hash is not null").select(*_SORTED)


def _repeated(batches: Iterator[pd.DataFrame], min_docs: int) -> Iterator[pd.DataFrame]:
    """Stream sorted lines; yield those in ``min_docs`` documents or more, and what the partition's edges leave open.

    ``edge`` holds the hash of a run that touches the partition's start or end, and ``docs`` how many documents each
    row adds to it.  A run is held back only while it has fewer than ``min_docs`` documents.
    """
    held, first_run, decided = pd.DataFrame(), None, None

    def settle(rows: pd.DataFrame, at_end: bool) -> pd.DataFrame:
        nonlocal decided
        hashes = rows["line_hash"].to_numpy()
        new_run = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        new_doc = new_run.copy()
        for name in ROW_KEY:
            values = rows[name].to_numpy()
            new_doc[1:] |= values[1:] != values[:-1]
        position, run = rows["position"].to_numpy(), np.cumsum(new_run) - 1
        # copies of a whole row sort together, and each brings the document's first position again
        adds = position == position[np.flatnonzero(new_doc)][np.cumsum(new_doc) - 1]
        drop = np.bincount(run, adds)[run] >= min_docs
        edge = (hashes == first_run) | (at_end & (run == run[-1]))
        out = rows.assign(edge=np.where(edge, hashes, 0), is_edge=edge, docs=adds.astype(np.int64), dropped=drop)
        return out[drop | edge]

    for batch in batches:
        if not len(batch):
            continue
        if first_run is None:
            first_run = batch["line_hash"].iloc[0]
        if decided is not None:  # the rest of a run that has enough documents already
            same = batch["line_hash"].to_numpy() == decided
            if same.any():
                yield batch[same].assign(edge=decided, is_edge=True, docs=0, dropped=True)
                batch = batch[~same]
            if not len(batch):
                continue
            decided = None
        rows = pd.concat([held, batch]) if len(held) else batch
        last = rows["line_hash"].to_numpy() == rows["line_hash"].iloc[-1]
        if not last.all():
            yield settle(rows[~last], False)
        held = rows[last]
        tail = settle(held, True)
        if tail["dropped"].any():
            decided, held = rows["line_hash"].iloc[-1], held.iloc[:0]
            yield tail
    if len(held):
        yield settle(held, True)


def line_keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Row key, ``keep`` (a compressed bitmap with 0 for each line to drop) and ``lost`` (how many), where any are lost.

    Every line found in ``min_docs`` documents or more is dropped from all of them.  A repeated row counts as another
    document.  Lines after the bitmap's end stay.
    """
    lines = line_hashes(docs, min_chars)
    ranged = lines.repartitionByRange("line_hash", *ROW_KEY).sortWithinPartitions(*_SORTED)
    kinds = "line_hash bigint, row_hash bigint, row_check int, position int, edge bigint, is_edge boolean, docs bigint, dropped boolean"
    found = staged(ranged.mapInPandas(lambda batches: _repeated(batches, min_docs), kinds), "repeated-lines")
    # A partition leaves fewer than min_docs undecided documents at each edge; a run that it decided counts as enough.
    settled = F.sum("docs").over(Window.partitionBy("edge")) >= min_docs
    decided = found.where("is_edge and dropped").groupBy("edge").agg(F.lit(min_docs).cast("bigint").alias("docs"))
    undecided = found.where("is_edge and not dropped").select("edge", "docs", *ROW_KEY, "position")
    late = undecided.unionByName(decided, allowMissingColumns=True).withColumn("dropped", settled)
    dropped = found.where("dropped").select(*ROW_KEY, "position").unionByName(
        late.where("dropped and position is not null").select(*ROW_KEY, "position")
    )

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def pack(gone: np.ndarray) -> bytes:
            keep = np.ones(-(-(max(gone) + 1) // 8) * 8, bool)
            keep[gone] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return positions.map(pack)

    gone = dropped.groupBy(*ROW_KEY).agg(F.collect_set("position").alias("gone"))
    return gone.select(*ROW_KEY, bitmap("gone").alias("keep"), F.size("gone").cast("bigint").alias("lost"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, lost: str | None = None) -> DataFrame:
    """``docs`` with the text that the bitmaps leave; a text that loses no line stays as it was, null included.

    ``lost`` names one more column, for the number of lines that went.
    """

    def cut(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, keep in zip(texts, bitmaps):
            text = text.as_py()
            if keep.is_valid and text is not None:
                lines = text.split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[: len(lines)].tolist()
                text = "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :])
            out.append(text)
        return pa.array(out, pa.string())

    rows = docs.select(*row_key(), F.struct("*").alias("doc")).join(bitmaps.hint("shuffle_hash"), ROW_KEY, "left")
    kept = rows.withColumn("kept", F.arrow_udf(cut, "string")(F.col("doc.text"), F.col("keep")))
    columns = [F.col("kept").alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns]
    return kept.select(*columns, *([F.coalesce("lost", F.lit(0)).alias(lost)] if lost else []))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    Null and empty texts have no line to compare and stay.  Other columns stay as they are, whatever their names.
    """
    return keep_lines(docs, line_keep_bitmaps(docs, min_docs, min_chars))


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that is left."""
    docs = read_documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = line_keep_bitmaps(docs)
    before = docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("bigint"))
    after = keep_lines(before, bitmaps, lost="n_dropped")
    return after.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
