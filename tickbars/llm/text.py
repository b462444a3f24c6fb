"""Helpers shared by the text operators: Arrow text as numpy bytes, word hashes, row keys, staged tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.workspace import new_run_dir

#: Bytes of text that one step of numpy work covers; a longer text is taken alone. A step may need a hundred times as much memory.
BLOCK_BYTES = 1 << 18

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Hashes of any ranges of a byte array in constant time each, from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray):
        powers, self._back = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the window that begins at each position."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._back[:count])


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, UTF-8 bytes) for runs of whole texts; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts and ends in ``data``, and each text's first word index."""
    space = SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1] if len(data) else space
    after = np.concatenate((space[1:], [True])) | edge[1:] if len(data) else space
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def row_key() -> list[Column]:
    """96 bits that name a document row by its id and text; rows equal in both share the key."""
    return [F.xxhash64("doc_id", "text").alias("row_hash"), F.hash("doc_id", "text").alias("row_check")]


ROW_KEY = ["row_hash", "row_check"]


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps survive lost executors."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """Every fourth document by the checksum of its id stays out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def led_by_newlines(data: np.ndarray, offsets: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text with ``lead`` newlines before it, so that its first bytes have a context that isn't another text's."""
    out = np.full(len(data) + lead * (len(offsets) - 1), 10, np.uint8)
    shift = np.arange(1, len(offsets)) * lead
    out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data
    return out, offsets + np.concatenate(([0], shift))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (a row for each byte) over every text."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]
