"""Token ids of a corpus as binary files, documents in ascending order of their ids.

``write_token_files`` leaves in a folder, for each part of the corpus:

- ``*.tokens``: all ids one after another as little-endian unsigned numbers, of 16 bits if
  the vocabulary allows it, else of 32;
- ``*.index``: where each document's ids end, and the document ids, both Elias-Fano encoded.

The table ``parts`` beside them names the files in order, with the number of ids
before each.  Files that it doesn't name are left over from tasks that ran twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.byte_tokens import byte_encoder
from tickbars.llm.elias_fano import EliasFano
from tickbars.llm.text import read_documents
from tickbars.workspace import new_run_dir

#: Ids read at a time; a longer document is read whole.
READ_IDS = 1 << 20
_PART = "part bigint, name string, width bigint, documents bigint, tokens bigint"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Write the token ids of every document's whole text to ``folder``, which all executors reach.

    Columns used: ``doc_id`` (a whole number) and ``text``. A null text counts as empty and so has only the end id.
    Documents without an id come first; those that share one stand together, ordered by a hash of their texts. An
    empty table gives no files. Texts are dealt to files by ranges of document ids and encoded as they are written, so
    a task holds one batch of texts at a time.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        encoder = byte_encoder(tokenizer_json)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        sizes, doc_ids, out = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.tokens")
            ids, bounds = encoder.ids(batch.column("text"))
            out.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{encoder.width}"))
            sizes.append(np.diff(bounds) + 1)
            doc_ids.append(batch.column("doc_id"))
        if out is None:
            return
        out.close()
        ends, doc_ids = np.cumsum(np.concatenate(sizes)), pa.chunked_array(doc_ids)
        known = doc_ids.drop_null().to_numpy()
        least = int(known[0]) if len(known) else 0
        with store.open_output_stream(f"{path}/{name}.index") as index:
            index.write(np.array([least, doc_ids.null_count], "<i8").tobytes())
            index.write(EliasFano.encode(ends).to_bytes())
            index.write(EliasFano.encode(known.astype(np.uint64) - np.uint64(least % (1 << 64))).to_bytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": encoder.width, "documents": len(ends), "tokens": int(ends[-1])}])

    ranged = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = sorted(ranged.mapInArrow(write, _PART).collect())  # one row for each file
    starts = np.concatenate(([0], np.cumsum([row["tokens"] for row in parts]))).astype(np.int64).tolist()
    rows = [(*row, start) for row, start in zip(parts, starts)]
    docs.sparkSession.createDataFrame(rows, f"{_PART}, start bigint").coalesce(1).write.parquet(f"{folder}/parts")


@dataclass
class TokenFile:
    """One part's files, open for reading."""

    ids: pa.NativeFile
    width: int
    ends: EliasFano
    doc_ids: EliasFano
    least: int
    nulls: int

    @classmethod
    def open(cls, folder: str, name: str, width: int) -> TokenFile:
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}/{name}.index") as file:
            raw = file.read()
        least, nulls = np.frombuffer(raw, "<i8", 2).tolist()
        ends, rest = EliasFano.from_bytes(raw[16:])
        return cls(store.open_input_file(f"{path}/{name}.tokens"), width, ends, EliasFano.from_bytes(rest)[0], least, nulls)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids from place ``first`` up to ``last``."""
        return np.frombuffer(self.ids.read_at((last - first) * self.width, first * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's ``i``-th document, found through the index alone."""
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are bytes of little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile.open(folder, row["name"], row["width"])
            ends = np.concatenate(([0], file.ends.values()))
            doc_ids = file.doc_ids.values() + file.least
            doc_ids = pa.concat_arrays([pa.nulls(file.nulls, pa.int64()), pa.array(doc_ids, pa.int64())])
            first = 0
            while first < len(doc_ids):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + READ_IDS, "right")) - 1)
                ids = file.read(int(ends[first]), int(ends[last])).astype("<u4")
                offsets = (4 * (ends[first : last + 1] - ends[first])).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [doc_ids[first:last], pa.array(ends[first:last] + row["start"]), pa.array(np.diff(ends[first : last + 1])), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                first = last

    parts = spark.read.schema(f"{_PART}, start bigint").parquet(f"{folder}/parts")
    each = parts.repartition(max(1, parts.count()))  # a task for each file
    return each.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and the checksum of its ids."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, sf_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
