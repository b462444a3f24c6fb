"""Tell a text's language by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, counted once
and then frozen.  A byte costs as many bits as the longest known context
says; where a context hasn't seen the byte, an escape is paid and the next
shorter one is asked.  The language that would code the text in the fewest bits
is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import LOWER, held_out, led_by_newlines, read_documents, sums_by_text, text_blocks

ORDER = 4
#: At most about this many labelled documents train the model, shared out evenly among the languages.
TRAINING_ROWS = 8_000
UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTrees:
    """All languages' trees side by side: a column for each language.

    ``keys[n]`` has the sorted sequences of n bytes that any language has seen and ``bits[n]`` what their last byte
    costs; ``contexts[n]`` and ``escapes[n]`` have the price of leaving a context of n bytes.
    """

    languages: list[str]
    keys: dict[int, np.ndarray]
    bits: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    escapes: dict[int, np.ndarray]

    def cost(self, sequences: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each sequence's last byte after those before it, for every language."""
        if not order:
            return np.full((len(sequences), len(self.languages)), 8.0, np.float32)
        at, known = _find(self.keys[order], sequences)
        out = self.bits[order][at]
        new = np.flatnonzero(~known)
        if len(new):
            context, left = _find(self.contexts[order - 1], sequences[new] >> np.uint32(8))
            shorter = sequences[new] & np.uint32((1 << 8 * (order - 1)) - 1)
            out[new] = self.cost(shorter, order - 1) + self.escapes[order - 1][context] * left[:, None]
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def byte_sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (A-Z in lower case) packed with the three before it, and where the texts' sequences begin."""
    led, bounds = led_by_newlines(LOWER[data], offsets, ORDER - 1)
    led = led.astype(np.uint32)
    packed = led[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= led[ORDER - 1 - back : len(led) - back] << np.uint32(8 * back)
    keep = np.arange(len(data)) + np.repeat(bounds[:-1], np.diff(offsets)) - np.repeat(offsets[:-1], np.diff(offsets))
    return packed[keep], offsets


def build_trees(languages: list[str], language: np.ndarray, sequence: np.ndarray, times: np.ndarray) -> ContextTrees:
    """Trees from how often each language has seen each sequence of four bytes."""
    trees = ContextTrees(languages, {}, {}, {}, {})
    for order in range(1, ORDER + 1):
        part = sequence & np.uint32((1 << 8 * order) - 1)
        keys, row = np.unique(part, return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        np.add.at(counts, (row, language), times)
        contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, counts)
        np.add.at(kinds, context, counts > 0)
        room = np.maximum(total + kinds, 1)
        escapes = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / room), 0)
        shorter = trees.cost(keys & np.uint32((1 << 8 * (order - 1)) - 1), order - 1)
        seen = -np.log2(np.maximum(counts, 1) / room[context])
        trees.keys[order], trees.contexts[order - 1] = keys, contexts
        trees.bits[order] = np.where(counts > 0, seen, escapes[context] + shorter).astype(np.float32)
        trees.escapes[order - 1] = escapes.astype(np.float32)
    return trees


def is_drawn(language: Column, rows: dict[str, int], training_rows: int) -> Column:
    """Whether a document trains its language, by a hash of its id; each language gets an equal share of ``training_rows``.

    ``rows`` has the number of documents by language. The hash is compared in full, so that the largest ones are drawn from too.
    """
    share = {name: min(1.0, training_rows / len(rows) / count) for name, count in rows.items()}
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53) < shares[language]


def fit_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> ContextTrees | None:
    """Learn from the documents that name a language, but for the held-out fourth; None if there are none.

    At most about ``training_rows`` of them are used, however many there are, drawn by a hash of their ids.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    rows = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not rows:
        return None
    languages = sorted(rows)
    sample = known.where(is_drawn(F.col("lang"), rows, training_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for first, offsets, data in text_blocks(batch.column("text")):
                number = np.array([languages.index(name) for name in names[first : first + len(offsets) - 1]], np.uint64)
                sequences, bounds = byte_sequences(data, offsets)
                both, times = np.unique((np.repeat(number, np.diff(bounds)) << np.uint64(32)) | sequences, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64)), pa.array(times)], ["both", "times"])

    counted = sample.mapInArrow(count, "both bigint, times bigint").groupBy("both").agg(F.sum("times").alias("times")).toPandas()
    if counted.empty:
        return None
    both = counted["both"].to_numpy(np.int64)
    return build_trees(languages, both >> 32, (both & 0xFFFFFFFF).astype(np.uint32), counted["times"].to_numpy(float))


def detect_language(trees: ContextTrees | None):
    """Column function from text to ``lang`` and ``score``, the chance of that language against the others.

    A null text or one without any letter is ``und`` with score 0, as is every text if no language was learned.
    """

    def detect(texts: pa.Array) -> pa.Array:
        found, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first, offsets, data in text_blocks(texts) if trees else ():
            sequences, bounds = byte_sequences(data, offsets)
            bits = sums_by_text(trees.cost(sequences), bounds)
            best = bits.argmin(1)
            chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            for row, (language, score) in enumerate(zip(best, chance), first):
                if any(map(str.isalpha, texts[row].as_py() or "")):
                    found[row], scores[row] = trees.languages[language], score
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(detect, "struct<lang: string, score: double>")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language by its text, with those that training never saw marked as held out."""
    docs = read_documents(spark, sf_dir)
    found = docs.select("doc_id", held_out().alias("held_out"), detect_language(fit_languages(docs))("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
