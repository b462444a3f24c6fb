"""Quality rules: plain counts of each text, and the perplexity of its characters.

A modified Kneser-Ney model of five-byte sequences is counted over all different texts.
It grows with the corpus, so Spark counts and smooths it as a table.  For scoring
it is cut into sorted arrays of bounded size, and every text meets each of them.
A sequence is scored as if it had been seen once less, or a text of rare
sequences would be predicted by its own counts.  Every language has its own band
of perplexities, set by the quartiles of its different texts; a document outside is
junk: too predictable below, too irregular above.  Copies of a text change neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import (
    ROW_KEY,
    SPACES,
    RollingHash,
    led_by_newlines,
    mix,
    read_documents,
    row_key,
    staged,
    sums_by_text,
    text_blocks,
    words,
)

ORDER = 5
#: Sequences in one of the model's arrays, which take 12 bytes each.
ARRAY_SEQUENCES = 1 << 22
#: Numbering codes by a table of all possible ones is quicker than sorting them, up to this many.
_TABLE_CODES = 1 << 26
#: A band reaches this many interquartile ranges beyond the quartiles.
BAND_WIDTH = 3.0
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"


def _folded() -> np.ndarray:
    """What each byte counts as: letters without case, and one sign each for digits, blanks, symbols and other marks.

    Bytes beyond ASCII stay as they are, so that all letters of other scripts differ.
    """
    out = np.full(256, ord("."), np.uint8)
    out[SPACES] = ord(" ")
    out[65:91] = out[97:123] = np.arange(97, 123)
    out[48:58] = ord("0")
    out[list(SYMBOLS)] = ord("#")
    out[128:] = np.arange(128, 256)
    return out


_FOLDED = _folded()


def numbered(codes: np.ndarray, limit: int) -> tuple[int, np.ndarray]:
    """How many different codes there are, all below ``limit``, and each one's number among them."""
    if limit > _TABLE_CODES:
        different, number = np.unique(codes, return_inverse=True)
        return len(different), number
    seen = np.zeros(limit, bool)
    seen[codes] = True
    different = np.flatnonzero(seen)
    number = np.empty(limit, np.int32)
    number[different] = np.arange(len(different), dtype=np.int32)
    return len(different), number[codes]


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different sequences of ``ORDER`` bytes, each as one integer, and the number of the one that ends at each byte.

    Bytes are folded, and blanks stand before a text's first one.
    """
    led, _ = led_by_newlines(data, offsets, ORDER - 1)
    led = _FOLDED[led]
    kinds, byte = numbered(led, 256)
    count, number = kinds, byte
    for size in range(2, ORDER + 1):
        count, number = numbered(number[:-1].astype(np.int64) * kinds + byte[size - 1 :], count * kinds)
    number = number[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1) * (ORDER - 1), np.diff(offsets))]
    return _packed(led, number, count, offsets)


def _packed(led: np.ndarray, number: np.ndarray, count: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the sequences that end inside a text their bytes, taken from any place where they occur."""
    place = np.full(count, -1, np.int64)
    place[number] = np.arange(len(number)) + np.repeat(np.arange(len(offsets) - 1) * (ORDER - 1), np.diff(offsets))
    inside = place >= 0  # the others reach from one text into the next one's newlines
    renumbered = np.cumsum(inside) - 1
    place = place[inside]
    code = np.zeros(len(place), np.int64)
    for i in range(ORDER):
        code = (code << 8) | led[place + i]
    return code, renumbered[number]


def count_sequences(docs: DataFrame) -> DataFrame:
    """``sequence`` and ``times`` over all different texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), 4 << 20):
                if len(data):
                    code, number = sequences(data, offsets)
                    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(np.bincount(number))], ["sequence", "times"])

    return docs.select("text").distinct().mapInArrow(count, "sequence bigint, times bigint").groupBy("sequence").agg(F.sum("times").alias("times"))


def _discounts(levels: list[DataFrame]) -> list[list[float]]:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more, for each length of sequence."""
    seen = [F.count_if(F.col("times") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    rows = reduce(DataFrame.unionByName, (level.agg(F.lit(size).alias("size"), *seen) for size, level in enumerate(levels))).collect()
    out = []
    for _, *numbers in sorted(rows):
        n1, n2, n3, n4 = (max(n, 1) for n in numbers)
        share = n1 / (n1 + 2 * n2)
        steps = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
        out.append([0.0, *(float(np.clip(step, 0.1, most)) for most, step in enumerate(steps, 1))])
    return out


def smooth(counts: DataFrame) -> DataFrame:
    """``sequence`` and ``bits``, what its last byte takes after the others if the sequence had occurred once less.

    A sequence has at most 256 neighbours on either side, so no key of these joins is a hot one.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):  # a shorter sequence counts once for each byte seen before it
        shorter = F.col("sequence").bitwiseAND((1 << 8 * size) - 1)
        levels.append(levels[-1].groupBy(shorter.alias("sequence")).agg(F.count("*").alias("times")))
    model = None
    for level, steps in reversed(list(zip(levels, _discounts(levels)))):
        size = ORDER - levels.index(level)

        def off(times: Column, steps: list[float] = steps) -> Column:
            return F.get(F.array(*map(F.lit, steps)), F.least(times, F.lit(3)).cast("int"))

        context = F.shiftright("sequence", 8).alias("context")
        contexts = level.groupBy(context).agg(F.sum("times").alias("total"), F.sum(off(F.col("times"))).alias("spare"))
        rows = level.select("*", context, F.col("sequence").bitwiseAND((1 << 8 * (size - 1)) - 1).alias("ending")).join(contexts, "context")
        if model is None:
            rows = rows.select("*", F.lit(1 / 256).alias("chance"), F.lit(1 / 256).alias("chance_less"))
        else:
            rows = rows.join(model.withColumnRenamed("sequence", "ending"), "ending")
        times, total, spare = F.col("times"), F.col("total"), F.col("spare")
        # with one occurrence less, a sequence seen once is new, and its ending has lost a neighbour
        less = F.when(times == 1, F.col("chance_less")).otherwise(F.col("chance"))
        spare_less = spare - off(times) + off(times - 1)
        model = rows.select(
            "sequence",
            ((times - off(times) + spare * F.col("chance")) / total).alias("chance"),
            F.when(total == 1, less).otherwise((times - 1 - off(times - 1) + spare_less * less) / F.greatest(total - 1, F.lit(1))).alias("chance_less"),
        )
    return model.select("sequence", (-F.log2("chance_less")).cast("float").alias("bits"))


def score_bits(docs: DataFrame) -> DataFrame:
    """Row key and ``bits``, the mean bits of a byte; null for an empty text.  Rows equal in id and text give one."""
    model = staged(smooth(staged(count_sequences(docs), "quality-sequences")), "quality-model")
    arrays = max(1, -(-model.count() // ARRAY_SEQUENCES))
    parts = []
    for i in range(arrays):
        # about ARRAY_SEQUENCES rows, whatever the size of the corpus
        table = model.where(F.pmod(F.xxhash64("sequence"), F.lit(arrays)) == i).toArrow().sort_by("sequence")
        known, bits = (table.column(name).to_numpy() for name in ("sequence", "bits"))
        parts.append(docs.select(*row_key(), _mean_bits(known, bits)("text").alias("bits")))
    return reduce(DataFrame.unionByName, parts).groupBy(*ROW_KEY).agg((F.avg("bits") * arrays).alias("bits"))


def _mean_bits(known: np.ndarray, bits: np.ndarray):
    """Column function from text to the bits of the sequences in one sorted array, as a share of all its bytes."""

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, offsets, data in text_blocks(texts, 1 << 20):
            cost = np.zeros(len(data), np.float32)
            if len(data) and len(known):
                code, number = sequences(data, offsets)
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                cost = np.where(known[at] == code, bits[at], np.float32(0))[number]
            with np.errstate(invalid="ignore"):
                out.append(sums_by_text(cost, offsets) / np.diff(offsets))
        return pa.array(np.concatenate(out), from_pandas=True)

    return F.arrow_udf(score, "double")


def count_repeats(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in a window of three words that the text holds more than once."""
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = RollingHash(data).ranges(starts, ends)
    covered = np.zeros(len(starts) + 2, bool)
    if len(starts) > 2:
        window = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) + text[2:].astype(np.uint64)
        inside = np.flatnonzero(text[:-2] == text[2:])
        _, which, times = np.unique(mix(window[inside]), return_inverse=True, return_counts=True)
        again = inside[times[which] > 1]
        for i in range(3):
            covered[again + i] = True
    return np.diff(first), np.bincount(text, covered[: len(text)], len(offsets) - 1).astype(np.int64)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(texts: pa.Array) -> pa.Array:
    """The counts of each text."""
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    parts = []
    for first, offsets, data in text_blocks(texts):
        n_words, repeats = count_repeats(data, offsets)
        in_word = ~SPACES[data] & ((data & 0xC0) != 0x80)
        sums = sums_by_text(np.column_stack((in_word, is_symbol[data])), offsets)
        lines = [repeated_lines(text.as_py()) for text in texts[first : first + len(n_words)]]
        parts.append((n_words, sums[:, 0], sums[:, 1], lines, repeats))
    columns = [np.concatenate(part) for part in zip(*parts)] or [np.zeros(0)] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(column.astype(np.int64)) for column in columns], list(_COUNTS))


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts, base_failed, kept and bits of every document.

    A text fails the base rules with fewer than 50 words, or if more than half of them lie in repeated windows.  Those
    that pass are kept if their bits lie in their language's band; documents without a language form one of their own.
    Null and empty texts have no words and so fail.
    """
    counts = F.arrow_udf(measures, ", ".join(f"{name} bigint" for name in _COUNTS).join(("struct<", ">")))
    measured = docs.select("doc_id", "lang", *row_key(), F.xxhash64("text").alias("text_hash"), counts("text").alias("m"))
    measured = measured.select("doc_id", "lang", *ROW_KEY, "text_hash", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = staged(measured.join(score_bits(docs), ROW_KEY).withColumn("base_failed", failed), "quality-measures")
    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    different = judged.where("not base_failed").groupBy(F.col("lang").alias("band"), "text_hash").agg(F.min("bits").alias("bits"))
    bands = different.groupBy("band").agg(quartiles.alias("q"))
    reach = BAND_WIDTH * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select("band", (F.col("q")[0] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest"))
    inside = F.coalesce(F.col("bits").between(F.col("lowest"), F.col("highest")), F.lit(False))
    rows = judged.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left")
    return rows.select("doc_id", "lang", *_COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "bits")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, and whether the rules keep it."""
    return judge_quality(read_documents(spark, sf_dir)).drop("lang")
