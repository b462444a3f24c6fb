"""Pack token sequences into as few fixed-length training sequences as possible.

Documents are tokenized once and cut only where they exceed the capacity.
Their pieces are dealt into groups of about equal tokens, and a grouping genetic
algorithm packs each group: a solution is a set of bins, crossover copies whole
well-filled bins from one parent into the other, drops bins that now hold a
piece twice, and puts the displaced pieces back by best fit.  Every group evolves on
several islands at once; between epochs the islands exchange their best
solutions.  Groups whose first best-fit solution meets the lower bound of
ceil(tokens / capacity) bins are finished and don't evolve.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import read_documents, staged
from tickbars.llm.tokens import word_encoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Sequences that a group's tokens fill: each group leaves about half a sequence empty. Very short pieces are so many that they end a group.
GROUP_SEQUENCES, GROUP_PIECES = 512, 1 << 18
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 2, 12, 6
#: Crossover copies bins filled to at least this share.
WELL_FILLED = 0.99

_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32 and, if asked for, the token ids.

    A null text counts as empty.  Each document ends with the end-of-document id, so none is without tokens.
    """
    kind = _PIECE if not keep_ids else pa.struct([*_PIECE, ("ids", pa.list_(pa.int32()))])

    def cut(texts: pa.Array) -> pa.Array:
        encoder, end = word_encoder(tokenizer_json), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        out = []
        for text in texts:
            ids = memoryview(encoder.ids(text.as_py() or "") + end)
            pieces = []
            for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                row = {"piece": number, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                pieces.append(row | ({"ids": np.frombuffer(part, "<i4")} if keep_ids else {}))
            out.append(pieces)
        return pa.array(out, pa.list_(kind))

    fields = "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    pieces = F.arrow_udf(cut, f"array<struct<{fields}>>")
    return docs.select("doc_id", F.explode(pieces(F.col("text").cast("string"))).alias("p")).select("doc_id", "p.*")


def filled(lengths: list[int], bin_: list[int]) -> int:
    return sum(map(lengths.__getitem__, bin_))


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put ``items``, longest first, each into the fullest bin that still has room, or into a new one."""
    room = sorted((capacity - filled(lengths, b), i) for i, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        length = lengths[item]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, into = room.pop(at)
            bins[into].append(item)
        else:
            free, into = capacity, len(bins)
            bins.append([item])
        insort(room, (free - length, into))
    return bins


def quality(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer bins are better; among equals, the one with fuller full bins, which leaves more room together."""
    return -len(bins), sum(filled(lengths, b) ** 2 for b in bins)


def crossover(lengths: list[int], one: list[list[int]], other: list[list[int]], capacity: int, rng) -> list[list[int]]:
    """Inject some of ``other``'s well-filled bins whole into ``one``; best-fit what they displace."""
    full = [b for b in other if filled(lengths, b) >= WELL_FILLED * capacity] or other
    injected = [list(full[i]) for i in rng.permutation(len(full))[: max(1, len(full) // 2)]]
    taken = {item for b in injected for item in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [item for item in b if item not in taken]
    return best_fit(lengths, displaced, injected + kept, capacity)


def mutate(lengths: list[int], bins: list[list[int]], capacity: int, rng) -> list[list[int]]:
    """Empty the least filled bin and a few others, and pack their pieces again."""
    least = min(range(len(bins)), key=lambda i: filled(lengths, bins[i]))
    opened = {least, *rng.integers(0, len(bins), 1 + len(bins) // 20).tolist()}
    loose = [item for i in opened for item in bins[i]]
    return best_fit(lengths, loose, [list(b) for i, b in enumerate(bins) if i not in opened], capacity)


def evolve(lengths: list[int], solutions: list[list[list[int]]], capacity: int, seed: int) -> list[list[list[int]]]:
    """Run some generations on one island and return its solutions, best first."""
    rng = np.random.default_rng(seed)
    bound = -(-sum(lengths) // capacity)
    while len(solutions) < POPULATION:
        solutions = [*solutions, mutate(lengths, solutions[0], capacity, rng)]
    population = sorted(((quality(lengths, bins), bins) for bins in solutions), reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0][1]) <= bound:
            break
        one, other = rng.choice(max(2, POPULATION // 2), 2, replace=False)
        child = crossover(lengths, population[one][1], population[other][1], capacity, rng)
        child = mutate(lengths, child, capacity, rng)
        population[-1] = quality(lengths, child), child
        population.sort(reverse=True)
    return [bins for _, bins in population]


def _bin_of_each(bins: list[list[int]], count: int) -> np.ndarray:
    out = np.empty(count, np.int32)
    for number, b in enumerate(bins):
        out[b] = number
    return out


def _bins(bin_of_each: np.ndarray) -> list[list[int]]:
    order = np.argsort(bin_of_each, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(bin_of_each[order])) + 1)]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` must be a written table, as it is read more than once.  Sequences are gapless from offset 0.
    """
    count, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_PIECES), -(-tokens // (GROUP_SEQUENCES * capacity)))
    dealt = pieces.withColumn("deal", F.monotonically_increasing_id())
    grouped = staged(
        dealt.groupBy(F.pmod(F.xxhash64("deal"), F.lit(groups)).alias("pack_group")).agg(
            F.collect_list(F.struct("length", F.struct(*pieces.columns).alias("row"))).alias("items")
        ),
        "packing-groups",
    )

    @F.pandas_udf("array<int>")
    def first_solution(lengths: pd.Series) -> pd.Series:
        return lengths.map(lambda n: _bin_of_each(best_fit(n.tolist(), list(range(len(n))), [], capacity), len(n)))

    @F.pandas_udf("array<array<int>>")
    def island(lengths: pd.Series, solutions: pd.Series, seed: pd.Series) -> pd.Series:
        def run(n, known, seed):
            best = evolve(n.tolist(), [_bins(np.asarray(s)) for s in known], capacity, seed)
            return [_bin_of_each(bins, len(n)) for bins in best[:2]]

        return pd.Series([run(*row) for row in zip(lengths, solutions, seed)])

    lengths = F.col("items.length")
    solved = grouped.select("pack_group", lengths.alias("lengths")).withColumn("solution", first_solution("lengths"))
    tokens = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    solved = staged(solved.withColumn("open", F.array_max("solution") + 1 > F.ceil(tokens / capacity)), "packing-first")
    evolving = solved.where("open").select("pack_group", "lengths", F.array("solution").alias("solutions"))
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(EPOCHS):
        islands = evolving.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))))
        seed = F.pmod(F.xxhash64("pack_group", "island", F.lit(epoch)), F.lit(1 << 31))
        evolved = islands.repartition(tasks, "pack_group", "island").withColumn("solutions", island("lengths", "solutions", seed))
        evolving = evolved.groupBy("pack_group").agg(
            F.first("lengths").alias("lengths"), F.flatten(F.collect_list("solutions")).alias("solutions")
        )
    fewest = F.array_min(F.transform("solutions", lambda s: F.struct(F.array_max(s).alias("last"), s.alias("solution"))))
    final = solved.where("not open").select("pack_group", "solution").unionByName(
        evolving.select("pack_group", fewest["solution"].alias("solution"))
    )
    by_bin = (
        grouped.join(final, "pack_group")
        .select("pack_group", F.explode(F.arrays_zip(F.col("solution").alias("bin"), F.col("items").alias("item"))).alias("x"))
        .groupBy("pack_group", F.col("x.bin").alias("bin"))
        .agg(F.collect_list("x.item").alias("items"))
    )
    ends = F.aggregate(
        "items",
        F.array(F.lit(0).cast("bigint")),
        lambda done, item: F.concat(done, F.array(F.element_at(done, -1) + item["length"])),
    )
    return (
        by_bin.withColumn("offsets", ends)
        .select((F.col("pack_group") * (1 << 24) + F.col("bin")).alias("sequence_id"), "offsets", F.posexplode("items"))
        .select("col.row.*", "sequence_id", F.get("offsets", F.col("pos")).alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place every document, whole where it fits, into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Repeated rows are
    packed as often as they occur; null and empty texts hold the end-of-document id alone; an empty table gives no rows.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = token_pieces(docs, path.read_text(encoding="utf-8"), capacity, keep_ids)
    return pack_pieces(staged(pieces, "packing-pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, sf_dir))
