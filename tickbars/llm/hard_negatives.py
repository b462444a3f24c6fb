"""Hard negatives for anchors among vectors: rows of another label whose score comes close to a positive's.

Anchors are joined into a tree of short edges.  A row's score at an anchor differs
from that at the anchor above it by at most the edge's length times the row's norm,
so the scores above give bounds below, and only rows whose bounds reach into a wanted
window of scores are scored again.  Rows and anchors meet in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import staged

#: Rows, and anchors, that meet at a time.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 2_048


@dataclass(frozen=True)
class Block:
    """Some vectors side by side, those that are shorter than others filled up with zeros."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray]) -> Block:
        """One vector for each id: of rows that share one, that with the least label, then with the least vector."""
        sizes = np.array([len(vector) for vector in vectors])
        matrix = np.zeros((len(vectors), max(sizes, default=0)))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.concatenate([np.zeros(0), *vectors])
        order = np.lexsort((labels, ids))
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*matrix.T[::-1], labels, ids))
        first = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))] if len(ids) else order
        return cls(ids[first], labels[first], matrix[first])


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges (point, the point above it, length) of a least spanning tree, each after the one above it; the root is above itself."""
    if not len(points):
        return []
    squares = (points**2).sum(1)
    near, above, out = np.full(len(points), np.inf), np.zeros(len(points), int), []
    near[0] = 0
    left = np.ones(len(points), bool)
    for _ in range(len(points)):
        at = int(np.where(left, near, np.inf).argmin())
        left[at] = False
        out.append((at, int(above[at]), float(near[at])))
        length = np.sqrt(np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0))
        closer = left & (length < near)
        near[closer], above[closer] = length[closer], at
    return out


def _wide(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks' vectors with the same number of components."""
    size = max(anchors.vectors.shape[1], rows.vectors.shape[1])
    return tuple(np.pad(block.vectors, ((0, 0), (0, size - block.vectors.shape[1]))) for block in (anchors, rows))


def best_in_windows(
    anchors: Block, tree: list[tuple[int, int, float]], windows: list[np.ndarray], rows: Block, keep: int, same_label: bool
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and window of scores, the first ``keep`` of ``rows`` in it: (anchor, window, row numbers, scores).

    Higher scores come first, and of equal ones the lesser id. Only rows of the anchor's label count, or only others, and
    never the anchor itself.
    """
    points, candidates = _wide(anchors, rows)
    norms = np.sqrt((candidates**2).sum(1))
    below = np.bincount([above for at, above, _ in tree if at != above], minlength=len(points))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, above, length in tree:
        if at == above:
            low, high = np.full(len(candidates), -np.inf), np.full(len(candidates), np.inf)
        else:
            slack = length * norms * (1 + 1e-9) + 1
            low, high = bounds[above][0] - slack, bounds[above][1] + slack
            below[above] -= 1
            if not below[above]:
                del bounds[above]
        wanted = ((rows.labels == anchors.labels[at]) == same_label) & (rows.ids != anchors.ids[at])
        reach = np.zeros(len(candidates), bool)
        for least, most in windows[at]:
            sure = low[wanted & (low >= least) & (high <= most)]
            if len(sure) >= keep:  # so many rows are in the window that it can begin higher
                least = np.partition(sure, len(sure) - keep)[len(sure) - keep]
            reach |= (high >= least) & (low <= most)
        again = np.flatnonzero(reach & wanted) if below[at] == 0 else np.flatnonzero(reach)
        scores = candidates[again] @ points[at] if len(again) < len(candidates) else candidates @ points[at]
        low[again] = high[again] = scores
        if below[at]:
            bounds[at] = low, high
        scores, again = scores[wanted[again]], again[wanted[again]]
        for number, (least, most) in enumerate(windows[at]):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            if len(inside) > keep:
                inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - keep)[len(inside) - keep]]
            inside = inside[np.lexsort((rows.ids[again[inside]], -scores[inside]))][:keep]
            yield at, number, again[inside], scores[inside]


def _block(table: pa.Table) -> Block:
    vectors = table["vector"].combine_chunks()
    flat, ends = vectors.values.to_numpy(zero_copy_only=False).astype(float), vectors.offsets.to_numpy()
    return Block.of(table["vec_id"].to_numpy(), table["label"].to_numpy(), [flat[a:b] for a, b in pairwise(ends)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """Neighbouring rows of one ``block`` and ``anchor_group``."""
    parts: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("block", "anchor_group")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for first, last in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if first < last:
                if parts and key != keys[:, first].tolist():
                    yield *key, pa.Table.from_batches(parts)
                    parts = []
                key = keys[:, first].tolist()
                parts.append(batch.slice(first, last - first))
    if parts:
        yield *key, pa.Table.from_batches(parts)


def _first_in_windows(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], keep: int, same_label: bool) -> DataFrame:
    """``best_in_windows`` over all ``rows``, for ``anchors`` with their ``windows``: anchor_id, window, rank, other_id, score.

    Rows are dealt to blocks, and each block gets all anchors behind its rows. A task holds one block and one group of
    anchors at a time.
    """
    blocks, groups = (max(1, math.ceil(count / size)) for count, size in zip(counts, (BLOCK_ROWS, BLOCK_ANCHORS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for block, group, table in _runs(batches):
            if group < 0:
                held = block, _block(table)
            elif held and held[0] == block:
                rows, anchors = held[1], _block(table)
                windows = dict(zip(table["vec_id"].to_pylist(), table["windows"].to_pylist()))
                bounds = [np.array(windows[i], float).reshape(-1, 2) for i in anchors.ids.tolist()]
                columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
                for at, number, found, scores in best_in_windows(anchors, spanning_tree(anchors.vectors), bounds, rows, keep, same_label):
                    for column, values in zip(columns, (np.full(len(found), anchors.ids[at]), np.full(len(found), number), rows.ids[found], scores)):
                        column.append(values.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in columns], ["anchor_id", "window", "other_id", "score"])

    part = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    copies = anchors.select("*", part(groups).alias("anchor_group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    both = rows.select("*", F.lit(-1).alias("anchor_group"), part(blocks).alias("block")).unionByName(copies, allowMissingColumns=True)
    dealt = both.repartition(blocks, "block").sortWithinPartitions("block", "anchor_group")
    found = dealt.mapInArrow(run, "anchor_id bigint, window bigint, other_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of another label within a share of the positive's score.

    Columns used: ``vec_id`` and ``label`` (whole numbers) and ``vector``, an array of whole numbers; rows where any of
    them or any component is null take no part. A score is the inner product, exact up to 2**53; a shorter vector counts as
    filled up with zeros. An anchor's positives are its first rows of the same label. Higher scores come first, and of
    equal ones the lesser id. Of rows that share an id one counts, that with the least label and vector. An anchor
    without positives, and a positive without such negatives, give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    usable = rows.where(whole).select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"))
    usable = staged(usable, "vectors")
    anchors = usable.where(is_anchor)
    counts = usable.count(), anchors.count()
    everything = F.array(F.array(F.lit(-math.inf), F.lit(math.inf)))
    best = _first_in_windows(usable, anchors.withColumn("windows", everything), counts, positives, same_label=True)
    least, most = (F.expr(f"({percent} * score + {more}) div 100").cast("double") for percent, more in ((least_percent, 99), (most_percent, 0)))
    window = F.when(F.col("score") >= 0, F.array(least, most)).otherwise(F.array(F.lit(1.0), F.lit(0.0)))
    best = staged(best.select(F.col("anchor_id"), (F.col("rank") - 1).cast("bigint").alias("window"), "other_id", "score", window.alias("bounds")), "positives")
    # at most ``positives`` entries for each anchor
    wanted = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("window", "bounds"))).alias("windows"))
    anchors = anchors.join(wanted.withColumn("windows", F.col("windows.bounds")), "vec_id")
    hard = _first_in_windows(usable, anchors, counts, negatives, same_label=False)
    hard = hard.select("anchor_id", "window", "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(hard, ["anchor_id", "window"]).select(
        "anchor_id", F.col("other_id").alias("positive_id"), "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )
