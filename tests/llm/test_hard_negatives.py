"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickbars.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<int>, score string"


def plain(rows, anchor, positives=5, negatives=10):
    kept = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector:
            kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (label, vector) in kept.items():
        if anchor(a):
            ranked = sorted((-score(vector, v), i, other) for i, (other, v) in kept.items() if i != a)
            for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                hard = [(i, -s) for s, i, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
                out |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


def mined(spark, rows, every):
    df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).repartition(3)
    found = list(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()))
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("kind", ["spread", "close", "ties"])
def test_same_rows_as_a_search_over_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(5)
    vectors = {
        "spread": lambda: rng.normal(0, 60, (400, 8)),
        "close": lambda: rng.normal(0, 90, (5, 8))[rng.integers(0, 5, 400)] + rng.normal(0, 3, (400, 8)),
        "ties": lambda: rng.integers(-1, 2, (400, 4)),
    }[kind]().astype(int)
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    # made up: nulls, an empty and a short vector, repeated rows and an id that two rows share
    rows += [(1000, None, [1] * 8), (1001, 1, None), (1002, 1, [1, None]), (None, 1, [5] * 8), (1005, 1, []), (1010, 2, [70]), rows[10], (20, 0, [9] * 8)]
    assert mined(spark, rows, 10) == plain(rows, lambda i: i % 10 == 0)


def test_few_or_no_rows(spark):
    assert mined(spark, [], 10) == set()
    assert mined(spark, [(0, 1, [3]), (1, 1, [5]), (2, 2, [2]), (3, 2, [-4])], 10) == {(0, 1, 1, 2, 15, 6)}


def test_bounds_leave_out_rows_that_cannot_matter(monkeypatch):
    """Anchors close to each other: most rows are scored once, at the first anchor."""
    rng = np.random.default_rng(1)
    rows = hard_negatives.Block.of(np.arange(500), np.zeros(500, int), list(rng.normal(0, 100, (500, 8)).round()))
    close = hard_negatives.Block.of(np.arange(1000, 1005), np.zeros(5, int), list(np.full((5, 8), 50) + np.eye(5, 8).round()))
    scored = []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            if self.shape[0] != 5:
                scored.append(self.shape[0])
            return np.asarray(self) @ np.asarray(other)

    counted = hard_negatives.Block(rows.ids, rows.labels, rows.vectors.view(Counting))
    tree = hard_negatives.spanning_tree(close.vectors)
    monkeypatch.setattr(hard_negatives, "_wide", lambda anchors, rows: (anchors.vectors, rows.vectors))
    found = list(hard_negatives.best_in_windows(close, tree, [np.array([[-np.inf, np.inf]])] * 5, counted, 5, True))
    assert len(found) == 5 and scored[0] == 500 and max(scored[1:]) < 100
