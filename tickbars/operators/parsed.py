"""Evaluate an expensive expression once per row, whatever filters follow.

Catalyst pushes a filter beneath the projection that computes the columns it
tests, substituting their expressions.  For a JSON parse that means parsing
every row again inside the filter.  A generator's output columns cannot be
substituted that way, so emitting the parsed value through ``inline_outer`` of
a one-element array keeps the parse in a single place: filters on anything
derived from it stay above it, and filters on the other columns still reach
the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.wire import end_marked, value_before_mark


def with_parsed(df: DataFrame, keep: Sequence[str], name: str, expr: Column) -> DataFrame:
    """``keep`` columns plus ``name`` = ``expr``, computed exactly once per row."""
    return df.select(*keep, F.inline_outer(F.array(F.struct(expr.alias(name)))))


def with_json(df: DataFrame, keep: Sequence[str], name: str, text: Column, kind: str = "variant") -> DataFrame:
    """``keep`` columns plus the one JSON value that ``text`` holds, read as ``kind``; NULL if it holds anything else."""
    marked = with_parsed(df, keep, "_marked", end_marked(text))
    return marked.select(*keep, value_before_mark(F.col("_marked"), kind).alias(name))
