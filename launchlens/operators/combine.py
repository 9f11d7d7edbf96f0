"""Combining independent aggregates without joins.

Several one-row (or one-row-per-group) aggregates computed from different
tables are stacked with `unionByName` and summed per group.  This replaces a
cross join of scalar subqueries with one small aggregate, and keeps a group
that only some inputs know about.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_and_sum(frames: Sequence[DataFrame], by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Sum `metrics` per `by` over the union of `frames`; a metric absent from a frame is 0.

    With no `by` columns the result is exactly one row, zeros when every frame is empty.
    """
    by = list(by)
    parts = []
    for frame in frames:
        cols = [F.col(c) for c in by]
        for m in metrics:
            cols.append((F.col(m) if m in frame.columns else F.lit(0)).cast("long").alias(m))
        parts.append(frame.select(*cols))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in metrics]
    if by:
        return stacked.groupBy(*by).agg(*sums)
    return stacked.agg(*sums)
