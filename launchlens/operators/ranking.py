"""Top-1 per key.

`latest_per_key` picks, for each key, the row with the greatest ordering tuple.
It is written as a `max_by` aggregate rather than a window: the aggregate runs a
partial (map-side) step before the shuffle, so a key holding a third of all rows
is reduced to one candidate per task instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: the row whose `order` tuple is largest.

    `order` must end in a unique column (an id) so ties resolve the same way on
    every run.  Rows whose ordering tuple is entirely null never win over others.
    Returns `keys` plus `columns` (default: every other column).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])
