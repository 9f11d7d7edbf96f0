"""A training mix of several sources, each with its target number of words.

Targets follow the sources' weights, but no text is repeated more than a few
times: what a small source can't take is shared out among the others.

Each source's documents are dealt into shards of similar size, and each shard,
read in a random but repeatable order, is cut into blocks of equal length.  The
mix consists of such blocks.  They are allocated by highest quotients
(Sainte-Laguë): the next block always goes to the source whose target divided by
1, 3, 5 ... for the blocks it has is largest; then, in the same way, to the shards
of the source.  A shard gives all its blocks as often as its quota allows and, for
the rest, the first ones of its order, so that hardly any document is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from launchlens.llm.frames import few, split_words, stored

BLOCK_WORDS = 32
SHARD_WORDS = 16_384  # shards are of this size at least
SHARDS = 4096         # and there are at most so many, besides one for each source
SOURCES_SENT = 100_000
TIMES = 2             # a text is in the mix so often at most


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]], share: float = 1.5, seed: int = 0) -> DataFrame:
    """Per row of `docs` (doc_id, text, source), what the mix takes of it.

    The mix has `share` times as many words as all documents.  `weigh` gets the
    names of the sources in order of their code points, null last, and returns their
    weights.  Columns: doc_id, `size` in words, `source_size`, the `target` of its
    source, `copies` taken whole, and `rest`, the number of words taken once more from
    its start.  The same rows and seed give the same mix, however they are stored.

    Null and empty texts have no words, and nothing is taken of them.  The sources'
    names and sizes pass through Spark's driver, as do the sizes of up to `SHARDS`
    shards and one more for each source.
    """
    small = stored(docs.select("doc_id", "source", F.coalesce(F.size(split_words(F.col("text"))), F.lit(0)).cast("bigint").alias("size")), "mixing")
    sources = sorted(map(tuple, small.groupBy("source").agg(F.sum("size")).collect()), key=lambda s: (s[0] is None, s[0]))
    names, sizes = [s[0] for s in sources], np.array([s[1] for s in sources], float)
    goals = targets(sizes, np.array(weigh(names), float), share * sizes.sum())
    shards = np.ceil(sizes / max(SHARD_WORDS, sizes.sum() / SHARDS)).clip(1).astype(int)

    rows = [(i, n, int(s), float(g), int(k)) for i, (n, s, g, k) in enumerate(zip(names, sizes, goals, shards))]
    known = few(docs.sparkSession.createDataFrame(rows, "number int, name string, source_size bigint, target double, shards int"), SOURCES_SENT)
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = small.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"order": order, "shard": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")).cast("int")})

    found = dealt.groupBy("number", "shard").agg(F.sum("size").alias("size")).collect()
    quotas = few(docs.sparkSession.createDataFrame(
        _quotas(sorted(map(tuple, found)), goals), "number int, shard int, whole bigint, first bigint"), SOURCES_SENT)
    # Rows of one id and size are alike, so that their order does not matter.
    ahead = F.coalesce(F.sum("size").over(Window.partitionBy("number", "shard").orderBy("order", "doc_id", "size")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dealt.withColumn("ahead", ahead).join(quotas, ["number", "shard"]).select(
        "doc_id", "size", "source_size", "target", F.col("whole").alias("copies"),
        F.greatest(F.lit(0), F.least("size", F.col("first") - F.col("ahead"))).alias("rest"))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of the mix, a row of `docs` for each time that one is taken; ids must be unique.

    Of a text that is taken in part, the words are joined by single spaces.
    """
    part = F.array_join(F.slice(split_words(F.col("text")), F.lit(1), F.col("taken.rest").cast("int")), " ")
    texts = F.concat(F.array_repeat("text", F.col("taken.copies").cast("int")), F.when(F.col("taken.rest") > 0, F.array(part)).otherwise(F.array()))
    taken = mixed.where("copies + rest > 0 and size > 0").select("doc_id", F.struct("copies", "rest").alias("taken"))
    return docs.join(taken, "doc_id").withColumn("text", F.explode(texts)).select(*docs.columns)


def targets(sizes: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """`total` shared out by weight; where that is over `TIMES` the size, the excess goes to the others by weight."""
    full = np.zeros(len(sizes), bool)
    while True:
        free = np.where(full, 0, weights)
        goals = np.where(full, TIMES * sizes, free * ((total - TIMES * sizes[full].sum()) / (free.sum() or 1)))
        over = ~full & (goals > TIMES * sizes)
        if not over.any():
            return goals
        full |= over


def allocate(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """`seats` dealt one by one to the highest of votes / (2 * seats so far + 1), with at most `most` for each; ties go to the first."""
    seats = min(seats, int(most[votes > 0].sum()))
    won = lambda quotient: np.minimum(most, np.floor((votes / quotient + 1) / 2)).astype(np.int64)
    low, high = 1e-9, 4.0 * votes.max(initial=1)
    while high > low * (1 + 1e-9):  # close to the last quotient that wins a seat
        middle = (low * high) ** 0.5
        low, high = (middle, high) if won(middle).sum() > seats else (low, middle)
    out = won(high * (1 + 1e-9))
    next_up = [(-votes[i] / (2 * out[i] + 1), i) for i in np.flatnonzero((out < most) & (votes > 0))]
    heapq.heapify(next_up)
    for _ in range(seats - int(out.sum())):
        i = next_up[0][1]
        out[i] += 1
        if out[i] < most[i]:
            heapq.heapreplace(next_up, (-votes[i] / (2 * out[i] + 1), i))
        else:
            heapq.heappop(next_up)
    return out


def _quotas(shards: list[tuple[int, int, int]], goals: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Per shard (source, number, size): how often it is taken whole, and how many of its first words once more."""
    source, number, size = np.array(shards, np.int64).reshape(-1, 3).T
    blocks = np.where(size > 0, np.maximum(1, np.rint(size / BLOCK_WORDS)), 0).astype(np.int64)
    held = np.bincount(source, blocks, len(goals)).astype(np.int64)
    seats = allocate(goals, round(goals.sum() / BLOCK_WORDS), TIMES * held)
    edges = np.searchsorted(source, np.arange(len(goals) + 1))
    out = []
    for i, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        quota, has = allocate(size[start:end].astype(float), int(seats[i]), TIMES * blocks[start:end]), np.maximum(1, blocks[start:end])
        first = quota % has * size[start:end] // has
        out += zip([i] * len(quota), number[start:end].tolist(), (quota // has).tolist(), first.tolist())
    return out
