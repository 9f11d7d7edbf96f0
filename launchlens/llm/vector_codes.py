"""Vectors as a few small numbers each: the nearest entries of learnt codebooks.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook (product quantisation).  Entries are
learnt from all vectors: every round assigns each part to its nearest entry,
then moves each entry to the mean of its parts.

Most distances never get computed.  Entries are split into groups, and each
vector keeps, per part and group, a lower bound of its distance to the group
with the round in which it was measured.  All codebooks of earlier rounds stay
at hand, so a later round lowers the bound by how far the group's entries have
really gone since then, from start to end, which is less than the sum of their
steps.  A group is measured again only if the bound does not rule it out.

Components are whole multiples of 1/1024, so distances, ties and means are exact
and do not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from launchlens.llm.frames import annotate, stored

SCALE = 1024
LARGEST = 1 << 20  # components beyond 1024 in size count as that much: squares of whole vectors stay exact
STATE = "row {row}, vector array<int>, entries array<int>, error bigint, bounds array<int>, measured array<tinyint>"


def compress(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4, groups: int = 16) -> tuple[DataFrame, np.ndarray]:
    """The rows of `vectors` with `code` in place of their vector, and the codebooks (part, entry, component).

    `code` has the `entries` of the parts, each the nearest of its codebook (ties:
    the lower number), and `error`, the squared distance to them in units of
    1/1024.  Codebooks start as the vectors with the smallest ids; of equal ids the
    smaller vector comes first.  An entry nearest to no part stays as it is.

    Rows without a vector, and those with a null, NaN or infinite component, are
    left out.  Shorter vectors count as filled up with zeros.  With fewer rows than
    `entries`, all of them are entries; without any, the result is empty.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector]
    kept = vectors.where(F.col(vector).isNotNull() & ~F.exists(vector, broken)).select(
        F.struct(*others).alias("row"), F.transform(vector, whole).alias("vector"))

    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = [r.vector for r in kept.orderBy(F.col("row")[id_column].asc_nulls_last(), "vector").limit(entries).collect()]
    history = [_by_part(first, [len(v) for v in first], parts, width).transpose(1, 0, 2)]
    for _ in range(rounds):
        kept = stored(_assigned(kept, history, groups), "vector-codes")
        history.append(_means(kept, history[-1]))
    code = F.struct("entries", "error").alias("code")
    return stored(_assigned(kept, history, groups).select("row.*", code), "vector-codes"), history[-1].astype(np.int64)


def restore(codes: DataFrame, codebooks: np.ndarray, into: str = "restored") -> DataFrame:
    """The rows of `codes` with the vectors that their entries stand for, in a struct column with field `vector`."""
    parts = np.arange(codebooks.shape[0])

    def work(batch: pa.RecordBatch) -> list:
        found = batch.column("code").field("entries").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(parts))
        return [pa.array(list((codebooks[parts, found] / SCALE).reshape(len(found), -1)), pa.list_(pa.float64()))]

    return annotate(codes, into, "vector array<double>", work)


def hex_code(entries: Column) -> Column:
    """The numbers as text, two hexadecimal digits each."""
    return F.array_join(F.transform(entries, lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")


def _by_part(values: list | np.ndarray, sizes: list | np.ndarray, parts: int, width: int) -> np.ndarray:
    """Vectors as (row, part, component), the short ones filled up with zeros."""
    out = np.zeros((len(sizes), parts * width))
    flat = np.concatenate(values) if isinstance(values, list) and values else np.asarray(values)
    out[np.arange(parts * width) < np.asarray(sizes, int).reshape(-1, 1)] = flat
    return out.reshape(len(sizes), parts, width)


def _vectors(batch: pa.RecordBatch, parts: int, width: int) -> np.ndarray:
    lists = batch.column("vector")
    return _by_part(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), parts, width)


def _assigned(rows: DataFrame, history: list[np.ndarray], groups: int) -> DataFrame:
    """Every row with its nearest entries in the newest codebooks, and its bounds for later rounds."""
    parts, entries, width = history[0].shape
    groups = max(1, min(groups, entries))
    now = len(history) - 1
    sent = rows.sparkSession.sparkContext.broadcast((history, _moves(history, groups)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moves = sent.value
        for batch in batches:
            x, n = _vectors(batch, parts, width), batch.num_rows
            if now:
                old = [batch.column(c).flatten().to_numpy() for c in ("entries", "bounds", "measured")]
                own, bounds, measured = (a.reshape(n, parts, -1).copy() for a in old)
            else:
                own, bounds, measured = (np.zeros((n, parts, k), t) for k, t in ((1, np.int32), (groups, np.int32), (groups, np.int8)))
            own, error = own[:, :, 0], np.zeros(n)
            for p in range(parts):
                error += _nearest(x[:, p], books[-1][p], moves[p], own[:, p], bounds[:, p], measured[:, p])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.reshape(-1)), a.size // n).cast(pa.list_(pa.from_numpy_dtype(a.dtype)))
                     for a in (own, bounds, measured)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vector"), lists[0], pa.array(error.astype(np.int64)), *lists[1:]],
                names=["row", "vector", "entries", "error", "bounds", "measured"])

    return rows.mapInArrow(run, STATE.format(row=rows.schema["row"].dataType.simpleString()))


def _edges(entries: int, groups: int) -> np.ndarray:
    return np.arange(groups + 1) * entries // groups


def _moves(history: list[np.ndarray], groups: int) -> np.ndarray:
    """By part, round and group: how far the group's entries are at most from where they were in that round, rounded up."""
    gone = np.stack([np.ceil(np.sqrt(((history[-1] - old) ** 2).sum(2))) for old in history], 1)
    return np.maximum.reduceat(gone, _edges(gone.shape[2], groups)[:-1], axis=2).astype(np.int64) if gone.size else gone


def _nearest(x: np.ndarray, book: np.ndarray, moves: np.ndarray, own: np.ndarray, bounds: np.ndarray, measured: np.ndarray) -> np.ndarray:
    """Squared distances of one part of all vectors to their nearest entries; `own`, `bounds` and `measured` are brought up to date."""
    best = ((x - book[own]) ** 2).sum(1)
    squares, lengths = (x ** 2).sum(1), (book ** 2).sum(1)
    edges = _edges(len(book), bounds.shape[1])
    for g, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        low = bounds[:, g] - moves[measured[:, g], g]
        near = np.flatnonzero((low <= 0) | (low * low <= best))
        if len(near):
            found = squares[near, None] - 2 * (x[near] @ book[start:end].T) + lengths[start:end]
            at = found.argmin(1)
            least = found[np.arange(len(near)), at]
            bounds[near, g], measured[near, g] = np.floor(np.sqrt(least)), len(moves) - 1
            closer = (least < best[near]) | ((least == best[near]) & (at + start < own[near]))
            best[near[closer]], own[near[closer]] = least[closer], at[closer] + start
    return best


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded down; sums are made in the tasks first."""
    parts, entries, width = book.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            x = _vectors(batch, parts, width).reshape(-1, width)
            at = batch.column("entries").flatten().to_numpy().reshape(-1, parts) + np.arange(parts) * entries
            count += np.bincount(at.ravel(), minlength=len(count))
            for k in range(width):
                total[:, k] += np.bincount(at.ravel(), x[:, k], len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["entry", "n", "total"])

    found = rows.select("vector", "entries").mapInArrow(sums, "entry bigint, n bigint, total array<bigint>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total")).collect()
    new = book.copy()
    for r in found:
        new[r.entry // entries, r.entry % entries] = [t // r.n for t in r.total]
    return new
