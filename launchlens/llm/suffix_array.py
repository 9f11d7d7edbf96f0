"""Remove passages of `size` bytes that an earlier document holds, by longest-previous-factor arrays.

Suffixes are put in order by their first `size` bytes.  In that order, a suffix
shares most with the nearest entries before and after it that come from a smaller
document, its previous and next smaller ones.  The longer of the two shared
beginnings is its longest previous factor.  Where that is `size` bytes long, an
earlier copy exists; the first copy of a passage stays, later ones go.  See
`repeats` for how the suffixes worth sorting are found and shared out: hashes
settle whole stretches before, so only the rest is sorted here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.llm import arrays, repeats
from launchlens.llm.frames import annotate, unused

GRAM_BYTES = 20


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> repeats.Units:
    places = np.arange(len(data))
    return repeats.Units(data, offsets, places, places + 1)


def suffix_order(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at `at` in order of their first `size` bytes; and how many of these each shares with the one before."""
    steps = [min(k, size - 8) for k in range(0, size, 8)]
    words = np.zeros(max(0, len(data) - 7), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k:len(data) - 7 + k]
    order = np.lexsort([words[at + k] for k in reversed(steps)])
    shared, same = np.zeros(len(at), np.int64), np.arange(1, len(at))
    for k in steps:
        own = words[at[order] + k]
        differ = own[same] ^ own[same - 1]
        shared[same] = k + sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        same = same[differ == 0]
    return order, shared


def nearest_smaller(docs: np.ndarray, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order, the last entry before each with a smaller document, and how many bytes they share.

    All entries step back together: one whose candidate is not smaller takes the
    candidate's own candidate, so distances double.  An entry stops where less than
    `size` bytes are shared; what it has by then is an upper bound.
    """
    before, common = np.arange(len(docs)) - 1, shared.copy()
    going = np.flatnonzero(common >= size)
    while len(going):
        going = going[docs[before[going]] >= docs[going]]
        step = before[going]
        before[going], common[going] = before[step], np.minimum(common[going], common[step])
        going = going[common[going] >= size]
    return before, common


def previous_factors(size: int):
    def earliest(data: np.ndarray, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
        order, shared = suffix_order(data, at, size)
        own = docs[order]
        before, factor = nearest_smaller(own, shared, size)
        # The same from the other end; there, what an entry shares with the one before stands at its neighbour.
        after, other = nearest_smaller(own[::-1], np.append(0, shared[:0:-1]), size)
        after, other = len(own) - 1 - after[::-1], other[::-1]
        found = np.where(factor >= size, own[before], own)
        found = np.where((other >= size) & (factor < size), own[np.minimum(after, len(own) - 1)], found)
        out = np.empty_like(docs)
        out[order] = found
        return out

    return earliest


def remove_copies(docs: DataFrame, size: int = 50, text: str = "text", into: str = "deduplicated") -> DataFrame:
    """Every document with what is left of it, in a struct column `into`.

    `n_bytes` and `n_removed` count UTF-8 bytes, `n_spans` the maximal removed
    runs; `kept` has the remaining bytes and `text` the same without characters
    that were cut in two.  `size` is at least 20.  Null and short texts lose
    nothing (null counts as empty); of equal texts the one with the least doc_id
    stays.  Rows with equal ids are taken for copies of one row.
    """
    spans = unused(docs, "repeated")
    found = repeats.repeated_spans(docs, repeats.Search(size, GRAM_BYTES, bytes_of, previous_factors(size)), text, spans)

    def work(batch: pa.RecordBatch) -> list:
        parts = []
        for first, offsets, data in arrays.pieces(batch.column(text)):
            gone = repeats.removed_units(batch.column(spans).slice(first, len(offsets) - 1), offsets)
            runs = gone.copy()
            runs[1:] &= ~gone[:-1]
            starts = offsets[:-1][offsets[:-1] < len(data)]
            runs[starts] = gone[starts]
            removed, kept = arrays.per_row(gone, offsets), data[~gone].tobytes()
            ends = np.append(0, np.cumsum(np.diff(offsets) - removed)).tolist()
            rest = [kept[a:b] for a, b in zip(ends, ends[1:])]
            parts.append((np.diff(offsets), removed, arrays.per_row(runs, offsets), rest,
                          [b.decode("utf-8", "ignore") for b in rest]))
        if not parts:
            return [[] for _ in range(5)]
        return [*(np.concatenate([p[k] for p in parts]) for k in range(3)), *([x for p in parts for x in p[k]] for k in (3, 4))]

    return annotate(found, into, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, text string", work).drop(spans)
