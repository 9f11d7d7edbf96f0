"""Whole-column text work in numpy, for use inside Arrow tasks.

A batch of texts is handled as one array of UTF-8 bytes with row offsets, in
pieces of about half a megabyte, so a task's memory follows the longest text and not
the batch.  Nulls count as empty texts.  Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
STEP = np.uint64(0x9E3779B97F4A7C15 - 2)  # odd, so it has an inverse modulo 2**64
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_classes(spaces: bytes = b"", words: bytes | None = None) -> np.ndarray:
    """A table from byte to class: 0 between tokens, 1 in a word, 2 other visible characters.

    Without `words`, every byte that is not a space belongs to a word.
    """
    table = np.full(256, 1 if words is None else 2, np.uint8)
    if words is not None:
        table[np.frombuffer(words, np.uint8)] = 1
    table[np.frombuffer(spaces, np.uint8)] = 0
    return table


WHITE = b" \t\n\v\f\r"
ALPHANUMERIC = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
# Words between white space; the same for words of letters, digits and non-ASCII characters.
BY_SPACE = byte_classes(WHITE)
LETTERS_ONLY = byte_classes(bytes(sorted({*range(256)} - {*ALPHANUMERIC} - {*range(0x41, 0x5B)})))
# Runs of letters and digits, and runs of other visible characters.
BY_KIND = byte_classes(WHITE, ALPHANUMERIC + bytes(range(0x41, 0x5B)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def pieces(column: pa.Array | pa.ChunkedArray, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string or binary column as (first row, offsets, bytes), about `most` bytes at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    column = column.cast(pa.large_string()).fill_null("") if text else column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, own - own[0], data[own[0]:own[-1]]
        first = last


def looked_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """`table[data]` for a table from byte to byte, several times faster."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of one class, within a row: their starts, ends, and the rows' offsets into them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = looked_up(classes, data)
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(data))
    full = kind[starts] != 0
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, STEP), np.full(size, UNSTEP)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any stretch of bytes."""
    up, _ = _powers(max(PIECE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    own = sums[1:]
    np.take(BYTE_CODES, data, out=own, mode="clip")  # with the usual mode, `take` would copy
    own *= up[:len(data)]
    np.cumsum(own, out=own)
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each stretch, the same wherever the stretch stands."""
    _, down = _powers(max(PIECE_BYTES, 1 << int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values, in order; the caller drops windows that cross rows."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        out = out * STEP + h[k:k + len(out)]
    return mix(out)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each token belongs to, from the rows' offsets into the tokens."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row's values in place: many small sorts take far less time than one of all rows."""
    ends = offsets.tolist()
    for start, end in zip(ends, ends[1:]):
        values[start:end].sort()


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of `values` over each row's tokens."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the stretches [start, end)."""
    change = np.bincount(starts, minlength=size + 1).astype(np.int64)[:size + 1]
    change -= np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(change)[:size] > 0


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of arange(start, start + length) for each pair."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def table(schema: pa.Schema, parts: list[list]) -> pa.RecordBatch:
    """One record batch from the columns of several pieces."""
    columns = [pa.concat_arrays([pa.array(p[k], f.type) for p in parts]) if parts else pa.array([], f.type)
               for k, f in enumerate(schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
