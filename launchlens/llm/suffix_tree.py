"""Remove runs of words that an earlier document holds, by prefix-partitioned suffix trees.

Suffixes, as sequences of words, are split by prefix: first by the words of their
anchor, over the cluster, and then by one more word at a time, inside groups that
fit in memory.  A prefix with a single suffix is a leaf and is left alone.  The
nodes that still have several suffixes at a depth of `size` words are repeats; the
least document below a node keeps its copy.  See `repeats` for the anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.llm import arrays, repeats
from launchlens.llm.frames import annotate, unused

GRAM_WORDS = 5


def words_of(data: np.ndarray, offsets: np.ndarray) -> repeats.Units:
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_SPACE)
    return repeats.Units(arrays.span_hashes(arrays.prefix_sums(data), starts, ends), own, starts, ends)


def deep_nodes(size: int):
    def earliest(codes: np.ndarray, at: np.ndarray, docs: np.ndarray) -> np.ndarray:
        out = docs.copy()
        left, node = np.arange(len(at)), np.zeros(len(at), np.int64)
        for depth in range(size):
            word = codes[at[left] + depth]
            order = np.lexsort([word, node])
            left, word, parent = left[order], word[order], node[order]
            new = np.ones(len(left), bool)
            new[1:] = (word[1:] != word[:-1]) | (parent[1:] != parent[:-1])
            node = np.cumsum(new) - 1
            inner = np.bincount(node, minlength=1)[node] > 1 if len(node) else new
            left, node = left[inner], node[inner]
        if len(left):
            heads = np.flatnonzero(np.diff(node, prepend=-1))
            least = np.minimum.reduceat(docs[left], heads)
            out[left] = np.repeat(least, np.diff(np.append(heads, len(left))))
        return out

    return earliest


def remove_repeats(docs: DataFrame, size: int = 13, text: str = "text", into: str = "deduplicated") -> DataFrame:
    """Every document with what is left of it, in a struct column `into`.

    `n_words` and `n_removed` count words between white space, and `text` has the
    remaining words, joined by single spaces.  `size` is at least 5.  Null and
    short texts lose nothing (null counts as empty); of equal texts the one with
    the least doc_id stays.  Rows with equal ids are taken for copies of one row.
    """
    spans = unused(docs, "repeated")
    found = repeats.repeated_spans(docs, repeats.Search(size, GRAM_WORDS, words_of, deep_nodes(size)), text, spans)

    def work(batch: pa.RecordBatch) -> list:
        parts = []
        for first, offsets, data in arrays.pieces(batch.column(text)):
            starts, ends, own = arrays.tokens(data, offsets, arrays.BY_SPACE)
            gone = repeats.removed_units(batch.column(spans).slice(first, len(offsets) - 1), own)
            removed = arrays.per_row(gone, own)
            # Each kept word with one space before it; the first space of a text is cut off.
            starts, sizes = starts[~gone], (ends - starts)[~gone]
            body = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
            begins = np.cumsum(sizes + 1) - sizes
            body[arrays.ranges(begins, sizes)] = data[arrays.ranges(starts, sizes)]
            bounds = np.append(0, np.cumsum(sizes + 1))[np.append(0, np.cumsum(np.diff(own) - removed))].tolist()
            body = body.tobytes()
            parts.append((np.diff(own), removed, [body[a + 1:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]))
        if not parts:
            return [[], [], []]
        return [np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), [x for p in parts for x in p[2]]]

    return annotate(found, into, "n_words bigint, n_removed bigint, text string", work).drop(spans)
