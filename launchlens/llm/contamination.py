"""Find passages of a benchmark inside documents, by Wu-Manber multi-pattern search over words.

Each run of `window` consecutive words of a benchmark item is a pattern; a
shorter item is one pattern of its own length.  A shift table, addressed by the
hash of two neighbouring words, says how far a search position may jump because
no pattern can end there.  Where the shift is zero, the patterns that end in the
same two words are compared word by word.  Many positions of many documents are
moved forward together, as numpy arrays.

The patterns are sent to the executors.  Their size is bounded: a benchmark of
more than `block_words` words is searched in several blocks, each of at most
about that size, and the findings are put together per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import annotate, unused

TABLE_BITS = 20
STRETCH = 128  # search positions that one walker covers
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of letters, digits and non-ASCII characters, and the rows' offsets."""
    starts, ends, own = arrays.tokens(data, offsets, arrays.LETTERS_ONLY)
    return arrays.span_hashes(arrays.prefix_sums(arrays.LOWER[data]), starts, ends), own


class Patterns:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, codes: np.ndarray, items: np.ndarray) -> None:
        self.length = codes.shape[1]
        self.block = min(2, self.length)
        self.jump = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.jump, np.int32)
        for at in range(self.jump):  # the last place of a block in any pattern decides
            np.minimum.at(self.shift, self.slots(codes, at), self.jump - 1 - at)
        suffix = self.slots(codes, self.jump - 1)
        order = np.argsort(suffix, kind="stable")
        self.codes, self.items, self.suffix = codes[order], items[order], suffix[order]

    def slots(self, codes: np.ndarray, at: int) -> np.ndarray:
        h = codes[:, at] if self.block == 1 else codes[:, at] * arrays.STEP + codes[:, at + 1]
        return (arrays.mix(h) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of occurrences in `text`, and the item each belongs to."""
        places = np.maximum(np.diff(offsets) - self.length + 1, 0)  # search positions of each row
        walkers = -(-places // STRETCH)
        row = np.repeat(np.arange(len(places)), walkers)
        at = offsets[row] + arrays.ranges(np.zeros(len(places), np.int64), walkers) * STRETCH
        end = np.minimum(at + STRETCH, (offsets[:-1] + places)[row])
        suffixes = text if self.block == 1 else text[:-1] * arrays.STEP + text[1:]
        slots = (arrays.mix(suffixes) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(at):
            slot = slots[at + self.jump - 1]
            shift = self.shift[slot]
            here = shift == 0
            if here.any():
                found.append(self.compare(text, at[here], slot[here]))
            at = at + np.maximum(shift, 1)
            left = at < end
            at, end = at[left], end[left]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def compare(self, text: np.ndarray, at: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.suffix, slot, "left"), np.searchsorted(self.suffix, slot, "right")
        at, candidate = np.repeat(at, high - low), arrays.ranges(low, high - low)
        for k in range(self.length):
            same = text[at + k] == self.codes[candidate, k]
            at, candidate = at[same], candidate[same]
        return at, self.items[candidate]


def patterns(items: list[tuple[int, str | None]], window: int) -> list[Patterns]:
    """All windows of the items, grouped by length; items without words have none."""
    groups: dict[int, list[tuple[np.ndarray, int]]] = {}
    for first, offsets, data in arrays.pieces(pa.array([t for _, t in items], pa.large_string())):
        codes, own = words(data, offsets)
        for k, (item, _) in enumerate(items[first:first + len(own) - 1]):
            mine = codes[own[k]:own[k + 1]]
            if len(mine):
                n = min(window, len(mine))
                groups.setdefault(n, []).append((np.lib.stride_tricks.sliding_window_view(mine, n), item))
    return [Patterns(np.concatenate([c for c, _ in g]), np.repeat([i for _, i in g], [len(c) for c, _ in g]))
            for _, g in sorted(groups.items())]


def search(text: pa.Array, groups: list[Patterns]) -> list[pa.Array]:
    n_words, spans, items = [], [], []
    for _, offsets, data in arrays.pieces(text):
        codes, own = words(data, offsets)
        n_words.append(np.diff(own))
        at, end, item = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for g in groups:
            if len(codes) >= g.length:
                starts, which = g.find(codes, own)
                at.append(starts), end.append(starts + g.length), item.append(which)
        at, end, item = map(np.concatenate, (at, end, item))
        row = np.searchsorted(own, at, "right") - 1
        hit = arrays.covered(at, end, len(codes)) if len(at) else np.zeros(len(codes), bool)
        # Maximal runs of covered words; a run never crosses rows, as their words are told apart first.
        edges = hit.copy()
        edges[1:] &= ~hit[:-1]
        first = own[:-1][own[:-1] < len(codes)]
        edges[first] = hit[first]
        stops = hit.copy()
        stops[:-1] &= ~hit[1:]
        last = own[1:][own[1:] > 0] - 1
        stops[last] = hit[last]
        begins, ends = np.flatnonzero(edges), np.flatnonzero(stops) + 1
        owner = np.searchsorted(own, begins, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(begins - own[owner], pa.int32()),
                                           pa.array(ends - own[owner], pa.int32())], ["first", "past"])
        spans.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(own))), pa.int32()), runs))
        pairs = np.unique(np.stack([row, item]), axis=1)
        items.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(len(own))), pa.int32()),
                                              pa.array(pairs[1], pa.int64())))
    if not n_words:
        return [[], [], []]
    return [pa.array(np.concatenate(n_words), pa.int64()), pa.concat_arrays(spans), pa.concat_arrays(items)]


FOUND = "n_words bigint, spans array<struct<first: int, past: int>>, items array<bigint>"


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 4_000_000,
                   text: str = "text", into: str = "found") -> DataFrame:
    """Every document with what it shares with the benchmark, in a struct column `into`.

    `n_words` counts the document's words; `spans` are its maximal runs of words
    inside occurrences, as word positions; `items` are the ids of the items with
    an occurring window.  `benchmark` has item_id and text; items without an id
    or without words match nothing.  A null or empty text has no words and no
    findings; repeated rows of either table are searched like any other.
    """
    session = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.size(F.split("text", r"[^\p{L}\p{N}]+")))).first()[0] or 0
    blocks = max(1, -(-size // block_words))

    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k) if blocks > 1 else items
        shared = session.sparkContext.broadcast(patterns([tuple(r) for r in rows.collect()], window))
        part = into if k == 0 else unused(docs, f"{into}_next")
        docs = annotate(docs, part, FOUND, lambda batch, own=shared: search(batch.column(text), own.value))
        if k:
            docs = docs.withColumn(into, F.struct(
                F.col(f"{into}.n_words"), _joined(f"{into}.spans", f"{part}.spans").alias("spans"),
                F.array_union(f"{into}.items", f"{part}.items").alias("items"))).drop(part)
    return docs


def _joined(a: str, b: str):
    """Two lists of runs as one list of maximal runs."""
    return F.aggregate(
        F.array_sort(F.concat(a, b)), F.expr("cast(array() as array<struct<first: int, past: int>>)"),
        lambda runs, x: F.when((F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["past"] >= x["first"]), F.concat(
            F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(runs, F.lit(-1))["first"].alias("first"),
                             F.greatest(F.try_element_at(runs, F.lit(-1))["past"], x["past"]).alias("past")))))
        .otherwise(F.concat(runs, F.array(x))))


def words_hit(into: str = "found"):
    """The number of a document's words inside occurrences."""
    return F.aggregate(f"{into}.spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])


def is_contaminated(into: str = "found", one_in: int = 20):
    """At least one word is hit, and at least one in `one_in` of all words."""
    hit = words_hit(into)
    return (hit > 0) & (hit * one_in >= F.col(f"{into}.n_words"))
