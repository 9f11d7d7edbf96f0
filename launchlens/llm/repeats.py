"""Stretches of text that also stand in an earlier document, for texts as sequences of units.

A repeat is a window of `size` consecutive units, bytes or words, that also
starts in a document with a smaller id.  Looking at every window of every text
would move many times the corpus, so the search goes through anchors: of the
short grams inside a window, the one with the least hash.  Equal windows have
equal anchors at equal places, and neighbouring windows mostly share theirs.

1. A stretch is all windows with one anchor.  Each document gives the hashes of
   its anchors and stretches.  Sorted, they settle most cases: a stretch that an
   earlier document has too is a repeat; a stretch alone with its anchor is none.
2. What is left is the first copy of a stretch whose anchor also stands in other
   surroundings.  Only for these does a document give the text.
3. Sorted by anchor and document, these texts are compared in groups that fit in
   memory.  What tells equal windows apart from others is left to the caller's
   `earliest` (a suffix array, a suffix tree).
4. The repeated spans return to their documents.

A very frequent anchor is read as a stream; of its earlier stretches only the
distinct ones are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import unused

PLACE_BITS = np.uint64(31)
GROUP_BYTES = 1 << 20


class Units(NamedTuple):
    """Texts as sequences: codes, the rows' offsets into them, and each unit's bytes."""

    codes: np.ndarray
    own: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Search(NamedTuple):
    """`size` units make a window and `gram` units an anchor; `split` cuts a text into units.

    `earliest` gets the units, the starts of windows, and the document of each,
    and returns a smaller document with an equal window, or the window's own if
    there is none.
    """

    size: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], Units]
    earliest: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Stretches(NamedTuple):
    """Runs of windows with one anchor: its hash, the row, the first window and their number."""

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    many: np.ndarray


def stretches(units: Units, search: Search) -> Stretches:
    codes, own = units.codes, units.own
    if codes.dtype == np.uint8:  # running sums spare a pass per byte of a gram
        at = np.arange(max(0, len(codes) - search.gram + 1))
        grams = arrays.span_hashes(arrays.prefix_sums(codes), at, at + search.gram)
    else:
        grams = arrays.window_hashes(codes, search.gram)
    wide = search.size - search.gram + 1
    places = np.maximum(np.diff(own) - search.size + 1, 0)
    if not places.any():
        return Stretches(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    # The least gram of each window, with its place in the low bits so that the first of equals wins.
    least = ((grams >> PLACE_BITS) << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if wide > reach:
        least = np.minimum(least[:reach - wide], least[wide - reach:])
    at = arrays.ranges(own[:-1], places)
    row = np.repeat(np.arange(len(places)), places)
    place = (least[at] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero(np.diff(place, prepend=-1))  # places lie inside rows, so they differ between rows
    return Stretches(grams[place[cut]], row[cut], at[cut] - own[row[cut]], np.diff(np.append(cut, len(at))))


def _bounds(units: Units, found: Stretches, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Where the text of each stretch begins and ends, in bytes."""
    first = units.own[found.row] + found.first
    return units.starts[first], units.ends[first + found.many + search.size - 2]


def _contents(data: np.ndarray, units: Units, found: Stretches, search: Search) -> np.ndarray:
    """A hash of each stretch's text; the lowest bit is left free."""
    return arrays.span_hashes(arrays.prefix_sums(data), *_bounds(units, found, search)) & ~np.uint64(1)


def _hashes(docs: DataFrame, search: Search, text: str) -> DataFrame:
    """The hashes of each document's distinct stretches; 40 bits of an anchor are enough to bring equals together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, offsets, data in arrays.pieces(batch.column("text")):
                units = search.split(data, offsets)
                found = stretches(units, search)
                content = _contents(data, units, found, search)
                new = np.unique(content ^ arrays.mix(found.row.astype(np.uint64)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found.anchor[new] >> np.uint64(24)).view(np.int64)), pa.array(content[new].view(np.int64)),
                     pa.array(ids[first + found.row[new]].astype(np.int64))], ["anchor", "content", "doc_id"])

    return (docs.where("doc_id is not null").select("doc_id", F.col(text).alias("text"))
            .mapInArrow(run, "anchor bigint, content bigint, doc_id bigint"))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, content and document: repeats, and (with the lowest bit set) what needs a closer look."""
    head, mixed = None, False  # the first row of the last content, and whether its anchor has other contents
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(k).to_numpy() for k in range(3)]
        if head is not None:
            rows = [np.append(h, r) for h, r in zip(head, rows)]
        anchor, content, doc = rows
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new) > 1
        told = head is not None and mixed
        several[0] |= told
        gone, look = doc > doc[first], new & several[group]
        look[0] &= not told
        head, mixed = [r[first[-1]:first[-1] + 1].copy() for r in rows], bool(several[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(doc[gone], doc[look])),
                                          pa.array(np.append(content[gone], content[look] | 1))], ["doc_id", "content"])


def _compare(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated spans among stretches sorted by anchor and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        seen = 0  # rows at the front that are done and stay for comparison
        for batch in batches:
            settled = batch.column("text").is_null()
            yield batch.filter(settled).select(["doc_id", "first", "past"])
            batch = batch.filter(pc.invert(settled))
            for k in range(0, batch.num_rows, 20_000):
                waiting.append(batch.slice(k, 20_000))
                size += waiting[-1].nbytes
                if size < GROUP_BYTES:
                    continue
                rows = pa.Table.from_batches(waiting).combine_chunks()
                anchor = rows["anchor"].to_numpy()
                last = int(np.searchsorted(anchor != anchor[-1], False)) if anchor[0] == anchor[-1] else \
                    len(anchor) - int(np.argmax(anchor[::-1] != anchor[-1]))
                if last:  # the last anchor may go on
                    yield _spans(rows.slice(0, last), seen, search)[0]
                    rows, seen = rows.slice(last), 0
                else:
                    found, distinct = _spans(rows, seen, search)
                    yield found
                    rows = rows.take(pa.array(distinct))
                    seen = len(distinct)
                waiting = rows.combine_chunks().to_batches()
                size = 0 if seen else rows.nbytes
        if waiting:
            yield _spans(pa.Table.from_batches(waiting).combine_chunks(), seen, search)[0]

    return run


def _spans(rows: pa.Table, seen: int, search: Search) -> tuple[pa.RecordBatch, np.ndarray]:
    """The repeated spans of all rows but the first `seen`, and the first row of each distinct stretch."""
    anchor, doc, first = (rows[c].to_numpy() for c in ("anchor", "doc_id", "first"))
    (_, offsets, data), = arrays.pieces(rows["text"], 1 << 62) if len(anchor) else ((0, np.zeros(1, np.int64), np.zeros(0, np.uint8)),)
    units = search.split(data, offsets)
    many = np.diff(units.own) - search.size + 1
    sums = arrays.prefix_sums(data)
    place = (np.arange(len(anchor)) if len(units.codes) == 0 else
             np.unique(arrays.span_hashes(sums, offsets[:-1], offsets[1:]) ^ arrays.mix(anchor.view(np.uint64)),
                       return_index=True, return_inverse=True)[1:])
    distinct, which = place if isinstance(place, tuple) else (place, place)
    # Rows come by document, so the first of equal stretches is in the least one.
    kinds = np.unique(anchor[distinct], return_inverse=True, return_counts=True)[1:]
    open_ = kinds[1][kinds[0]] > 1
    windows = np.repeat(doc[distinct], many[distinct])
    begins = np.cumsum(many[distinct]) - many[distinct]
    if open_.any():
        chosen = distinct[open_]
        at = arrays.ranges(units.own[chosen], many[chosen])
        windows[arrays.ranges(begins[open_], many[chosen])] = search.earliest(
            units.codes, at, np.repeat(doc[chosen], many[chosen]))
    own = np.arange(seen, len(anchor))
    later = np.repeat(doc[own], many[own]) > windows[arrays.ranges(begins[which[own]], many[own])]
    row = np.repeat(own, many[own])
    place = arrays.ranges(first[own].astype(np.int64), many[own])
    row, place = row[later], place[later]
    start = np.ones(len(row), bool)
    start[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(start)
    end = np.append(begin[1:], len(row)) - 1
    if not len(begin):
        end = begin
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[row[begin]]), pa.array(place[begin].astype(np.int32)),
         pa.array((place[end] + search.size).astype(np.int32))], ["doc_id", "first", "past"]), np.sort(distinct)


PIECE = ["anchor", "doc_id", "first", "past", "text"]


def _whole(ids: np.ndarray, found: Stretches, size: int) -> pa.RecordBatch:
    """Stretches that are repeats as a whole, as spans without text; neighbours become one."""
    past = found.first + found.many
    new = np.ones(len(past), bool)
    new[1:] = (found.row[1:] != found.row[:-1]) | (found.first[1:] != past[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(new))[:len(begin)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(found.anchor[begin].view(np.int64)), pa.array(ids[found.row[begin]].astype(np.int64)),
         pa.array(found.first[begin].astype(np.int32)), pa.array((past[end] + size - 1).astype(np.int32)),
         pa.nulls(len(begin), pa.binary())], PIECE)


def _texts(ids: np.ndarray, data: np.ndarray, units: Units, found: Stretches, search: Search) -> pa.RecordBatch:
    """Stretches with their texts."""
    begin, end = _bounds(units, found, search)
    body = data[arrays.ranges(begin, end - begin)]
    ends = np.append(0, np.cumsum(end - begin)).astype(np.int32)
    text = pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(body)])
    return pa.RecordBatch.from_arrays(
        [pa.array(found.anchor.view(np.int64)), pa.array(ids[found.row].astype(np.int64)),
         pa.array(found.first.astype(np.int32)), pa.nulls(len(begin), pa.int32()), text], PIECE)


def repeated_spans(docs: DataFrame, search: Search, text: str, into: str) -> DataFrame:
    """Every row of `docs` with a new column `into`, a list of spans (first, past) in units; spans may overlap, in no order.

    doc_id tells texts apart and orders them; rows with equal ids are taken for
    copies of one row and never repeat each other.  Rows with a null id are
    compared with nothing.
    """
    owner, contents = unused(docs, "span_owner"), unused(docs, "span_contents")
    told = (_hashes(docs, search, text).repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id")
            .mapInArrow(_settle, "doc_id bigint, content bigint")
            .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list("content").alias(contents)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(owner).is_valid())
            ids, lists = batch.column(owner).to_numpy(zero_copy_only=False), batch.column(contents)
            bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            hashes = lists.flatten().to_numpy().view(np.uint64)
            for begin, offsets, data in arrays.pieces(batch.column(text)):
                units = search.split(data, offsets)
                found = stretches(units, search)
                of_row = arrays.mix(np.arange(1, len(offsets), dtype=np.uint64)) & ~np.uint64(1)
                told = hashes[bounds[begin]:bounds[begin + len(offsets) - 1]] ^ np.repeat(of_row, np.diff(bounds[begin:begin + len(offsets)]))
                mine = _contents(data, units, found, search) ^ of_row[found.row]
                gone, look = np.isin(mine, told), np.isin(mine | np.uint64(1), told)
                yield _whole(ids[begin:], Stretches(*(x[gone] for x in found)), search.size)
                yield _texts(ids[begin:], data, units, Stretches(*(x[look] for x in found)), search)

    # All columns go along, so that the last join can use the same shuffle of the documents.
    pieces = (docs.join(told, F.col("doc_id") == F.col(owner), "left")
              .mapInArrow(cut, "anchor bigint, doc_id bigint, first int, past int, text binary"))
    spans = (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
             .mapInArrow(_compare(search), "doc_id bigint, first int, past int")
             .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list(F.struct("first", "past")).alias(into)))
    return docs.join(spans, F.col("doc_id") == F.col(owner), "left").drop(owner)


def removed_units(spans: pa.Array, own: np.ndarray) -> np.ndarray:
    """Which units lie in a span, for a list column of spans and the rows' offsets into the units."""
    spans = pa.array([], spans.type) if not len(spans) else spans
    sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = spans.flatten()
    row = np.repeat(np.arange(len(sizes)), sizes)
    first, past = (np.minimum(own[row] + flat.field(k).to_numpy(zero_copy_only=False), own[row + 1]) for k in range(2))
    return arrays.covered(first, past, int(own[-1]))
