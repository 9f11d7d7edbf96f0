"""Group documents whose sets of word shingles have a Jaccard similarity of 75 % or more.

Shingles are ordered by how many documents have them, rarest first.  Two similar
sets must share a shingle near the front of that order (their prefixes), so only
prefixes are indexed: a rare shingle by itself, and frequent ones in pairs, for
which prefixes are one shingle longer.  In long documents, where pairs would be
many, frequent shingles are indexed singly too.  A key's place in that order bounds
what two sets can share from there on, and a similar pair has a key, its first common
one, that leaves enough; other keys make no candidates.  A pair then compares how many shingles both have in each of 256 hash ranges, which bounds what they can
share; pairs that pass are checked against the whole sets.

A group of copies is never expanded into all its pairs.  Documents with a common
key are first checked against one of them; only those that are still in different
groups afterwards are checked against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import few, stored
from launchlens.operators.components import components

SHINGLE = 5
PIECE_BYTES = 1 << 18  # texts handled at once; arrays for more of them take fresh memory every time
COUNT_BITS = 20
BLOCK = 1024  # neighbouring counts that tasks hand over together
RANGES = 256
PAIRED = 128  # documents with fewer shingles index frequent ones in pairs
IDS_SENT = 4_000_000  # candidate ids that are broadcast; more of them are joined by a shuffle


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as ascending hashes, and the rows' offsets into them."""
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_SPACE)
    codes = arrays.span_hashes(arrays.prefix_sums(arrays.looked_up(arrays.LOWER, data)), starts, ends)
    many, row = np.diff(own), arrays.rows_of(own)
    windows = arrays.window_hashes(codes, SHINGLE)
    inside = row[:len(windows)] == row[SHINGLE - 1:SHINGLE - 1 + len(windows)]
    lengths = np.where(many < SHINGLE, many > 0, many - SHINGLE + 1)  # too short for a shingle: the whole sequence is one
    full = np.append(0, np.cumsum(lengths))
    h = np.empty(full[-1], np.uint64)
    h[np.repeat(many >= SHINGLE, lengths)] = windows[inside]
    for n in range(1, SHINGLE):
        few_ = np.flatnonzero(many == n)
        out = np.full(len(few_), n, np.uint64)
        for k in range(n):
            out = out * arrays.STEP + codes[own[few_] + k]
        h[full[few_]] = arrays.mix(out)
    arrays.sort_rows(h, full)
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[full[:-1][lengths > 0]] = True
    return h[new], np.append(0, np.cumsum(new))[full]


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each of 2**COUNT_BITS hash ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, offsets, data in arrays.pieces(batch.column(0), PIECE_BYTES):
                h = shingles(data, offsets)[0] >> np.uint64(64 - COUNT_BITS)
                counts += np.bincount(h.astype(np.int64), minlength=len(counts))
        blocks = counts.reshape(-1, BLOCK)
        full = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array([blocks[k].tobytes() for k in full], pa.binary())], ["block", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for own in rows["counts"]:
            total += np.frombuffer(own.as_buffer(), np.int64)
        return pa.table({"block": rows["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    columns = "block int, counts binary"
    rows = texts.select("text").mapInArrow(run, columns).groupBy("block").applyInArrow(add, columns).toArrow()
    counts = np.zeros(((1 << COUNT_BITS) // BLOCK, BLOCK), np.int64)
    for block, own in zip(rows["block"].to_pylist(), rows["counts"]):
        counts[block] = np.frombuffer(own.as_buffer(), np.int64)
    return counts.ravel()


def keys(h: np.ndarray, own: np.ndarray, counts: np.ndarray, frequent: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index keys of each row, the row of each key, and how many shingles it can share if the key is the first."""
    size, row = np.diff(own), arrays.rows_of(own)
    many = counts[(h >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    bits = int(len(h)).bit_length()
    order = (many << bits) + np.arange(len(h))  # the rarest first, and equally rare ones in their order, by hash
    arrays.sort_rows(order, own)
    order &= (1 << bits) - 1
    h, often = h[order], many[order] > frequent
    place = np.arange(len(h)) - own[row]
    prefix = size - -(-3 * size // 4) + 1  # similar sets share a shingle here
    alone = (place < prefix[row]) & (~often | (size[row] * 4 >= PAIRED * 3) | (size[row] == 1))
    out, rows, rest = [h[alone]], [row[alone]], [(size[row] - place)[alone]]
    paired = np.flatnonzero((place <= prefix[row]) & often & (size[row] < PAIRED))  # and two of them here
    for gap in range(1, PAIRED):
        a, b = paired[:-gap], paired[gap:]
        same = row[a] == row[b] if len(a) else np.zeros(0, bool)
        if not same.any():
            break
        a, b = a[same], b[same]
        out.append(arrays.mix(h[a] * arrays.STEP + h[b])), rows.append(row[a]), rest.append(size[row[b]] - place[b] + 1)
    return np.concatenate(out), np.concatenate(rows), np.concatenate(rest)


def _index(texts: DataFrame, shared: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        frequent = max(50.0, 4.0 * counts.mean())
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, offsets, data in arrays.pieces(batch.column("text"), PIECE_BYTES):
                h, own = shingles(data, offsets)
                key, row, rest = keys(h, own, counts, frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[first + row]), pa.array(np.diff(own)[row].astype(np.int32)),
                     pa.array(rest.astype(np.int32))], ["key", "doc_id", "size", "rest"])

    return texts.mapInArrow(run, "key bigint, doc_id bigint, size int, rest int")


def _led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, all but the first of each key, together with that first one."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, *own = (c.to_numpy() for c in batch.columns)
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lengths = np.diff(np.append(heads, len(key)))
        lead = [c[heads] for c in own]
        later = np.ones(len(key), bool)
        later[heads] = False
        if last is not None and last[0] == key[0]:
            later[0] = True
            for c, value in zip(lead, last[1]):
                c[0] = value
        last = key[-1], [c[-1] for c in lead]
        columns = [key, *own, *(np.repeat(c, lengths) for c in lead)]
        yield pa.RecordBatch.from_arrays([pa.array(c[later]) for c in columns],
                                         ["key", "doc_id", "size", "rest", "lead", "lead_size", "lead_rest"])


def _sketches(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id, and how many shingles of each hash range its set has, as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in arrays.pieces(batch.column("text"), PIECE_BYTES):
                h, own = shingles(data, offsets)
                slot = arrays.rows_of(own) * RANGES + (h % np.uint64(RANGES)).astype(np.int64)
                many = np.bincount(slot, minlength=(len(own) - 1) * RANGES)
                # Beyond 16 bits a range bounds nothing; `_near` lets such pairs through.
                rows = np.minimum(many, 0xFFFF).astype(np.uint16).reshape(-1, RANGES)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(own) - 1),
                                                  pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "sketch"])

    return texts.join(few(ids, IDS_SENT), "doc_id", "left_semi").mapInArrow(run, "doc_id bigint, sketch binary")


def _near(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that may share enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, RANGES) for k in (2, 3))
            most = np.minimum(x, y).sum(1, dtype=np.int64)
            sizes = x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64)
            full = (x == 0xFFFF).any(1) | (y == 0xFFFF).any(1)
            yield batch.select([0, 1]).filter(pa.array((7 * most >= 3 * sizes) | full))

    return (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint"))


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and the whole shingle set of the documents in `ids`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in arrays.pieces(batch.column("text"), PIECE_BYTES):
                h, own = shingles(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(own) - 1),
                     pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(h.view(np.int64)))], ["doc_id", "own"])

    return texts.join(few(ids, IDS_SENT), "doc_id", "left_semi").mapInArrow(run, "doc_id bigint, own array<bigint>")


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share at least 75 of 100 members of their union."""
    near = stored(_near(pairs.distinct(), sketches), "near-pairs")
    if near.isEmpty():
        return near
    sets = stored(_sets(texts, near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "shingle-sets")
    both = (near.join(sets.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(both.where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b"), "links")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    component_id is the least doc_id that can be reached over similar documents.
    Null and empty texts have empty sets and stay alone, as do rows with a null id.
    """
    groups = similar_members(docs)
    return (_sizes(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def similar_members(docs: DataFrame) -> DataFrame:
    """`node` and `component`, the least doc_id of its group, for the documents similar to any other.

    Words are told apart by white space, with A-Z in lower case; a set has the
    distinct runs of five words, or the whole text if it is shorter.  Rows with
    equal ids are taken for copies of one row; rows with a null id or text are in
    no group.
    """
    known = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(known))
    members = stored((_index(known, shared).repartition("key").sortWithinPartitions("key", "doc_id")
                      .mapInArrow(_led, "key bigint, doc_id bigint, size int, rest int, lead bigint, lead_size int, lead_rest int")),
                     "shared-keys")
    ids = members.select("doc_id").union(members.select("lead")).distinct()
    sketches = stored(_sketches(known, ids), "sketches")

    enough = lambda shared, m, n: 7 * shared >= 3 * (F.col(m) + F.col(n))  # 75 % of the union of sets of m and n
    stars = members.where(enough(F.least("rest", "lead_rest"), "size", "lead_size") & (F.col("lead") != F.col("doc_id")))
    links = _similar(stars.select(F.col("lead").alias("a"), F.col("doc_id").alias("b")), sketches, known)
    groups = components(links)

    # Keys whose documents are not yet all in one group: each group with each other one.
    everyone = members.select("key", "doc_id", "size", "rest").union(
        members.select("key", "lead", "lead_size", "lead_rest").distinct())
    placed = everyone.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", "size", "rest", F.coalesce("component", "doc_id").alias("place"))
    split = placed.groupBy("key").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                      F.min("size").alias("least")).where("low < high")
    open_ = stored(placed.join(split, "key").where(enough(F.col("rest"), "size", "least"))
                   .select("key", "doc_id", "size", "rest", "place"), "open-keys")
    a = open_.select("key", F.col("doc_id").alias("a"), F.col("size").alias("m"), F.col("rest").alias("x"), F.col("place").alias("p"))
    b = open_.select("key", F.col("doc_id").alias("b"), F.col("size").alias("n"), F.col("rest").alias("y"), F.col("place").alias("q"))
    rest = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("p") != F.col("q")) & enough(F.least("x", "y"), "m", "n"))
    more = _similar(rest.select("a", "b"), sketches, known)
    return groups if more.isEmpty() else components(links.union(more))


def _sizes(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in arrays.pieces(batch.column("text"), PIECE_BYTES):
                own = shingles(data, offsets)[1]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(own) - 1),
                                                  pa.array(np.diff(own))], ["doc_id", "n_shingles"])

    return texts.mapInArrow(run, "doc_id bigint, n_shingles bigint")
