"""Keep documents that read like a trusted collection, by hashed n-gram likelihood ratios.

Two multinomials over hashed n-grams are counted: one over the trusted texts,
one over the whole raw corpus.  An n-gram's weight is the logarithm of its
smoothed ratio between the two; the fewer its counts, the closer it is to zero.
A passage's score is the sum of its n-grams' weights divided by its
length.  A document is as good as its worst passage, so a few foul words in a
long, fine text still show; it is kept if that score reaches the threshold.
Plain rules on length and repetition come first.  Nothing is drawn at random:
equal texts always get equal verdicts.

The tokens are lower-cased runs of letters and digits and runs of other visible
characters, so that "word%%%" counts as a word and a piece of junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import annotate, stored

BUCKET_BITS = 20
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"[#*$%&|<>]"[1:-1], np.uint8)] = True
SCORED = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, score double, kept boolean")


def ngram_slots(data: np.ndarray, offsets: np.ndarray, orders: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per order n, the bucket of each n-gram and the rows' offsets into them; n-grams stay within rows."""
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_KIND)
    codes = arrays.span_hashes(arrays.prefix_sums(arrays.LOWER[data]), starts, ends)
    row, out = arrays.rows_of(own), []
    for n in range(1, orders + 1):
        h = arrays.window_hashes(codes, n)
        inside = row[:len(h)] == row[n - 1:n - 1 + len(h)]
        out.append(((h[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                    np.searchsorted(row[:len(h)][inside], np.arange(len(own)))))
    return out


def ngram_counts(docs: DataFrame, trusted: str, orders: int = 1, text: str = "text") -> DataFrame:
    """Counts per n-gram bucket over all texts (`raw`) and over those whose column `trusted` is true (`target`).

    A text counts each n-gram once, so that one text that repeats a word a
    thousand times doesn't make the word look foul.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
            for first, offsets, data in arrays.pieces(batch.column("text")):
                for slots, own in ngram_slots(data, offsets, orders):
                    once = np.unique((arrays.rows_of(own) << BUCKET_BITS) + slots)
                    row, slots = once >> BUCKET_BITS, once & ((1 << BUCKET_BITS) - 1)
                    np.add.at(counts[0], slots, 1)
                    np.add.at(counts[1], slots[good[first + row]], 1)
        full = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(counts[0][full]),
                                          pa.array(counts[1][full])], ["bucket", "raw", "target"])

    rows = docs.select(F.col(text).alias("text"), F.col(trusted).alias("good"))
    return (rows.mapInArrow(run, "bucket int, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame, prior: float = 1.0) -> np.ndarray:
    """The weight of each bucket; `counts` has at most 2**BUCKET_BITS rows.

    `prior` is added to the seen and the expected target count, which draws the
    weights of rare n-grams towards zero.  Without trusted texts all weights are
    zero.
    """
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    counts = stored(counts, "ngram-counts")
    raw, target = counts.agg(F.sum("raw"), F.sum("target")).first()
    if not target:
        return weights
    expected = F.col("raw") * (target / raw)
    ratio = F.log((F.col("target") + prior) / (expected + prior))
    rows = counts.select("bucket", ratio.alias("ratio")).toArrow()
    weights[rows["bucket"].to_numpy()] = rows["ratio"].to_numpy()
    return weights


def worst_passage(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, orders: int, span: int) -> np.ndarray:
    """Per row, the lowest mean weight of any `span` consecutive n-grams; of all of them if there are fewer."""
    total = np.zeros(len(offsets) - 1)
    for slots, own in ngram_slots(data, offsets, orders):
        sums = np.zeros(len(slots) + 1)
        np.cumsum(weights[slots], out=sums[1:])
        many = np.diff(own)
        n = np.minimum(many, span)
        places = np.where(many > 0, many - n + 1, 0)
        at = arrays.ranges(own[:-1], places)
        size = np.repeat(n, places)
        means = (sums[at + size] - sums[at]) / np.maximum(size, 1)
        full = np.flatnonzero(places)
        if len(full):
            total[full] += np.minimum.reduceat(means, (np.cumsum(places) - places)[full])
    return total / orders


def plain_counts(data: np.ndarray, offsets: np.ndarray, window: int = 5) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows, per row."""
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_SPACE)
    sums, row = arrays.prefix_sums(data), arrays.rows_of(own)
    codes = arrays.span_hashes(sums, starts, ends)
    visible = (arrays.BY_SPACE[data] != 0) & ((data & 0xC0) != 0x80)  # one byte of each character

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line_starts, line_ends = breaks[:-1], breaks[1:]
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    ended = data[line_ends - 1] == 0x0A if len(line_ends) else np.zeros(0, bool)
    lines = arrays.span_hashes(sums, line_starts, line_ends - ended)
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    many = np.bincount(line_row, minlength=len(own) - 1)
    distinct = np.unique(np.stack([line_row.astype(np.uint64), lines]), axis=1)[0].astype(np.int64) if len(lines) else line_row
    repeated_lines = many - np.bincount(distinct, minlength=len(own) - 1)

    h = arrays.window_hashes(codes, window)
    at = np.flatnonzero(row[:len(h)] == row[window - 1:window - 1 + len(h)])
    h = arrays.mix(h[at] ^ arrays.mix(row[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    again = arrays.covered(at[twice], at[twice] + window, len(codes))
    return [np.diff(own), arrays.per_row(visible, offsets), arrays.per_row(SYMBOLS[data], offsets), repeated_lines,
            arrays.per_row(again, own)]


def judge(docs: DataFrame, weights: np.ndarray, threshold: float = -0.72, span: int = 4, orders: int = 1,
          text: str = "text", into: str = "quality") -> DataFrame:
    """Every document with its counts, score and verdict in a struct column `into`.

    `base_failed` holds for fewer than ten words, or more than a fifth of the
    words in five-word windows that occur twice.  Other documents are kept if
    their worst passage scores at least `threshold`; the default keeps 90 %
    or more of good texts that were not counted as trusted, for small and large
    corpora alike.  A null or empty text has no
    words and fails; repeated rows get the same verdict.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batch: pa.RecordBatch) -> list:
        parts = []
        for _, offsets, data in arrays.pieces(batch.column(text)):
            parts.append([*plain_counts(data, offsets), worst_passage(data, offsets, shared.value, orders, span)])
        if not parts:
            return [[] for _ in range(8)]
        n, chars, symbols, lines, again, score = (np.concatenate(x) for x in zip(*parts))
        failed = (n < 10) | (100 * again > 20 * n)
        return [n, chars, symbols, lines, again, failed, score, ~failed & (score >= threshold)]

    return annotate(docs, into, SCORED, work)
