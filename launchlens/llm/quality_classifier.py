"""Rate documents on an ordered scale with a cumulative-link regression over hashed text.

Ratings are grades 0, 1, 2, ...  One weight per hashed feature gives a document a
single number; ordered thresholds cut the line of such numbers into grades:
P(grade >= k) = logistic(number - threshold k).  From these tail probabilities
follow the expected grade and the selection.

Features are the distinct tokens of a text (lower-cased runs of letters and
digits, and runs of other visible characters), without regard to how often they
occur, and coarse steps of a few rates: capital words, junk runs, repetition.
So one foul word in a long text counts as much as in a short one.

The model is fitted on the machine that runs the session, from at most
`most_rows` rated texts, chosen by the hash of their ids; every text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import annotate

FEATURE_BITS = 20
RATE_STEPS = np.array([0.0, 0.01, 0.03, 0.1, 0.25, 0.5])
PLAIN = np.isin(np.arange(256), np.frombuffer(b".,;:'\"()?!-", np.uint8))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature slots of each row, and the rows' offsets into them; no tokens, no features."""
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_KIND)
    row, size = arrays.rows_of(own), len(own) - 1
    codes = arrays.span_hashes(arrays.prefix_sums(arrays.LOWER[data]), starts, ends)
    many = np.maximum(np.diff(own), 1)
    capital = (data >= 0x41) & (data <= 0x5A)
    bytes_in = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    capitals, plain = bytes_in(capital), bytes_in(PLAIN[data])
    length = ends - starts
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    rates = [arrays.per_row((capitals[ends] - capitals[starts] == length) & (length > 1), own) / many,
             arrays.per_row((arrays.BY_KIND[data[starts]] == 2) & (plain[ends] - plain[starts] < length), own) / many,
             arrays.per_row(again, own) / many]
    full = np.flatnonzero(np.diff(own))
    slots = [(codes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
    rows = [row]
    for k, rate in enumerate(rates):
        step = np.searchsorted(RATE_STEPS, rate[full], "left")
        code = arrays.mix((step + 100 * (k + 1)).astype(np.uint64) * arrays.STEP)
        slots.append((code >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        rows.append(full)
    once = np.unique((np.concatenate(rows) << FEATURE_BITS) + np.concatenate(slots))
    return once & ((1 << FEATURE_BITS) - 1), np.searchsorted(once >> FEATURE_BITS, np.arange(size + 1))


@dataclass
class Grades:
    """Feature weights and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray, own: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... in columns, per row."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=float)])
        return logistic((sums[own[1:]] - sums[own[:-1]])[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(rated: DataFrame, most_rows: int = 10_000, rounds: int = 200, sure: float = 3.0, rate: float = 0.1,
        decay: float = 1e-4) -> Grades:
    """Fit to rows of doc_id, text and grade (0, 1, ...), by gradient steps over all chosen rows.

    Rows without a grade are left out.  Every feature counts, but the less, the less
    its rows tell: with the share of some grade or better among them off by z
    standard deviations, it weighs in by (z^2 / (z^2 + sure^2))^2.  So the many rare
    words do not add up to noise in long texts, and a few rated rows are of use
    already.  Without any rated row, every document gets probability one half.
    """
    rated = rated.where("doc_id is not null and grade is not null and grade >= 0")
    chosen = rated.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).distinct()
    slot_lists = annotate(
        rated.join(F.broadcast(chosen), "doc_id").select("text", F.col("grade").cast("int").alias("grade")),
        "found", "slots array<int>", lambda batch: [_slots(batch.column("text"))]).select("grade", "found.slots")
    table = slot_lists.toArrow()
    grades = table["grade"].to_numpy().astype(int)
    if not len(grades):
        return Grades(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1))
    lists = table["slots"].combine_chunks()
    slots, own = lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    levels = max(1, int(grades.max()))
    above = grades[:, None] >= np.arange(1, levels + 1)
    row, count = arrays.rows_of(own), np.bincount(slots, minlength=1 << FEATURE_BITS)
    off = np.zeros(1 << FEATURE_BITS)
    for k in range(levels):
        p = above[:, k].mean()
        sums = np.bincount(slots, above[row, k] - p, minlength=1 << FEATURE_BITS)
        off = np.maximum(off, sums ** 2 / ((count + 1) * max(p * (1 - p), 1e-4)))
    used = np.flatnonzero(count)
    telling = (off[used] / (off[used] + sure ** 2)) ** 2
    which = np.searchsorted(used, slots)

    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    thresholds = np.sort(np.log((1 - share) / share))
    weights = np.zeros(len(used))
    moments = [np.zeros(len(used)), np.zeros(len(used)), np.zeros(levels), np.zeros(levels)]
    balance = 0.5 / np.maximum(np.bincount(grades, minlength=levels + 1) / len(grades), 1e-3)[grades] / (levels + 1) * 2
    for k in range(1, rounds + 1):
        number = np.bincount(row, (weights * telling)[which], minlength=len(grades))
        # The likelihood of a grade is the difference of two neighbouring tails.
        tails = np.column_stack([np.ones(len(grades)), logistic(number[:, None] - thresholds), np.zeros(len(grades))])
        slopes = tails * (1 - tails)
        at = np.arange(len(grades))
        chance = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)
        low, high = balance * slopes[at, grades] / chance, balance * slopes[at, grades + 1] / chance
        step = telling * np.bincount(which, (low - high)[row], minlength=len(used)) / len(grades) - decay * weights
        cut = np.array([(high[grades + 1 == j].sum() - low[grades == j].sum()) / len(grades) for j in range(1, levels + 1)])
        for value, slope, m, v in ((weights, step, moments[0], moments[1]), (thresholds, cut, moments[2], moments[3])):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)
        thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(levels))
    out = np.zeros(1 << FEATURE_BITS, np.float32)
    out[used] = weights * telling
    return Grades(out, thresholds)


def _slots(texts: pa.Array) -> pa.Array:
    lists = []
    for _, offsets, data in arrays.pieces(texts):
        slots, own = features(data, offsets)
        lists.append(pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(slots, pa.int32())))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def rate(docs: DataFrame, model: Grades, select: int | None = None, least: float = 0.5, text: str = "text",
         into: str = "rating") -> DataFrame:
    """Every document with `expected` grade, `tail` probability and `selected` in a struct column `into`.

    `tail` is the probability of grade `select` or better (the best grade by
    default); documents with at least `least` are selected.  A null or empty text
    has no features and is never selected; repeated rows are rated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = (select or len(model.thresholds)) - 1

    def work(batch: pa.RecordBatch) -> list:
        tails, full = [np.zeros((0, len(shared.value.thresholds)))], [np.zeros(0, bool)]
        for _, offsets, data in arrays.pieces(batch.column(text)):
            slots, own = features(data, offsets)
            tails.append(shared.value.tails(slots, own)), full.append(np.diff(own) > 0)
        tails, full = np.concatenate(tails), np.concatenate(full)
        return [tails.sum(1), tails[:, column], full & (tails[:, column] >= least)]

    return annotate(docs, into, "expected double, tail double, selected boolean", work)
