"""Score texts with a small network that predicts every token from both sides.

Each token in turn is hidden and predicted from the two tokens before and after
it; the sum of the logarithms of these probabilities is the text's masked
pseudo-likelihood.

Every token seen `OFTEN` times has a number of its own, so their count follows the
corpus.  Rarer ones share numbers by hash: the network predicts the shared number,
and the token's share of all that was counted under it gives the rest.  Numbers are
the leaves of a Huffman tree, and a prediction is a walk of yes-or-no steps, so it
costs little for frequent tokens and hardly more with many numbers.

Training covers all texts: tasks start from the same weights and go over their part
of the corpus, and the averages of what they learn, weighted by use, start the next
round.  Over the rounds every position is hidden and predicted once.  Frequencies
come from all texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from launchlens.llm import arrays
from launchlens.llm.frames import annotate, stored

OFTEN = 50  # a token seen so many times has a number of its own
LEAST = 768  # so many of the most frequent tokens have one in any case
SHARED = 256  # numbers that rare tokens share
WIDTH = 32
SIDES = (-2, -1, 1, 2)
BATCH = 4096
TOP = 31  # inner nodes that are met by so many walks that all texts are held against them
RUN = 16  # rows of one place that are added up together
BLOCK = 4096  # rows of weights that tasks hand over together
TOGETHER = 8  # partitions of texts that one task learns from
LEARNT = "part int, block int, places binary, uses binary, change binary"


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, own = arrays.tokens(data, offsets, arrays.BY_KIND)
    return arrays.span_hashes(arrays.prefix_sums(arrays.LOWER[data]), starts, ends), own


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each token stands in all texts, by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [token_hashes(data, offsets)[0] for _, offsets, data in arrays.pieces(batch.column(0))]
            token, many = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(many)], ["token", "many"])

    return texts.mapInArrow(run, "token bigint, many bigint").groupBy("token").agg(F.sum("many").alias("many"))


def shared_number(token: np.ndarray) -> np.ndarray:
    return (token % np.uint64(SHARED)).astype(np.int64)


def places_in(table: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token stands in an ascending table, and whether it does."""
    if not len(table):
        return np.zeros(len(token), np.int64), np.zeros(len(token), bool)
    place = np.minimum(np.searchsorted(table, token), len(table) - 1)
    return place, table[place] == token


def sorted_places(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order, and where each stood; sorting both as one number is several times faster than `argsort`."""
    bits = len(place).bit_length()
    both = np.sort(place.astype(np.int64) << bits | np.arange(len(place)))
    return both >> bits, both & (1 << bits) - 1


def sums_by_place(place: np.ndarray, rows: np.ndarray, row: np.ndarray | None = None,
                  times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place once, ascending, how often it came, and the sum of its rows; with `row` and `times`, of those rows times that much.

    Rows of one place are cut into runs of up to `RUN`.  The first rows of all runs are
    added at once, then the second ones and so on, which is several times faster than
    adding up place by place.
    """
    place, order = sorted_places(place)
    new = np.ones(len(place), bool)
    np.not_equal(place[1:], place[:-1], out=new[1:])
    heads = np.flatnonzero(new)
    uses = np.diff(heads, append=len(place))
    runs = (uses + RUN - 1) // RUN
    firsts, of = np.cumsum(runs) - runs, np.repeat(np.arange(len(heads)), runs)
    before = (np.arange(len(of)) - firsts[of]) * RUN
    sizes = np.minimum(uses[of] - before, RUN)
    longest = np.argsort((RUN - sizes).astype(np.uint8), kind="stable")
    starts, total = (heads[of] + before)[longest], np.zeros((len(of), rows.shape[1]), np.float32)
    row, times = order if row is None else row[order], None if times is None else times[order]
    for k, many in enumerate(len(of) - np.cumsum(np.bincount(sizes))[:-1]):
        part = rows.take(row.take(starts[:many] + k), 0)
        if times is not None:
            part *= times.take(starts[:many] + k)[:, None]
        total[:many] += part
    sums = np.empty_like(total)
    sums[longest] = total
    if len(of) > len(heads):
        more = np.flatnonzero(before)
        again, _, rest = sums_by_place(of[more], sums[more])
        sums = sums.take(firsts, 0)
        sums[again] += rest
    return place[heads], uses, sums


@dataclass
class Tree:
    """A Huffman tree: leaves come first, then inner nodes, of which the last is the root.

    The last `TOP` inner nodes, which most walks share, are its top; a walk from a leaf
    enters it after `steps` other inner nodes, by one of few ways.
    """

    above: np.ndarray  # the inner node above each node, counted from the first inner one
    second: np.ndarray  # whether a node is the second below it
    steps: np.ndarray  # of each leaf
    way: np.ndarray  # of each leaf
    turns: np.ndarray  # by way and node of the top: 1 for the first branch, -1 for the second, 0 if not passed
    odds: np.ndarray  # by inner node, the logarithm of the second branch's count over the first's

    @classmethod
    def over(cls, counts: np.ndarray) -> "Tree":
        n, order = len(counts), np.argsort(counts, kind="stable")
        weight, nodes = (counts[order] + 1).tolist(), order.tolist()
        above, second, odds = np.zeros(2 * n - 1, np.int32), np.zeros(2 * n - 1, bool), np.zeros(n - 1, np.float32)
        leaf, inner = 0, n
        for k in range(n - 1):  # leaves and inner nodes both come in ascending order of weight
            pair = []
            for turn in (False, True):
                if leaf < n and (inner >= len(weight) or weight[leaf] <= weight[inner]):
                    at, leaf = leaf, leaf + 1
                else:
                    at, inner = inner, inner + 1
                above[nodes[at]], second[nodes[at]] = k, turn
                pair.append(weight[at])
            weight.append(sum(pair)), nodes.append(n + k)
            odds[k] = np.log(pair[1] / pair[0])
        top, node, steps = max(0, n - 1 - TOP), np.arange(n), np.zeros(n, np.uint8)
        while len(under := np.flatnonzero(above[node] < top)):
            node[under] = n + above[node[under]]
            steps[under] += 1
        entry, way = np.unique(node, return_inverse=True)
        turns, row = np.zeros((len(entry), n - 1 - top), np.float32), np.arange(len(entry))
        while len(row):
            turns[row, above[entry] - top] = 1 - 2 * second[entry].astype(np.float32)
            entry = n + above[entry]
            row, entry = row[entry < 2 * n - 2], entry[entry < 2 * n - 2]
        return cls(above, second, steps, way.astype(np.uint8), turns, odds)


@dataclass
class Model:
    known: np.ndarray  # hashes of the tokens with own numbers, ascending
    rare: np.ndarray  # hashes of the others that were seen twice or more, ascending
    seen: np.ndarray  # how often each of `rare` was seen; a token in neither table counts as seen once
    totals: np.ndarray  # how often all tokens of each shared number were seen
    tree: Tree
    weights: list[np.ndarray]  # by number; by side and place, to places; by inner node, with a bias at the end

    @classmethod
    def new(cls, texts: DataFrame) -> "Model":
        counts = stored(token_counts(texts), "token-counts")
        rows = counts.where("many > 1").toArrow()
        token, many = rows["token"].to_numpy().view(np.uint64), rows["many"].to_numpy()
        order = np.lexsort((token, -many))
        often = max(int((many >= OFTEN).sum()), min(LEAST, len(many)))
        own, others = (at[np.argsort(token[at])] for at in np.split(order, [often]))
        totals = np.zeros(SHARED, np.int64)
        for number, total in counts.groupBy(F.col("token").bitwiseAND(SHARED - 1)).agg(F.sum("many")).collect():
            totals[number] = total
        np.subtract.at(totals, shared_number(token[own]), many[own])
        tree = Tree.over(np.concatenate([totals, many[own]]))
        draw, numbers = np.random.default_rng(7), SHARED + len(own)
        weights = [draw.normal(0, s, size).astype(np.float32) for s, size in (
            (0.1, (numbers + 1, WIDTH)), (WIDTH**-0.5, (len(SIDES) * WIDTH, WIDTH)), (0, (numbers - 1, WIDTH + 1)))]
        weights[2][:, WIDTH] = tree.odds
        return cls(token[own], token[others], many[others].astype(np.int32), totals, tree, weights)

    def numbers(self, token: np.ndarray) -> np.ndarray:
        place, own = places_in(self.known, token)
        return np.where(own, place + SHARED, shared_number(token))

    def shares(self, token: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The logarithm of each token's share of its number; zero for tokens with own numbers."""
        out = np.zeros(len(token), np.float32)
        at = np.flatnonzero(number < SHARED)
        place, found = places_in(self.rare, token[at])
        seen = np.ones(len(at))
        seen[found] = self.seen[place[found]]
        out[at] = np.log(seen / np.maximum(self.totals[number[at]], 1))
        return out

    def contexts(self, number: np.ndarray, own: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The numbers around each position, by side; one more number stands for "outside the text"."""
        row = np.searchsorted(own, at, "right") - 1
        out = np.full((len(SIDES), len(at)), len(self.weights[0]) - 1)
        for k, side in enumerate(SIDES):
            inside = (at + side >= own[row]) & (at + side < own[row + 1])
            out[k, inside] = number[at[inside] + side]
        return out

    def predict(self, context: np.ndarray, target: np.ndarray, learn: "Steps | None" = None) -> np.ndarray:
        """The log-probability of each target; with `learn`, also a step that raises them."""
        words, sides, nodes = self.weights
        tree, steps = self.tree, self.tree.steps[target]
        # The longest walks first, so those under way are the first rows; equal targets together, as they read the same weights.
        _, order = sorted_places((255 - steps.astype(np.int64)) * len(tree.steps) + target)
        context, node = context[:, order], target[order]
        around = words.take(context.T, 0).reshape(len(target), -1)
        hidden = np.ones((len(target), WIDTH + 1), np.float32)  # the last place meets the bias
        np.tanh(around @ sides, out=hidden[:, :WIDTH])

        top = nodes[-tree.turns.shape[1]:]
        sign = tree.turns.take(tree.way[node], 0)
        wrong = hidden @ top.T
        wrong *= sign
        np.exp(np.minimum(wrong, 80, out=wrong), out=wrong)  # the odds of the other branch
        either = 1 + wrong
        total = -np.einsum("ij,ij->i", np.log(either), np.abs(sign))
        if learn:
            wrong *= sign
            wrong /= either
            back, top_slope = wrong @ top, wrong.T @ hidden
            top_uses = np.count_nonzero(sign, axis=0)

        walking = len(target) - np.cumsum(np.bincount(steps))[:-1]
        passed, errors = [], []
        for many in walking:
            second, node = tree.second.take(node[:many]), tree.above.take(node[:many])
            own = nodes.take(node, 0)
            lean = np.vecdot(hidden[:many], own)
            sign = 1 - 2 * second.astype(np.float32)
            lean *= sign
            wrong = np.exp(np.minimum(lean, 80, out=lean), out=lean)
            either = 1 + wrong
            total[:many] -= np.log(either)
            if learn:
                error = sign * wrong / either
                own *= error[:, None]
                back[:many] += own
                passed.append(node), errors.append(error)
            node = node + len(tree.steps)
        if learn:
            if len(walking):
                row = np.concatenate([np.arange(many) for many in walking])
                learn.step(2, *sums_by_place(np.concatenate(passed), hidden, row, np.concatenate(errors)))
            met = np.flatnonzero(top_uses)
            learn.step(2, met + len(nodes) - len(top), top_uses[met], top_slope[met])
            slope = back[:, :WIDTH] * (1 - hidden[:, :WIDTH]**2)
            change = (slope @ sides.T).reshape(-1, WIDTH)
            learn.step(1, np.arange(len(sides)), 1, around.T @ slope)
            learn.step(0, *sums_by_place(context.T.ravel(), change))
        out = np.empty_like(total)
        out[order] = total
        return out


class Steps:
    """Steps against the slope, smaller where slopes were large before."""

    def __init__(self, model: Model, rate: float = 0.05) -> None:
        self.weights, self.rate = model.weights, rate
        self.seen = [np.full(w.shape, 1.0, np.float32) for w in model.weights]
        self.uses = [np.zeros(len(w), np.int32) for w in model.weights]

    def step(self, k: int, place: np.ndarray, uses: np.ndarray | int, slope: np.ndarray) -> None:
        """Step at some places, each given once, with how often it was used and its summed slope."""
        self.uses[k][place] += uses
        seen = self.seen[k].take(place, 0)
        seen += slope**2
        self.seen[k][place] = seen
        slope *= self.rate
        slope /= np.sqrt(seen, out=seen)
        self.weights[k][place] = self.weights[k].take(place, 0) - slope

    def learnt(self, start: Model) -> pa.RecordBatch:
        """What changed since `start`, in blocks of neighbouring rows; rows that were never used are left out."""
        rows = []
        for k, uses in enumerate(self.uses):
            used = np.flatnonzero(uses)
            for at in np.split(used, np.flatnonzero(np.diff(used // BLOCK)) + 1) if len(used) else []:
                change = (self.weights[k][at] - start.weights[k][at]).astype(np.float16)
                rows.append((k, int(at[0]) // BLOCK, at.astype(np.int32).tobytes(), uses[at].tobytes(), change.tobytes()))
        types = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                          ["part", "block", "places", "uses", "change"])


def unpacked(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Part, places, uses and changes of each row of `LEARNT`."""
    for part, places, uses, change in zip(*(rows[c] for c in ("part", "places", "uses", "change"))):
        at = np.frombuffer(places.as_py(), np.int32)
        yield part.as_py(), at, np.frombuffer(uses.as_py(), np.int32), np.frombuffer(change.as_py(), np.float16).reshape(len(at), -1)


def averaged(rows: pa.Table) -> pa.Table:
    """One row for the same block from several tasks, with their mean changes, weighted by use."""
    total = uses = None
    for _, at, own, change in unpacked(rows):
        if total is None:
            total, uses = np.zeros((BLOCK, change.shape[1])), np.zeros(BLOCK, np.int64)
        total[at % BLOCK] += change * own[:, None].astype(float)
        uses[at % BLOCK] += own
    used = np.flatnonzero(uses)
    block = rows["block"][0].as_py()
    mean = (total[used] / uses[used, None]).astype(np.float16)
    return pa.table({"part": rows["part"][:1], "block": rows["block"][:1],
                     "places": pa.array([(used + block * BLOCK).astype(np.int32).tobytes()], pa.binary()),
                     "uses": pa.array([np.minimum(uses[used], 2**31 - 1).astype(np.int32).tobytes()], pa.binary()),
                     "change": pa.array([mean.tobytes()], pa.binary())})


def train(docs: DataFrame, rounds: int = 2, text: str = "text") -> Model:
    """A model of all texts; null and empty ones teach nothing.

    Each task hands over all weights that it changed, so a task takes `TOGETHER`
    partitions of the texts, as long as every core has one.
    """
    texts = docs.select(text)
    model = Model.new(texts)
    cores, partitions = docs.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions()
    parts = texts.coalesce(max(1, cores, partitions // TOGETHER))
    for k in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], turn: int = k, start=shared) -> Iterator[pa.RecordBatch]:
            own_model = replace(start.value, weights=[w.copy() for w in start.value.weights])
            learn = Steps(own_model)
            for batch in batches:
                for _, offsets, data in arrays.pieces(batch.column(0)):
                    token, own = token_hashes(data, offsets)
                    number = own_model.numbers(token)
                    hidden = np.flatnonzero(arrays.mix(np.arange(len(number), dtype=np.uint64)) % np.uint64(rounds) == turn)
                    for a in range(0, len(hidden), BATCH):
                        at = hidden[a:a + BATCH]
                        own_model.predict(own_model.contexts(number, own, at), number[at], learn)
            yield learn.learnt(start.value)

        learnt = parts.mapInArrow(run, LEARNT).groupBy("part", "block").applyInArrow(averaged, LEARNT).toArrow()
        model = replace(model, weights=[w.copy() for w in model.weights])
        for part, at, _, change in unpacked(learnt):
            model.weights[part][at] += change
    return model


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "likelihood") -> DataFrame:
    """Every document with `n_tokens`, `total` and `mean` log-probability in a struct column `into`.

    A null or empty text has no tokens, a total of 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> list:
        many, totals = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, offsets, data in arrays.pieces(batch.column(text)):
            token, own = token_hashes(data, offsets)
            number = shared.value.numbers(token)
            found = [np.zeros(1)]
            for a in range(0, len(number), BATCH):
                at = np.arange(a, min(a + BATCH, len(number)))
                found.append(shared.value.predict(shared.value.contexts(number, own, at), number[at])
                             + shared.value.shares(token[at], number[at]))
            sums = np.cumsum(np.concatenate(found), dtype=float)
            many.append(np.diff(own)), totals.append(sums[own[1:]] - sums[own[:-1]])
        many, totals = np.concatenate(many), np.concatenate(totals)
        return [many, totals, pa.array(totals / np.maximum(many, 1), mask=many == 0)]

    return annotate(docs, into, "n_tokens bigint, total double, mean double", work)
