"""Encode texts into the ids of a SentencePiece vocabulary and decode them again, exactly.

The best split of a text is the one whose pieces have the highest total
log-probability (Viterbi).  It is found in a stream: only boundaries that a
piece may still reach over are kept, and as soon as all surviving paths run
through one boundary, the ids up to it are final.  Most texts converge at every
space, so equal words are split once per task and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.llm import arrays
from launchlens.llm.frames import annotate

REMEMBERED = 500_000  # words a task keeps with their ids
WORD_BYTES = 64  # longer stretches are split one by one and not kept
REVIEW = 4  # unsettled boundaries, in lengths of the longest piece, before paths are compared


class Vocabulary:
    """Pieces with their log-probabilities, in plain characters: a space stands for itself."""

    def __init__(self, pieces: dict[str, tuple[int, float]], single: list[int], unknown: int, texts: list[bytes]) -> None:
        # Scores in steps of 1/1024 add up exactly, so equal splits tie wherever the sum starts.
        self.pieces = {text: (i, round(score * 1024) / 1024) for text, (i, score) in pieces.items()}
        self.single, self.unknown = single, unknown
        self.longest = max(map(len, pieces), default=1)
        self.fallback = min((s for _, s in self.pieces.values()), default=0.0) - 10.0
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.heads = {p[:k] for p in pieces for k in range(1, len(p) + 1)}
        self.bytes = np.array(single, np.int32)
        self._grow_tree()
        self._forget()

    def _grow_tree(self) -> None:
        """The pieces as a tree of bytes: sorted keys (node, byte), and per node its piece and score."""
        nodes, ends = {}, {}
        for text, (i, score) in self.pieces.items():
            at = 0
            for b in text.encode():
                at = nodes.setdefault((at << 8) + b, len(nodes) + 1)
            ends[at] = (i, score)
        keys = np.fromiter(nodes, np.int64, len(nodes))
        order = np.argsort(keys)
        self.keys, self.nexts = keys[order], (order + 1).astype(np.int64)
        self.piece, self.score = np.full(len(nodes) + 1, -1, np.int32), np.zeros(len(nodes) + 1)
        for at, (i, score) in ends.items():
            self.piece[at], self.score[at] = i, score

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, sorted, and where their ids lie in `store`
        self.begins, self.sizes, self.store = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a model file.

        A vocabulary of merges has ranks for scores; they become probabilities
        that fall with the rank.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, texts, single = {}, [], [-1] * 256
        size = model.get_piece_size()
        tail = [model.get_score(i) for i in range(max(0, size - 100), size)]
        ranked = all(a == b + 1 for a, b in zip(tail, tail[1:]))
        for i in range(size):
            piece = model.id_to_piece(i)
            text = b""
            if model.is_byte(i):
                text = bytes([int(piece[3:5], 16)])
                single[text[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain = piece.replace("▁", " ")
                text = plain.encode()
                score = model.get_score(i)
                pieces[plain] = (i, -float(np.log(10.0 - score)) if ranked else score)
            texts.append(text)
        return cls(pieces, single, model.unk_id(), texts)

    def split(self, text: str) -> Iterator[int]:
        """The ids of the best split, each given out as soon as it is certain."""
        base = 0  # the last boundary that every path runs through
        best, back = {0: 0.0}, {}
        reach = 0  # how far pieces from boundaries before `at` extend
        for at in range(len(text)):
            if at == reach and at > base:  # no piece crosses this boundary
                yield from self._path(back, at, base)
                base, best, back = at, {at: 0.0}, {}
            elif at - base > REVIEW * self.longest and (at - base) % self.longest == 0:
                common = self._common(back, set(best), base)
                if common > base:
                    yield from self._path(back, common, base)
                    back = {k: v for k, v in back.items() if k > common}
                    base = common
            score = best.pop(at, None)
            if score is None:
                continue
            end = at + 1
            while end <= len(text) and text[at:end] in self.heads:
                known = self.pieces.get(text[at:end])
                if known and (end not in best or score + known[1] > best[end]):
                    best[end], back[end] = score + known[1], (at, (known[0],))
                if known:
                    reach = max(reach, end)
                end += 1
            if text[at] not in self.pieces:
                ids = tuple(self.single[b] for b in text[at].encode())
                ids = (self.unknown,) if min(ids) < 0 else ids
                cost = score + self.fallback * len(ids)
                if at + 1 not in best or cost > best[at + 1]:
                    best[at + 1], back[at + 1] = cost, (at, ids)
                reach = max(reach, at + 1)
        if text:
            yield from self._path(back, len(text), base)

    @staticmethod
    def _path(back: dict, at: int, base: int) -> list[int]:
        steps = []
        while at > base:
            at, ids = back[at]
            steps.append(ids)
        return [i for ids in reversed(steps) for i in ids]

    @staticmethod
    def _common(back: dict, ends: set[int], base: int) -> int:
        """The last boundary on the paths to all of `ends`."""
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(back[last][0])
        return ends.pop() if ends else base

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and the rows' offsets into them; a text starts with a space of its own."""
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.searchsorted(full, np.arange(len(offsets)))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        # No piece holds a space after another character, or a line break beside one.
        space, newline = data == 0x20, data == 0x0A
        edge = np.ones(len(data), bool)
        edge[1:] = (space[1:] & ~space[:-1]) | newline[1:] | newline[:-1]
        edge[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))
        h = arrays.span_hashes(arrays.prefix_sums(data), starts, ends)
        if len(self.known) > REMEMBERED:
            self._forget()
        words, first, which = np.unique(h, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != words[inside]
        if new.any():
            ids, sizes = self.split_many(data, starts[first[new]], ends[first[new]])
            known = np.concatenate([self.known, words[new]])
            order = np.argsort(known, kind="stable")
            self.begins = np.concatenate([self.begins, len(self.store) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.known, self.store = known[order], np.concatenate([self.store, ids])
        place = np.searchsorted(self.known, words)[which]
        sizes = self.sizes[place]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return self.store[arrays.ranges(self.begins[place], sizes)], sums[np.searchsorted(starts, offsets)]

    def split_many(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many stretches and their numbers; short ones move through the same Viterbi steps together."""
        sizes = ends - starts
        short = sizes <= WORD_BYTES
        ids, many = self._split_short(data[arrays.ranges(starts[short], sizes[short])], sizes[short])
        if short.all():
            return ids, many
        parts = [np.fromiter(self.split(data[a:b].tobytes().decode("utf-8", "surrogateescape")), np.int32)
                 for a, b in zip(starts[~short], ends[~short])]
        own = np.zeros(len(starts), np.int64)
        own[short], own[~short] = many, [len(p) for p in parts]
        places = np.cumsum(own) - own
        out = np.empty(int(own.sum()), np.int32)
        out[arrays.ranges(places[short], many)] = ids
        out[arrays.ranges(places[~short], own[~short])] = np.concatenate(parts)
        return out, own

    def _split_short(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        past = np.cumsum(sizes)
        chars = np.flatnonzero((text & 0xC0) != 0x80)
        width = np.diff(np.append(chars, len(text)))
        # Every piece at every place, found by walking down the tree from all places at once.
        at, node, lone = chars, np.zeros(len(chars), np.int64), np.ones(len(chars), bool)
        index, length, steps = np.arange(len(chars)), 0, []
        while len(at):
            inside = at + length < past[word[at]]
            at, node, index = at[inside], node[inside], index[inside]
            key = (node << 8) + text[at + length]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            grown = self.keys[place] == key
            at, node, index = at[grown], self.nexts[place[grown]], index[grown]
            length += 1
            full = self.piece[node] >= 0
            steps.append((at[full], np.full(int(full.sum()), length), self.piece[node[full]], self.score[node[full]]))
            lone[index[full & (width[index] == length)]] = False
        # A character that is no piece becomes its bytes.
        whole = self.bytes.min() >= 0
        steps.append((chars[lone], width[lone], np.full(int(lone.sum()), -1 if whole else self.unknown),
                      self.fallback * (width[lone] if whole else np.ones(int(lone.sum())))))
        at, length, piece, score = (np.concatenate(x) for x in zip(*steps))
        # One step of all words at a time: pieces of one length that begin equally far into their words.
        turn = (at - (past - sizes)[word[at]]) * (WORD_BYTES + 1) + length
        order = np.argsort(turn, kind="stable")
        at, length, piece, score, turn = at[order], length[order], piece[order], score[order], turn[order]
        begin = at + word[at]  # boundaries: one more than bytes in each word
        best, back = np.full(len(text) + len(sizes), -np.inf), np.zeros(len(text) + len(sizes), np.int64)
        best[past - sizes + np.arange(len(sizes))] = 0
        cuts = np.flatnonzero(np.diff(turn, prepend=-1, append=1 << 40))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            end, total = begin[a:b] + length[a], best[begin[a:b]] + score[a:b]
            better = total > best[end]
            best[end[better]], back[end[better]] = total[better], np.arange(a, b)[better]
        # All paths back, again together; the last piece of each word comes first.
        here, own = past + np.arange(len(sizes)), np.arange(len(sizes))
        full = sizes > 0
        here, own, taken, owners = here[full], own[full], [], []
        while len(own):
            taken.append(back[here]), owners.append(own)
            here = begin[taken[-1]]
            left = here > (past - sizes)[own] + own
            here, own = here[left], own[left]
        taken, owners = np.concatenate(taken[::-1]), np.concatenate(owners[::-1])
        taken = taken[np.argsort(owners, kind="stable")]
        owners = word[at[taken]]
        spread = np.where(piece[taken] < 0, length[taken], 1)
        ids = np.repeat(piece[taken], spread)
        raw = ids < 0
        ids[raw] = self.bytes[text[arrays.ranges(at[taken], spread)[raw]]]
        return ids.astype(np.int32), np.bincount(owners, spread, minlength=len(sizes)).astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all rows' texts, and the rows' offsets into them."""
        sizes = self.starts[ids + 1] - self.starts[ids]
        data = self.data[arrays.ranges(self.starts[ids], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        full = np.diff(bounds) > 0
        kept = np.ones(len(data), bool)
        kept[bounds[:-1][full]] = False  # the space that encoding put in front
        return data[kept], bounds - np.concatenate([[0], np.cumsum(full)])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "pieces") -> DataFrame:
    """Every document with `ids`, and whether they decode to the very text, in a struct column `into`.

    A null or empty text has no ids.  Characters outside the vocabulary become
    byte pieces; in a vocabulary without them they become the unknown piece, and
    `exact` is false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch: pa.RecordBatch) -> list:
        own, lists, exact = shared.value, [], []
        for _, offsets, data in arrays.pieces(batch.column(text)):
            ids, bounds = own.encode(data, offsets)
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            back, ends = own.decode(ids, bounds)
            if np.array_equal(ends, offsets) and np.array_equal(back, data):
                exact.append(np.ones(len(offsets) - 1, bool))
            else:
                exact.append(np.array([np.array_equal(back[a:b], data[c:d]) for a, b, c, d in
                                       zip(ends, ends[1:], offsets, offsets[1:])], bool))
        return [pa.concat_arrays(lists), np.concatenate(exact)] if lists else [[], []]

    return annotate(docs, into, "ids array<int>, exact boolean", work)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Every row with the `text` of its ids in a struct column `into`; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch: pa.RecordBatch) -> list:
        column = batch.column(ids).fill_null(pa.scalar([], batch.column(ids).type))
        bounds = column.offsets.to_numpy().astype(np.int64)
        flat = column.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
        data, ends = shared.value.decode(flat, bounds - bounds[0])
        raw = data.tobytes()
        return [pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())]

    return annotate(encoded, into, "text string", work)
