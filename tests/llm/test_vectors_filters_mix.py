"""Vector codes, the filter audit and source mixes against plain Python, with odd rows."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlens.llm import filter_audit, mixing, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_codes(vectors: list, parts: int, entries: int, rounds: int):
    """Every distance computed anew in every round."""
    x = np.floor(np.array(vectors, float) * 1024).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for turn in range(rounds + 1):
        far = ((x[:, None] - books[None]) ** 2).sum(3)
        own = far.argmin(1)
        if turn < rounds:
            for p in range(parts):
                for e in set(own[:, p]):
                    members = x[own[:, p] == e, p]
                    books[e, p] = members.sum(0) // len(members)
    return own.tolist(), far.min(1).sum(1).tolist(), books.transpose(1, 0, 2)


@pytest.mark.parametrize("groups", [1, 5, 40])
def test_codes_equal_those_without_bounds(spark, groups):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(20, 8))[rng.integers(0, 20, 600)] + rng.normal(size=(600, 8)) / 5).astype(np.float32).round(2).tolist()
    vectors[300:340] = vectors[:40]  # repeated vectors tie
    rows = [(i, v, f"r{i}") for i, v in enumerate(vectors)]
    odd = [(-1, None, "a"), (-2, [1.0] * 7 + [None], "b"), (-3, [float("nan")] * 8, "c"), (-4, [float("inf")] * 8, "d")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, entries string").repartition(5)
    coded, books = vector_codes.compress(table, parts=4, entries=40, rounds=4, groups=groups)
    entries, error, expected = plain_codes(vectors, 4, 40, 4)
    got = {r.vec_id: r for r in coded.collect()}
    assert sorted(got) == list(range(600)) and got[7].entries == "r7"
    assert [got[i].code.entries for i in range(600)] == entries
    assert [got[i].code.error for i in range(600)] == error
    assert (books == expected).all()

    back = vector_codes.restore(coded, books).select("vec_id", "restored.vector").collect()
    whole = np.floor(np.array(vectors, float) * 1024)
    assert sum(((np.array(r.vector) * 1024 - whole[r.vec_id]) ** 2).sum() for r in back) == sum(error)


def test_codes_of_few_uneven_and_huge_vectors(spark):
    rows = [(1, [0.5, 1.0, 2.0]), (1, [0.5, 1.0]), (2, []), (None, [3e38] * 5)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), parts=4)
    assert books.shape == (4, 4, 2) and {r.code.error for r in coded.collect()} == {0}
    assert books.max() == vector_codes.LARGEST
    empty, _ = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.isEmpty()


def fails(text: str | None, earlier: bool) -> set[str]:
    text = text or ""
    words = WORD.findall(text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": earlier,
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {f for f, bad in found.items() if bad}


def test_audit_replays_every_order(spark):
    """The texts and ratings are made up for the test."""
    draw = random.Random(2)
    texts = [None, "", "", " \n", "é" * 300]
    for _ in range(90):
        words = [f"w{draw.randint(0, draw.choice([30, 3000]))}" for _ in range(draw.choice([20, 250]))]
        texts.append(" ".join(words) + draw.choice(["", " A&B", " " + "SHOUT" * 30]))
    texts += draw.choices(texts, k=40)
    rows = [(i, t, draw.choice(["en", "de", None]), "x") for i, t in enumerate(texts)]
    rated = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, len(rows), 2)] + [(1, None, None), (None, 1, 1), (999, 1, 1)]
    counts = filter_audit.documents_by_failure(spark.createDataFrame(rows, "doc_id int, text string, lang string, marks string"),
                                               spark.createDataFrame(rated, "doc_id int, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(counts).collect()}

    bad = [fails(t, (t or "") in [u or "" for u in texts[:i]]) for i, t in enumerate(texts)]
    good, toxic = {i for i, q, _ in rated if q}, {i for i, _, x in rated if x}
    expected = {}
    for part in ("en", "de", ""):
        members = [i for i, _, lang, _ in rows if (lang or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in bad[i]}
                left -= gone
                share[f] += len(gone)
                expected[part, order, step] = [len(left), len(gone), sum(f in bad[i] for i in members) - len(gone),
                                               sum(bad[i] == {f} for i in members), len(gone & good), len(gone & toxic)]
        for (p, order, step), line in expected.items():
            if p == part:
                line.append(share[order[step - 1]])
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_audit_of_nothing_and_of_repeated_ids(spark):
    docs, labels = "doc_id int, text string, lang string", spark.createDataFrame([], "doc_id int, quality int, toxic int")
    assert filter_audit.audit(filter_audit.documents_by_failure(spark.createDataFrame([], docs), labels)).isEmpty()
    rows = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (2, "same", "en"), (None, "same", "en")], docs)
    counts = {r.failed: r.n for r in filter_audit.documents_by_failure(rows, labels).collect()}
    assert counts == {1: 3, 1 + 16: 1}


def dealt_one_by_one(votes: list, seats: int, most: list) -> list:
    won = [0] * len(votes)
    for _ in range(min(seats, sum(m for v, m in zip(votes, most) if v))):
        free = [i for i in range(len(votes)) if won[i] < most[i] and votes[i]]
        won[max(free, key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_blocks_go_to_the_highest_quotients():
    draw = random.Random(8)
    for _ in range(200):
        votes = [float(draw.choice([0, 7, 7, 21, draw.randint(1, 900)])) for _ in range(draw.randint(1, 9))]
        most, seats = [draw.randint(0, 40) for _ in votes], draw.randint(0, 150)
        assert mixing.allocate(np.array(votes), seats, np.array(most)).tolist() == dealt_one_by_one(votes, seats, most)


def test_mix_keeps_to_its_targets(spark):
    """The texts are made up for the test."""
    draw = random.Random(6)
    rows = [(i, " ".join(["w"] * draw.choice([0, 1, 40, 400, 3000])), draw.choice(["big", "big", "big", "mid", "é", None]), i) for i in range(900)]
    rows += [(900, None, "big", 0), (901, "only text of its source", "tiny", 0), (902, "", "void", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    weigh = lambda names: [1] * len(names)
    mixed = mixing.mix(docs, weigh).cache()
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    got = {r.doc_id: r for r in mixed.collect()}
    assert {i: r["size"] for i, r in got.items()} == size
    taken = {i: r.copies * r["size"] + r.rest for i, r in got.items()}
    assert all(0 <= taken[i] <= 2 * size[i] for i in size)
    goals = 0
    for source in {r[2] for r in rows}:
        ids = [i for i, _, s, _ in rows if s == source]
        whole, goal = sum(size[i] for i in ids), got[ids[0]].target
        assert {(got[i].source_size, got[i].target) for i in ids} == {(whole, goal)} and goal <= 2 * whole
        assert abs(sum(taken[i] for i in ids) - goal) <= max(mixing.BLOCK_WORDS, 0.002 * goal)
        goals += goal
    assert goals == pytest.approx(1.5 * sum(size.values()))
    assert sum(0 < taken[i] % size[i] for i in size if size[i]) < 60  # few documents are cut

    again = {r.doc_id: r for r in mixing.mix(docs.repartition(7, "text"), weigh).collect()}
    assert again == got and {r.doc_id: r for r in mixing.mix(docs, weigh, seed=1).collect()} != got
    texts = mixing.mixed_texts(docs, mixed)
    assert texts.columns == docs.columns
    words = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words == {i: n for i, n in taken.items() if n}
    assert mixing.mix(docs.limit(0), weigh).isEmpty()


def test_targets_stop_at_twice_the_size():
    assert mixing.targets(np.array([10.0, 100, 100]), np.array([3.0, 1, 2]), 315).tolist() == [20, pytest.approx(295 / 3), pytest.approx(590 / 3)]
    assert mixing.targets(np.array([10.0, 100, 60]), np.array([3.0, 1, 2]), 255).tolist() == [20, 115, 120]
