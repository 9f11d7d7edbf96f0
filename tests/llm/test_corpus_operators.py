"""The corpus operators on small invented texts, against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from launchlens.llm import (arrays, contamination, licences, masked_model, quality_classifier, quality_rules, queries,
                            sentence_pieces, similar_documents, suffix_array, suffix_tree, url_filter)
from launchlens.llm.frames import annotate
from launchlens.llm.similar_documents import similar_groups
from launchlens.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string"


def invented_texts(seed: int = 3) -> list[tuple]:
    """Made up for the test: random words, copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 20, 60, 200]))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{a[:150]}\n{passage} {b[:90]}" for a, b in zip(texts[:20], texts[20:40])]
    texts += texts[:8] + [t.replace(" ", "  ", 1) for t in texts[8:12]] + [t + " end" for t in texts[:30]]
    texts += ["", None, " \n\t", "é", "na " * 300, "x" * 5000, None]
    draw.shuffle(texts)
    return [(i, t, "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3).cache()


def removed(sequences: list, size: int) -> list[list]:
    first: dict = {}
    for i, s in enumerate(sequences):
        for k in range(len(s) - size + 1):
            first.setdefault(tuple(s[k:k + size]), i)
    out = []
    for i, s in enumerate(sequences):
        gone = {j for k in range(len(s) - size + 1) if first[tuple(s[k:k + size])] < i for j in range(k, k + size)}
        out.append([x for j, x in enumerate(s) if j not in gone])
    return out


def test_repeated_words_against_brute_force(docs):
    expected = removed([WORD.findall(t or "") for _, t, _ in invented_texts()], 13)
    got = {r.doc_id: r.deduplicated.text for r in suffix_tree.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(expected))] == [" ".join(x) for x in expected]


def test_repeated_bytes_against_brute_force(docs):
    expected = removed([(t or "").encode() for _, t, _ in invented_texts()], 50)
    got = {r.doc_id: bytes(r.deduplicated.kept) for r in suffix_array.remove_copies(docs).collect()}
    assert [got[i] for i in range(len(expected))] == [bytes(x) for x in expected]


def test_longest_previous_factors():
    draw = random.Random(2)
    data = np.array([draw.choice(b"ab") for _ in range(900)], np.uint8)
    data[360:540] = data[90:270]
    at = np.array([i for i in range(900) if i % 90 <= 90 - 24])  # ten documents of 90 bytes
    docs = np.array([3, 1, 4, 1, 5, 0, 2, 2, 5, 3])[at // 90]
    for size in (20, 9, 8):
        body = [data[i:i + size].tobytes() for i in at]
        order, shared = suffix_array.suffix_order(data, at, size)
        assert [body[i] for i in order] == sorted(body)
        assert all(body[a][:n] == body[b][:n] and body[a][:n + 1] != body[b][:n + 1] or n == size
                   for a, b, n in zip(order, order[1:], shared[1:]))
        found = suffix_array.previous_factors(size)(data, at, docs)
        least = {}
        for b, doc in zip(body, docs):
            least[b] = min(doc, least.get(b, doc))
        assert [f < doc for f, doc in zip(found, docs)] == [least[b] < doc for b, doc in zip(body, docs)]
        assert any(found < docs)


def test_extra_columns_and_very_long_texts(spark):
    """Texts of over half a megabyte, made up for the test; the names of extra columns are those used inside."""
    draw = random.Random(9)
    long = " ".join(f"w{draw.randrange(10**6)}" for _ in range(90_000))
    rows = [(1, long, 7, "a"), (2, "start " + long[:300_000] + " end", 8, None), (2, None, 8, None), (None, long, 9, "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, own_id int, repeated string").selectExpr(
        "*", "1 as contents", "2 as span_owner", "3 as found_next")
    words = suffix_tree.remove_repeats(docs)
    assert words.columns == [*docs.columns, "deduplicated"]
    n = len(long[:300_000].split())
    got = sorted((r.own_id, r.repeated or "", r.deduplicated.n_removed, r.deduplicated.n_words) for r in words.collect())
    whole = long[300_000] == " " or long[299_999] == " "
    assert got == [(7, "a", 0, 90_000), (8, "", 0, 0), (8, "", n - (not whole), n + 2), (9, "c", 0, 90_000)]
    spans = {(r.own_id, r.deduplicated.n_bytes): (r.deduplicated.n_removed, r.deduplicated.n_spans) for r in suffix_array.remove_copies(docs).collect()}
    assert spans[8, 300_010] in ((300_000, 1), (300_001, 1)) and spans[7, len(long)] == (0, 0)
    bench = spark.createDataFrame([(k, f"w{k} x{k}") for k in range(30)] + [(99, "start")], "item_id int, text string")
    found = contamination.find_benchmark(docs, bench, block_words=20)
    assert found.columns == [*docs.columns, "found"]
    assert sorted(r.found["items"] for r in found.collect()) == [[], [], [], [99]]


def assert_similar_groups(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert [got[i] for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group)]
    assert any(g != i for i, g in enumerate(group))


def test_similar_groups_against_brute_force(docs):
    assert_similar_groups(docs, [t for _, t, _ in invented_texts()])


def test_many_near_copies_at_the_edge_of_similarity(spark):
    rng, texts = random.Random(7), []
    for size, copies in ((150, 150), (60, 150), (9, 70)):
        root = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(copies):  # some copies are similar to the first text, some only to other copies, some to none
            own = list(root)
            for k in rng.sample(range(size), rng.randrange(0, size // 20 + 2)):
                own[k] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    texts += ["short text"] * 80 + ["one"] * 70
    rng.shuffle(texts)
    assert_similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {k: 0 if k < 100 else 100 for k in [*range(61), *range(100, 140)]}


def test_benchmark_passages(spark):
    item = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"Start. {item.upper()}! The rest"), (2, "w0 w1 w2 w3"), (3, "one SHORT item"), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, "?!"), (None, "start")], "item_id int, text string")
    for block_words in (4_000_000, 10):  # in one block, and in several
        found = contamination.find_benchmark(spark.createDataFrame(rows, "doc_id int, text string"), bench, block_words=block_words)
        got = {r.doc_id: r.found for r in found.collect()}
        assert [[tuple(s) for s in got[i].spans] for i in range(1, 6)] == [[(1, 21)], [], [(1, 3)], [], []]
        assert [got[i]["items"] for i in range(1, 6)] == [[7], [], [8], [], []]


def test_pieces_round_trip_and_best_split(docs):
    vocabulary = queries.piece_vocabulary()
    encoded = sentence_pieces.encode(docs, vocabulary).select("doc_id", "pieces.*")
    back = {r.doc_id: r.decoded.text for r in sentence_pieces.decode(encoded, vocabulary).collect()}
    assert [back[i] for i, _, _ in invented_texts()] == [t or "" for _, t, _ in invented_texts()]
    assert encoded.where("not exact").isEmpty()
    for text in [" international", "a" * 90, " ▁漢字 x", "thequickbrownfoxjumpsoverthelazydog" * 4]:
        best = [0.0] + [-np.inf] * len(text)
        for i in range(len(text)):
            for j in range(i + 1, min(len(text), i + vocabulary.longest) + 1):
                best[j] = max(best[j], best[i] + vocabulary.pieces.get(text[i:j], (0, -np.inf))[1])
            if text[i] not in vocabulary.pieces:
                best[i + 1] = max(best[i + 1], best[i] + vocabulary.fallback * len(text[i].encode()))
        scores = {i: s for i, s in vocabulary.pieces.values()}
        assert sum(scores.get(i, vocabulary.fallback) for i in vocabulary.split(text)) == best[-1]


def test_plain_counts(docs):
    got = {r.doc_id: r.quality for r in quality_rules.judge(docs, np.zeros(1 << quality_rules.BUCKET_BITS, np.float32)).collect()}
    for i, text, _ in invented_texts():
        w = WORD.findall(text or "")
        many = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if many[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert got[i].kept == (len(w) >= 10 and 100 * len(again) <= 20 * len(w))


def test_rare_foul_words_count_in_a_small_corpus(spark):
    """Made up for the test: 120 texts of common words, of which 20 hold two foul words."""
    draw = random.Random(11)
    rows = []
    for i in range(120):
        words = [f"word{draw.randint(0, 40)}" for _ in range(60)]
        if i < 20:
            words[30:32] = ["vileword", "foulword"]
        rows.append((i, " ".join(words), i >= 50))
    docs = spark.createDataFrame(rows, "doc_id int, text string, good boolean")
    weights = quality_rules.log_ratios(quality_rules.ngram_counts(docs, "good"))
    kept = {r.doc_id for r in quality_rules.judge(docs, weights).where("quality.kept").collect()}
    assert kept == set(range(20, 120))


def graded(spark, start: int):
    """Made up for the test: fine texts, texts with a foul word, and texts of junk."""
    draw = random.Random(start)
    rows = []
    for i in range(start, start + 600):
        words = [f"word{draw.randint(0, 200)}" for _ in range(60)]
        if i % 3 == 0:
            words[draw.randint(0, 59)] = "vileword"
        if i % 3 == 1:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), i % 3))
    return spark.createDataFrame(rows, "doc_id int, text string, grade int")


def test_grades_on_held_out_texts(spark):
    model = quality_classifier.fit(graded(spark, 0))
    rows = quality_classifier.rate(graded(spark, 10_000 * 3), model).collect()
    assert np.mean([r.rating.selected == (r.grade == 2) for r in rows]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert [r.rating.selected for r in quality_classifier.rate(odd, model).collect()] == [False, False]


def test_likelihood_prefers_texts_in_order(spark):
    draw = random.Random(5)
    texts = [" ".join(f"a{k % 10}" for k in range(s, s + 200)) for s in range(300)]
    model = masked_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    mixed = " ".join(draw.sample(texts[0].split(), 200))
    rows = masked_model.score(spark.createDataFrame([(texts[0],), (mixed,), (None,)], "text string").coalesce(1), model).collect()
    assert rows[0].likelihood["mean"] > rows[1].likelihood["mean"] + 0.5
    assert (rows[2].likelihood.n_tokens, rows[2].likelihood.total, rows[2].likelihood["mean"]) == (0, 0.0, None)


def test_own_numbers_follow_the_corpus_and_rare_tokens_keep_their_share(spark):
    texts = [(" ".join(f"w{k}" for k in range(s, s + 100)),) for s in range(0, 3000, 100)] * masked_model.OFTEN
    shared = [w for w in (f"rare{k}" for k in range(20_000)) if int(token_of(w)) % masked_model.SHARED == 0][:2]
    texts += [(f"w1 {shared[0]} w2",)] * 20 + [(f"w1 {shared[1]} w2",)]
    model = masked_model.train(spark.createDataFrame(texts, "text string").repartition(3))
    assert len(model.known) == 3000 and len(np.unique(model.numbers(model.known))) == 3000
    asked = spark.createDataFrame([(f"w1 {w} w2",) for w in shared], "text string").coalesce(1)
    often, once = (r.likelihood.total for r in masked_model.score(asked, model).collect())
    assert often - once == pytest.approx(np.log(20), abs=1e-3)


def test_rows_of_equal_places_are_added_up():
    draw = np.random.default_rng(3)
    place, rows = np.minimum(draw.zipf(1.3, 5000), 900) * 7, draw.normal(size=(400, 5)).astype(np.float32)
    row, times = draw.integers(0, 400, 5000), draw.normal(size=5000).astype(np.float32)
    got, uses, sums = masked_model.sums_by_place(place, rows, row, times)
    want = np.zeros((6301, 5))
    np.add.at(want, place, rows[row].astype(float) * times[:, None])
    assert got.tolist() == np.unique(place).tolist() and uses.tolist() == np.bincount(place)[got].tolist()
    assert np.allclose(sums, want[got], atol=1e-3)


@pytest.mark.parametrize("leaves", [2, 20, 300])
def test_likelihoods_are_those_of_single_walks_up_the_tree(leaves):
    draw = np.random.default_rng(4)
    tree, width = masked_model.Tree.over(draw.zipf(1.3, leaves) % 10_000), masked_model.WIDTH
    words, sides, nodes = (draw.normal(size=size).astype(np.float32) / 4 for size in (
        (leaves + 1, width), (len(masked_model.SIDES) * width, width), (leaves - 1, width + 1)))
    none = np.zeros(0, np.int64)
    model = masked_model.Model(none, none, none, none, tree, [words, sides, nodes])
    context = draw.integers(0, leaves + 1, len(masked_model.SIDES))
    hidden = np.append(np.tanh(words[context].ravel() @ sides), 1)
    want = []
    for node in range(leaves):
        total = 0.0
        while node < 2 * leaves - 2:
            lean = hidden @ nodes[tree.above[node]] * (-1 if tree.second[node] else 1)
            total, node = total - np.log1p(np.exp(lean)), leaves + tree.above[node]
        want.append(total)
    got = model.predict(np.repeat(context[:, None], leaves, 1), np.arange(leaves))
    assert np.allclose(got, want, atol=1e-4) and np.exp(got).sum() == pytest.approx(1, abs=1e-4)


def token_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return masked_model.token_hashes(data, np.array([0, len(data)]))[0][0]


def test_urls_and_their_aliases(spark):
    pages = [(1, "https://www.bad.example/x/1", None), (2, "http://other.test/a", '<link rel="canonical" href="https://bad.example/x/1">'),
             (3, "https://fine.test/", ""), (4, None, None), (5, "no scheme", None), (6, "HTTPS://M.Good.example/p?q#f", None)]
    rules = [url_filter.Rule("block", "bad.example", "/"), url_filter.Rule("allow", "good.example", "/p")]
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert got == {1: ("www.bad.example", "/x/1", "bad.example/", "block"), 2: ("other.test", "/a", None, "block"),
                   3: ("fine.test", "/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("m.good.example", "/p", "good.example/p", "allow")}


def test_relative_links_lead_to_aliases(spark):
    links = {1: "/x/1", 2: "../x/./1", 3: "//bad.example/x/1?q", 4: "1#part", 5: "mailto:a@bad.example", 6: "?page=2", 7: "/go?to=http://bad.example/x/1"}
    pages = [(k, f"http://fine.example/x/{k}0", f"<link rel=canonical href='{link}'>") for k, link in links.items()]
    asked = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", r"regexp_extract(html, '=\'(.*)\'', 1) link")
    got = {r.page_id: r.to for r in asked.select("page_id", url_filter.linked_address(
        asked.link, url_filter.host_of(asked.url), url_filter.path_of(asked.url)).alias("to")).collect()}
    assert got == {1: "fine.example/x/1", 2: "fine.example/x/1", 3: "bad.example/x/1", 4: "fine.example/x/1", 5: "",
                   6: "fine.example/x/60", 7: "fine.example/go"}
    rules = [url_filter.Rule("block", "bad.example", "/")]
    pages.append((8, "http://bad.example/x/1", None))
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert {k for k, v in verdicts.items() if v == "block"} == {3, 8}


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", licences.NOTICES["MIT"]), ("a/b/x.py", "code\nmore code"), ("a/y.py", licences.NOTICES["GPL-3.0"]),
             ("c/z.py", "code"), (None, "code"), ("a/b/c/n.py", None)] + [(f"d/{k}.py", f"line {k} of code") for k in range(50)]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/LICENSE"] == ("MIT", None) and got["a/y.py"] == ("GPL-3.0", None)
    assert got["a/b/x.py"] == got["a/b/c/n.py"] == ("MIT", "a")
    assert got["c/z.py"] == got[None] == (None, None)


def test_full_licence_texts_headers_and_reserved_rights(spark):
    """The holders named here are made up for the test."""
    text = lambda name: (licences.TEXTS / f"{name}.txt").read_text("utf-8")
    header = "".join(f"# {line}\n" for line in text("GPL-3.0.header").splitlines())
    files = [("m/LICENSE", text("MIT").replace("(c)", "(c) 2021 Ann Example")), ("m/x.py", "code"),
             ("b/COPYING", "Copyright 2020 Bo Example\nAll rights reserved.\n" + text("BSD-3-Clause")), ("g/LICENSE.txt", text("GPL-3.0")),
             ("h/y.py", f"# y.py\n{header}\nimport os\nprint(os.name)"), ("m/z.py", "code\nAll rights reserved.\nmore code"),
             ("o/n.py", "# Says nothing of the kind\ncode")] + [(f"d/{k}.py", f"line {k} of code") for k in range(50)]
    got = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: got[p] for p, _ in files[:7]} == {
        "m/LICENSE": "MIT", "m/x.py": "MIT", "b/COPYING": "BSD-3-Clause", "g/LICENSE.txt": "GPL-3.0", "h/y.py": "GPL-3.0",
        "m/z.py": licences.RESERVED, "o/n.py": None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert suffix_tree.remove_repeats(none).isEmpty() and suffix_array.remove_copies(none).isEmpty()
    assert similar_groups(none).isEmpty()
    assert sentence_pieces.encode(none, queries.piece_vocabulary()).isEmpty()
    assert contamination.find_benchmark(none, none.selectExpr("doc_id as item_id", "text")).isEmpty()
    assert licences.file_licences(none.selectExpr("text as path", "text")).isEmpty()
    assert url_filter.judge_urls(none.selectExpr("doc_id as page_id", "text as url", "text as html"), []).isEmpty()
    assert quality_classifier.rate(none, quality_classifier.fit(none.selectExpr("*", "1 as grade"))).isEmpty()
    assert masked_model.score(none, masked_model.train(none)).isEmpty()
    assert quality_rules.log_ratios(quality_rules.ngram_counts(none.selectExpr("*", "true as good"), "good")).sum() == 0


def test_long_texts_are_worked_on_a_few_at_a_time(spark):
    docs = spark.range(6, numPartitions=1).selectExpr("id AS doc_id", "repeat('a', 3000000) AS text")
    rows = annotate(docs, "seen", "rows int", lambda batch: [[batch.num_rows] * batch.num_rows]).select("doc_id", "seen.rows").collect()
    assert [r.doc_id for r in rows] == list(range(6)) and max(r.rows for r in rows) <= 2


def test_shingles_are_counted_over_all_tasks(spark):
    texts = ["a b c d e f", "A b c d e f a b c d e f", "a b", "", None, "f e d c b a", "a b"]
    rows = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string").repartition(4)
    _, offsets, data = next(arrays.pieces(pa.array(texts)))
    h, own = similar_documents.shingles(data, offsets)
    assert np.diff(own).tolist() == [2, 6, 1, 0, 0, 2, 1]
    assert all((np.diff(h[a:b].astype(object)) > 0).all() for a, b in zip(own, own[1:]))
    slots = (h >> np.uint64(64 - similar_documents.COUNT_BITS)).astype(np.int64)
    expected = 3 * np.bincount(slots, minlength=1 << similar_documents.COUNT_BITS)
    assert (similar_documents.shingle_counts(rows) == expected).all()


def test_sorting_rows_keeps_them_apart():
    values, offsets = np.array([3, 1, 2, 9, 8, 0]), np.array([0, 3, 3, 5, 6])
    arrays.sort_rows(values, offsets)
    assert values.tolist() == [1, 2, 3, 8, 9, 0]
