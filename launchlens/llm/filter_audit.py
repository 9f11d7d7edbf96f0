"""What each of several filters removes, alone, after others, and as a fair share.

Filters overlap: what one removes depends on those applied before it.  Five
filters make 32 coalitions, and the number of documents that a coalition removes
says all there is to know about any order.  So the documents are read once,
counted by which filters they fail, and everything else is arithmetic on those
few counts.

The fair share (Shapley value) comes from the Hart-Mas-Colell potential.  The
potential of a coalition is what it removes plus the potentials of the coalitions
with one filter fewer, over its number of filters; a filter's share is the
potential of all filters minus that of all others.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from launchlens.llm.frames import few, split_words, stored

LABELS_SENT = 500_000  # labelled ids that are broadcast; more of them are joined by a shuffle


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, repetitive, shouting, and markup signs.

    Words are what stands between white space; a null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = split_words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def documents_by_failure(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part: how many documents fail exactly the filters in `failed`, and how many of those are good or toxic.

    `failed` is a sum of 1, 2, 4, 8 for the filters of `text_failures` and 16 for
    E: the text is that of a document with a smaller doc_id.  Null texts count as
    empty, a null `part` as ''.  Rows sharing a doc_id are not copies of each other,
    and without a doc_id a row has no copies.  A document is good or toxic if any of
    its labels says so.
    """
    failures = text_failures(F.col("text"))
    marks = sum((F.when(f, F.lit(1 << k)).otherwise(0) for k, f in enumerate(failures.values())), F.lit(0))
    small = stored(docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), marks.alias("marks"),
                               F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")), "filter-audit")
    first = small.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    rated = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    # A text's copies may be a third of all rows; with the id in the key they spread over all tasks.
    marked = small.join(first, ["digest", "doc_id"], "left").join(few(rated, LABELS_SENT), "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marked.groupBy("part", (F.col("marks") + F.when(copy, 1 << len(failures)).otherwise(0)).alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, from `documents_by_failure`; a row per part, order and step.

    kept, removed: after and by this step.  redundant: failing this filter, but
    removed earlier.  unique_fails: failing this filter only.  good_lost,
    toxic_lost: of those removed here.  shapley: what this filter removes, summed
    over all orders.  All are 0 where nothing is removed; no documents, no rows.
    """
    every = (1 << len(filters)) - 1
    removes = lambda of, s: F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(of)).otherwise(0))
    games = counts.groupBy("part").agg(
        F.sum("n").alias("total"), *[F.array(*[removes(c, s) for s in range(every + 1)]).alias(c) for c in ("n", "good", "toxic")])

    # Times the number of orders, potentials are whole.  A coalition's subsets have smaller numbers, so they come first.
    orders = factorial(len(filters))
    size = lambda s: F.bit_count(s).cast("bigint")
    without = lambda p, s: sum((F.when(s.bitwiseAND(1 << k) != 0, F.get(p, s - s.bitwiseAND(1 << k))).otherwise(0)
                                for k in range(len(filters))), F.lit(0))
    potential = F.aggregate(F.sequence(F.lit(1), F.lit(every)), F.array(F.lit(0).cast("bigint")), lambda p, s: F.concat(
        p, F.array(F.call_function("div", orders * F.get("n", s) + without(p, s), size(s)))))
    games = games.withColumn("potential", potential)

    lines = games.withColumn("filter_order", F.explode(F.lit(["".join(o) for o in permutations(filters)]))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    before = sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))
    this = sum((F.when(F.instr("filter_order", f) == F.col("step"), 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))
    lines = lines.withColumns({"before": before, "this": this})
    here = lambda of: F.get(of, F.col("before") + F.col("this")) - F.get(of, F.col("before"))
    rest = F.lit(every) - F.col("this")
    return lines.select(
        "part", "filter_order", "step", (F.col("total") - F.get("n", F.col("before") + F.col("this"))).alias("kept"),
        here("n").alias("removed"), (F.get("n", F.col("this")) - here("n")).alias("redundant"),
        (F.get("n", F.lit(every)) - F.get("n", rest)).alias("unique_fails"), here("good").alias("good_lost"),
        here("toxic").alias("toxic_lost"), (F.get("potential", F.lit(every)) - F.get("potential", rest)).alias("shapley"))
