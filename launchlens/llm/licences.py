"""Find the licence of every file in a source tree, with DataFrame operations only.

Each line is compared with one-line notices, and the comment at the head of each
file and the whole text of each licence file with full licence texts and standard
headers, by the cosine of their sparse TF-IDF vectors.  A file close to a template
has that licence.  A full text counts before a notice, and a notice that only
reserves all rights counts last, as open licences often hold that line too.  Other
files take the licence of the nearest directory above them that holds a licence file
(LICENSE, LICENCE or COPYING, with any ending).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from launchlens.llm.frames import few, stored

NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All-rights-reserved": "All rights reserved.",
}
RESERVED = "All-rights-reserved"
TEXTS = Path(__file__).with_name("licence_texts")  # <licence>.txt, and <licence>.header.txt for files under it
COMMENT = r"^\s*([#/*;%<!\"'-]|$)"
DIRECTORIES_SENT = 1_000_000  # directories that are broadcast; more of them are joined by a shuffle


def _terms(text: Column) -> Column:
    """The distinct lower-cased words and numbers."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _speaks(path: Column) -> Column:
    """Whether a file is the licence file of its directory."""
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(r"(?i)^(licen[cs]e|copying)")


def full_texts(files: DataFrame, least: float = 0.8) -> DataFrame:
    """path, licence and score of licence files and head comments at a cosine of `least` or more to a full text or header."""
    session = files.sparkSession
    texts = [(p.name, p.name.removesuffix(".txt").removesuffix(".header"), p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    templates = session.createDataFrame(texts, "name string, licence string, text string").select(
        "name", "licence", _terms(F.col("text")).alias("terms")).collect()
    holders: dict[str, list[str]] = {}
    for t in templates:
        for term in t.terms:
            holders.setdefault(term, []).append(t.name)

    lines = F.split("text", r"\r?\n")
    code = F.array_position(F.transform(lines, lambda x: x.rlike(COMMENT)), False)
    head = F.array_join(F.when(code > 0, F.slice(lines, 1, (code - 1).cast("int"))).otherwise(lines), "\n")
    blocks = (files.where(_speaks(F.col("path")) | F.col("text").rlike(r"^\s*[#/*;%<!\"'-]"))
              .select("path", _terms(F.when(_speaks(F.col("path")), F.col("text")).otherwise(head)).alias("terms"))
              .where(F.size("terms") > 0))
    words = blocks.select("path", F.size("terms").alias("size"), F.explode("terms").alias("term"))
    known = F.broadcast(session.createDataFrame([(t,) for t in holders], "term string"))
    counts = {r.term: r["count"] for r in words.join(known, "term").groupBy("term").count().collect()}
    all_blocks = blocks.count()
    squares = {t: (math.log((1 + all_blocks) / (1 + counts.get(t, 0))) + 1)**2 for t in holders}
    rarest = (math.log(1 + all_blocks) + 1)**2  # of words outside the templates

    weighted = F.broadcast(session.createDataFrame([(t, squares[t], names) for t, names in holders.items()],
                                                   "term string, square double, names array<string>"))
    common = [F.sum(F.when(F.array_contains("names", t.name), F.col("square")).otherwise(0.0)).alias(f"c{k}")
              for k, t in enumerate(templates)]
    sums = words.join(weighted, "term").groupBy("path").agg(
        F.first("size").alias("size"), F.count("*").alias("shared"), F.sum("square").alias("mass"), *common)
    length = F.sqrt(F.col("mass") + (F.col("size") - F.col("shared")) * rarest)
    closest = F.array_min(F.array(*(F.struct((-F.col(f"c{k}") / length / math.sqrt(sum(squares[w] for w in t.terms))).alias("far"),
                                             F.lit(t.licence).alias("licence")) for k, t in enumerate(templates))))
    return sums.select("path", closest.alias("best")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("score")).where(F.col("score") >= least)


def own_licences(files: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """path, licence and score of the files with a text or line at a cosine of `least` or more to a template.

    Full texts and headers count before lines, and reserved rights last.  Of
    several, the closest counts, and of equals the first by name.
    """
    session = files.sparkSession
    templates = session.createDataFrame(list(notices.items()), "licence string, notice string").select(
        "licence", _terms(F.col("notice")).alias("terms"))
    known = sorted({t for r in templates.collect() for t in r.terms})
    lines = files.select("path", F.explode(F.split("text", r"\r?\n")).alias("line")).where("line != ''")

    # Lines that share no more than a word with every notice are far from all of them, but they count for rarity.
    near = lines.select("path", F.array_intersect(_terms(F.col("line")), F.lit(known)).alias("shared"),
                        F.size(_terms(F.col("line"))).alias("size"))
    counts = near.agg(F.count("*").alias("all"), *(F.count_if(F.array_contains("shared", t)).alias(f"n{k}")
                                                   for k, t in enumerate(known))).first()
    rarity = [math.log((1 + counts["all"]) / (1 + counts[f"n{k}"])) + 1 for k in range(len(known))]
    rarest = math.log(1 + counts["all"]) + 1  # of words outside the notices

    squares = dict(zip(known, (x * x for x in rarity)))
    mass = lambda terms: sum((F.when(F.array_contains(terms, t), s).otherwise(0.0) for t, s in squares.items()), F.lit(0.0))
    length = F.sqrt(mass(F.col("shared")) + (F.col("size") - F.size("shared")) * rarest**2)
    best = None
    for licence, notice in sorted((r.licence, r.terms) for r in templates.collect()):
        common = sum((F.when(F.array_contains("shared", t), squares[t]).otherwise(0.0) for t in notice), F.lit(0.0))
        closeness = F.struct((common / F.col("length") / math.sqrt(sum(squares[t] for t in notice))).alias("score"),
                             F.lit(licence).alias("licence"))
        best = closeness if best is None else F.when(closeness["score"] > best["score"], closeness).otherwise(best)
    # At least half of a line's words must be a notice's own to come near it.
    found = (near.where((F.size("shared") > 1) & (2 * F.size("shared") >= F.col("size")))
             .withColumn("length", length).select("path", best.alias("best")).where(F.col("best.score") >= least))
    found = found.select("path", F.when(F.col("best.licence") == RESERVED, 2).otherwise(1).alias("rank"), "best.licence", "best.score")
    found = found.unionByName(full_texts(files, least).withColumn("rank", F.lit(0)))
    first = F.min(F.struct("rank", (-F.col("score")).alias("far"), "licence"))
    return found.groupBy("path").agg(first.alias("first")).select(
        "path", F.col("first.licence").alias("licence"), (-F.col("first.far")).alias("score"))


def directory(path: Column) -> Column:
    """What stands before the last slash; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def file_licences(files: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """path, licence, score and `inherited_from` of every row of `files` (path, text).

    A file with a notice of its own has its closeness as score; one that inherits
    has the directory instead; one without either has nulls.  A null path belongs
    to no directory and gets nulls; null and empty texts can inherit.  Rows with
    equal paths are taken for one file.
    """
    own = stored(own_licences(files.where("path is not null"), notices, least), "licences")
    sources = own.where(_speaks(F.col("path"))).groupBy(directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("far"), F.col("licence").alias("licence")))["licence"].alias("given"))

    # Directories are few beside files, so ancestors are looked up once for each.
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (files.where("path is not null").select(directory(F.col("path")).alias("directory")).distinct()
               .select("directory", F.explode(F.array_distinct(ancestors)).alias("above"))
               .join(few(sources, DIRECTORIES_SENT), "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")))
    placed = files.select("path", directory(F.col("path")).alias("directory"))
    return (placed.join(own, "path", "left").join(few(nearest, DIRECTORIES_SENT), "directory", "left")
            .select("path", F.coalesce("licence", "near.given").alias("licence"), "score",
                    F.when(F.col("licence").isNull(), F.col("near.above")).alias("inherited_from")))
