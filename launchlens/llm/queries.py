"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder of input tables (`documents`,
`pages`, `benchmark`, `labels`, `embeddings`) and returns one row per input row,
but for `filter_interactions`, which returns counts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from launchlens.llm import (contamination, filter_audit, masked_model, mixing, quality_classifier, quality_rules, sentence_pieces,
                            suffix_array, suffix_tree, url_filter)
from launchlens.llm.frames import few
from launchlens.llm.similar_documents import similar_groups
from launchlens.llm.vector_codes import compress, hex_code

# Labelled rows that are broadcast (some 50 MB); more of them are joined by a shuffle.
LABELS_SENT = 2_000_000
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and whether that contaminates it."""
    docs = contamination.find_benchmark(_read(spark, folder, "documents", "doc_id", "text"),
                                        _read(spark, folder, "benchmark", "item_id", "text"))
    items = F.array_sort(F.transform("found.items", lambda x: x.cast("string")))
    return docs.select(
        "doc_id", "found.n_words", contamination.words_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), "found.spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its plain counts and whether it reads like the texts rated good and not toxic."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    good = _read(spark, folder, "labels", "doc_id", "quality", "toxic").where("quality = 1 and toxic = 0")
    good = few(good.select("doc_id", F.lit(True).alias("trusted")).distinct(), LABELS_SENT)
    counts = quality_rules.ngram_counts(docs.join(good, "doc_id", "left"), "trusted")
    return quality_rules.judge(docs, quality_rules.log_ratios(counts)).select("doc_id", "quality.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its address is allowed, by rule or through an equivalent address."""
    return url_filter.judge_urls(_read(spark, folder, "pages", "page_id", "url", "html"), URL_RULES)


def piece_vocabulary(folder: str | None = None) -> sentence_pieces.Vocabulary:
    """The 32,000-piece vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return sentence_pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its piece ids, their number, and whether they decode to the very text."""
    docs = sentence_pieces.encode(_read(spark, folder, "documents", "doc_id", "text"), piece_vocabulary())
    return docs.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.ids", "pieces.exact")


def fitted_grades(spark: SparkSession, folder: str, docs: DataFrame) -> quality_classifier.Grades:
    """Grades learnt from those of `docs` that have a rating: 0 toxic, 1 poor, 2 good."""
    labels = _read(spark, folder, "labels", "doc_id", "quality", "toxic").where("quality is not null and toxic is not null")
    graded = few(labels.select("doc_id", F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).otherwise(1).alias("grade")),
                 LABELS_SENT)
    return quality_classifier.fit(docs.select("doc_id", "text").join(graded, "doc_id"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its expected grade, the probability of the best grade, and whether it is selected."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    return quality_classifier.rate(docs, fitted_grades(spark, folder, docs)).select("doc_id", "rating.*")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in 13-word runs of earlier documents, and a digest of the rest."""
    docs = suffix_tree.remove_repeats(_read(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                       F.sha2(F.col("deduplicated.text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes, those in 50-byte strings of earlier documents, and a digest of the rest."""
    docs = suffix_array.remove_copies(_read(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "deduplicated.n_bytes", "deduplicated.n_removed", "deduplicated.n_spans",
                       F.sha2("deduplicated.kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and the least id among the documents similar to it."""
    return similar_groups(_read(spark, folder, "documents", "doc_id", "text"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its masked pseudo-likelihood under a model trained on all documents."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    return masked_model.score(docs, masked_model.train(docs)).select("doc_id", "likelihood.*")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its code in four parts, its error and its label's, and a digest of the codebooks."""
    coded, books = compress(_read(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    by_label = few(coded.groupBy(F.col("label").alias("of")).agg(F.sum("code.error").alias("label_error")), LABELS_SENT)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", hex_code(F.col("code.entries")).alias("code"), F.col("code.error").alias("error"), "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five filters and step, what the step removes, and its filter's share over all orders."""
    counts = filter_audit.documents_by_failure(_read(spark, folder, "documents", "doc_id", "text", "lang"),
                                               _read(spark, folder, "labels", "doc_id", "quality", "toxic"))
    return filter_audit.audit(counts)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words a mix of one and a half times all words takes of it; sources weigh 3, 1, 2 in turn."""
    mixed = mixing.mix(_read(spark, folder, "documents", "doc_id", "text", "source"), lambda names: [(3, 1, 2)[k % 3] for k in range(len(names))])
    taken = F.col("copies") * F.col("size") + F.col("rest")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
