"""From raw documents to training tokens, in five steps over whole tables.

`STAGES` lists the steps in order.  Each takes the documents that the one before
kept, with the folder of the other tables, and returns documents with the same
columns; the last returns piece ids.  `run` applies them, writing each result to
the cluster's shared folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from launchlens.llm import contamination, quality_classifier, queries, sentence_pieces, similar_documents, suffix_array
from launchlens.llm.frames import few, stored

COPIES_SENT = 4_000_000  # ids of dropped copies that are broadcast; more of them are joined by a shuffle


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on those with ratings, finds good; toxic and poor ones go."""
    return quality_classifier.rate(docs, queries.fitted_grades(spark, folder, docs)).where("rating.selected").drop("rating")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: that with the least id."""
    copies = similar_documents.similar_members(docs).where("node != component").select(F.col("node").alias("doc_id"))
    return docs.join(few(copies, COPIES_SENT), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier one holds."""
    rest = suffix_array.remove_copies(docs)
    changed = F.col("deduplicated.n_removed") > 0
    return rest.withColumns({"text": F.when(changed, F.col("deduplicated.text")).otherwise(F.col("text")),
                             "n_chars": F.when(changed, F.length("deduplicated.text")).otherwise(F.col("n_chars"))}
                            ).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    found = contamination.find_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
    return found.where(~contamination.is_contaminated()).drop("found")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and piece ids of every document, and whether they decode to its very text."""
    encoded = sentence_pieces.encode(docs.select("doc_id", "text"), queries.piece_vocabulary())
    return encoded.select("doc_id", "pieces.ids", "pieces.exact")


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of the documents in `folder` that pass all steps."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
