"""The corpus pipeline and its classifier on the samples: useful at every size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from launchlens.llm import quality_classifier, queries
from tests.conftest import data_dir


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_good_texts_are_selected_whatever_the_number_of_ratings(spark, sample):
    """Fitted on one half of the ratings, tested on the other."""
    folder = data_dir(sample)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    half = docs.where(F.xxhash64("doc_id") % 2 == 0)
    model = queries.fitted_grades(spark, folder, half)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality_classifier.rate(docs.join(half, "doc_id", "left_anti"), model).join(labels, "doc_id")
    rows = rated.select("quality", "toxic", "rating.selected").collect()
    kept = lambda good: np.mean([r.selected for r in rows if (r.quality == 1 and r.toxic == 0) == good])
    # The smallest sample has some 50 ratings to learn from, and 13 bad texts to test with.
    assert kept(True) > 0.9 and kept(False) < {"sf0.001": 0.75, "sf0.01": 0.35, "sf0.1": 0.1}[sample]


def test_the_pipeline_keeps_most_of_a_small_corpus(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * docs.count() < len(rows) == len({r.doc_id for r in rows})
    assert all(r.exact for r in rows) and {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
