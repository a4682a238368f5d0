"""Corpus operators and pipeline stages on empty tables, clashing names and extreme values."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkprep.llm.mixing import mixed_documents
from linkprep.llm.nearest_vectors import nearest_vectors
from linkprep.llm.queries import quality_scores
from linkprep.llm.secrets import find_secrets

SCHEMA = "doc_id long, text string, lang string, source string, TEXT string, dropped_id long, mixed_id long"


@pytest.fixture()
def tables(spark, texts, scratch) -> str:
    """A tables folder with labels for half of the documents."""
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, int(i != 10)) for i, _ in texts[::2]] + [(10, 0)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, texts[7][1][-100:])], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_stages_keep_columns_that_clash(spark, tables, texts):
    docs = spark.createDataFrame([(i, text, "en", "s", "x", i, i) for i, text in texts], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(map(tuple, docs.collect()))


def test_quality_without_documents_or_labels(spark, scratch, texts):
    for name, rows in (("none", []), ("unlabelled", texts)):
        folder = os.path.join(scratch, name)
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(folder, "documents.parquet"))
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
        assert {row.score for row in quality_scores(spark, folder).collect()} == ({0.5} if rows else set())


def test_a_weight_of_zero_gets_nothing(spark, docs):
    weights = {"short": 1.0, "long": 0.0}
    assert {row.domain for row in mixed_documents(docs, part=0.5, weights=weights).collect()} == {"short"}
    assert mixed_documents(docs, part=0.5, weights={"short": 0.0, "long": 0.0}).count() == 0


def test_long_hyphenated_text_is_searched_in_linear_time(spark):
    text = "ab-" * 300_000 + " Abcdefghij0123456789xyz"  # made up for the test
    docs = spark.createDataFrame([(1, text, "s", "en")], "doc_id long, text string, source string, lang string")
    start = time.monotonic()
    assert find_secrets(docs).first().n_mixed == 1
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("size", [2, 25, 60])
def test_every_query_gets_its_neighbours(spark, size):
    chosen = np.random.default_rng(size)
    points = np.repeat(chosen.standard_normal((2, 8)) * 20, [size // 2, size - size // 2], axis=0) + chosen.standard_normal((size, 8))
    rows = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") >= 0).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in found} == dict.fromkeys(range(size), min(20, size - 1))
