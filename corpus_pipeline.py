"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables folder) and returns the documents that it
keeps, with all their columns; the last one returns what it wrote.  Documents
are told apart by ``doc_id``: rows that share an id are kept or dropped
together, and rows without one are only dropped for their quality.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.llm.benchmark_leaks import benchmark_leaks
from linkprep.llm.mixing import mixed_documents
from linkprep.llm.near_duplicates import near_duplicates
from linkprep.llm.quality import GOOD_SCORE, quality_score
from linkprep.llm.queries import learned_quality, tokenizer_json
from linkprep.llm.token_files import encoded_documents
from linkprep.session import materialize
from linkprep.sources.tables import table_path

#: Tokens of the mix, as a share of all that reach it; no document is repeated.
MIXED_PART = 0.8


def _filtered(docs: DataFrame, column: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows that ``keep`` keeps, given the table under plain names and the name of ``column``.

    Documents may have further columns whose names clash with those used here.
    """
    plain = docs.toDF(*[f"column{i}" for i in range(len(docs.columns))])
    return keep(plain, f"column{docs.columns.index(column)}").toDF(*docs.columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in the column ``dropped_id``."""
    return _filtered(docs, "doc_id", lambda rows, doc_id: rows.join(dropped.distinct(), F.col(doc_id) == F.col("dropped_id"), "left_anti"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    model = learned_quality(spark, tables)
    return _filtered(docs, "text", lambda rows, text: rows.filter(quality_score(rows, model, text) >= GOOD_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("doc_id != class_id").select(F.col("doc_id").alias("dropped_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))
    return _without(docs, leaks.select(F.col("doc_id").alias("dropped_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep as much of each source as its weight allows."""
    mixed = mixed_documents(docs, part=MIXED_PART, epochs=1).select(F.col("doc_id").alias("mixed_id"))
    return _filtered(docs, "doc_id", lambda rows, doc_id: rows.join(mixed.distinct(), F.col(doc_id).eqNullSafe(F.col("mixed_id")), "left_semi"))


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as token files; returns each one's place and size there."""
    return encoded_documents(docs, tokenizer_json())


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
