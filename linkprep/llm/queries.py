"""The corpus operators applied to whole tables: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.llm.benchmark_leaks import benchmark_leaks as leaked_items
from linkprep.llm.common import pick
from linkprep.llm.mixing import mixed_documents
from linkprep.llm.near_duplicates import near_duplicates as joined_near_duplicates
from linkprep.llm.nearest_vectors import nearest_vectors as found_neighbours
from linkprep.llm.quality import GOOD_SCORE, QualityModel, fit_quality, quality_score
from linkprep.llm.repeated_spans import repeated_spans as cut_repeats
from linkprep.llm.secrets import find_secrets
from linkprep.llm.text_rules import judged_texts
from linkprep.llm.token_alignment import aligned_documents
from linkprep.llm.token_files import encoded_documents
from linkprep.llm.url_filter import judge_urls, junk_pages
from linkprep.llm.warc import archived_pages
from linkprep.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Hand-kept decisions on hosts and the paths below them.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition, from ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer's definition."""
    return tokenizer_file(TOKENIZER_FILE, folder).decode()


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents, write them as token files and read those back."""
    return encoded_documents(spark.read.parquet(table_path(tables, "documents")), tokenizer_json())


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    return archived_pages(spark.read.parquet(table_path(tables, "pages")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the rules and by the addresses of blank and junk pages."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    return judge_urls(pages, junk_pages(pages), URL_RULES)


def secret_finds(spark: SparkSession, tables: str) -> DataFrame:
    """Find secrets in all documents; each source is an owner, its languages are repositories."""
    found = find_secrets(spark.read.parquet(table_path(tables, "documents")))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to the target weights, each at most four times."""
    return mixed_documents(spark.read.parquet(table_path(tables, "documents")))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Join all documents that share four fifths of their five-word runs."""
    return joined_near_duplicates(spark.read.parquet(table_path(tables, "documents")))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_quality(spark: SparkSession, tables: str) -> QualityModel:
    """The quality model of a folder's labels, without those held out."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return fit_quality(spark.read.parquet(table_path(tables, "documents")), labels.filter(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of all documents."""
    docs = pick(spark.read.parquet(table_path(tables, "documents")), doc_id="doc_id", text="text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(docs, learned_quality(spark, tables)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return leaked_items(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return found_neighbours(spark.read.parquet(table_path(tables, "embeddings")), F.col("vec_id") % 20 == 0)


def repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Cut from all documents the passages that an earlier document has."""
    return cut_repeats(spark.read.parquet(table_path(tables, "documents")))


def text_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents by their words and their repetition."""
    return judged_texts(spark.read.parquet(table_path(tables, "documents")))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Align the byte-level and the sentence-piece tokens of all documents."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return aligned_documents(docs, tokenizer_file(BYTE_TOKENIZER_FILE).decode(), tokenizer_file(PIECE_TOKENIZER_FILE))
