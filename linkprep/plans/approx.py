"""Cheap estimates for very large intakes: distinct people, top words, quantiles.

Each runs in one scan with bounded per-group state: HyperLogLog++ sketches,
quantile summaries, or partially aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions import numbers, text, variants
from linkprep.operators import standardize as std
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% with far more than 95% probability.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (complete, month, year) per organisation."""
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    clean = std.standardize(rows, lookup)
    # NULL for a blank name, which the sketch ignores: an organisation whose
    # names are all blank still gets its row, with 0.
    person = F.when(F.col("complete") != "", F.concat_ws("|", "complete", "month", "year"))
    return clean.groupBy("org_code").agg(
        F.approx_count_distinct(person, DISTINCT_RSD).alias("approx_people")
    )


def top_first_words(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most frequent first given words with their row counts.

    Counts are combined map-side per word, so only one row per distinct word
    and task is shuffled; the counts are exact, which meets any error bound.
    """
    rows = read_table(spark, tables_dir, PERSON_ROWS).select("name_first_middle")
    word = variants.first_word(variants.given_words(text.clean_name("name_first_middle")))
    counts = (
        rows.select(word.alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counts.orderBy(F.desc("est_rows"), F.asc("word")).limit(top)


def year_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of cleaned birth year per organisation, with the exact count."""
    rows = distinct_rows(read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "org_code", "yob"))
    years = rows.select("org_code", numbers.clean_year("yob").alias("year")).where(
        F.col("year") != ""
    )
    q = F.percentile_approx(
        F.col("year").cast("int"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
    )
    agg = years.groupBy("org_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "org_code",
        "n",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )
