"""Finding a required column that a CSV file has under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.operators.standardize import REQUIRED_INPUTS
from linkprep.session import materialize
from linkprep.sources import csv_text

#: Least share of a column's values that must be known for the missing column.
LEAST_FIT = 0.5


def suggested_names(parsed: DataFrame, least: float = LEAST_FIT) -> DataFrame:
    """For each required column that a file lacks, the file's column whose values fit it best.

    ``parsed`` are the files of ``csv_text.file_records``.  Values are known for a column
    if any accepted file has them there, whatever their case and outer spaces.  They
    are counted per file and column before they are looked up.
    """
    checked = csv_text.header_check(parsed).select("batch_id", "path", "missing")
    records = csv_text.named_values(csv_text.data_records(parsed))
    inputs = F.create_map(*[part for name in REQUIRED_INPUTS for part in (F.lit(name), F.col(name))])
    fields = records.select("batch_id", F.explode(F.map_concat(inputs, "extra")).alias("name", "value"))
    values = fields.select("batch_id", "name", F.lower(F.trim("value")).alias("value")).filter("value != ''")
    counted = values.groupBy("batch_id", "name", "value").agg(F.count("*").alias("n"))
    counted = materialize(counted.join(checked.drop("path"), "batch_id"), "column-values")

    required = F.col("name").isin(*REQUIRED_INPUTS)
    accepted = F.size("missing") == 0
    known = counted.filter(accepted & required).groupBy("value").agg(F.collect_set("name").alias("known_for"))
    asked = counted.filter(~accepted & ~required).join(known, "value", "left")
    each = asked.select("batch_id", "name", "n", "known_for", F.explode("missing").alias("missing"))
    fits = F.sum(F.when(F.array_contains("known_for", F.col("missing")), F.col("n")).otherwise(0)) / F.sum("n")
    fitting = each.groupBy("batch_id", "missing", "name").agg(fits.alias("fit")).filter(F.col("fit") >= least)
    best = fitting.groupBy("batch_id", "missing").agg(F.min(F.struct((-F.col("fit")).alias("fit"), "name")).alias("best"))
    lacking = checked.select("batch_id", "path", F.explode("missing").alias("missing"))
    return lacking.join(best, ["batch_id", "missing"], "left").select(
        "batch_id", "path", "missing", F.col("best.name").alias("suggested"), (-F.col("best.fit")).alias("fit"))
