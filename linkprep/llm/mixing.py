"""Mix sources to target weights: a token budget shared out down a tree.

The documents form a tree of domains, languages and sources.  Each node splits
its budget among its children by their weights, but none gets more than the
tokens below it times the allowed epochs.  What a child can't use goes to its
siblings by weight; as a node's own budget never exceeds what lies below it,
its relatives further up are only called on when all siblings are full.

A source's budget then selects documents: as many whole epochs as fit, and the
first tokens of one more, in an order that a seed and the epoch's number fix.
No source is ever sorted whole: documents fall into ranges of their hash, the
ranges' token sums show which one holds the cut, and only that one is sorted.

Tokens are estimated at four bytes each, plus an end mark for every document,
so an empty or null text counts as one token.  Null languages and sources form
groups of their own, named ''.  Repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.session import materialize

LEVELS = ["domain", "lang", "source"]
LONG_TOKENS = 1024
RANGE_BITS = 16
BROADCAST_SOURCES = 100_000  # more are joined with a shuffle
#: Weights among siblings by path; others weigh 1.
WEIGHTS = {"long": 1.0, "short": 2.0, "long/en": 6.0, "short/en": 6.0, "long/de": 2.0, "short/de": 2.0, "long/fr": 2.0, "short/fr": 2.0}


def _shared_out(nodes: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children, at most their ``capacity``.

    With the children in order of capacity by weight, the fair share of a unit
    of weight is the highest that any of them leaves for itself and the rest.
    Children of weight 0 get nothing.
    """
    weighted = nodes.withColumn("weight", weight)
    family = Window.partitionBy(*parents)
    in_order = family.orderBy(F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))), F.col("name"))
    before = F.coalesce(F.sum("capacity").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    shares = weighted.withColumn("share", F.try_divide(F.col("budget") - before, left))
    highest = F.coalesce(F.max("share").over(family), F.lit(0))
    return shares.withColumn("budget", F.least(F.col("capacity"), highest * F.col("weight"))).drop("share", "weight")


def source_budgets(sizes: DataFrame, part: float, epochs: int, weights: dict[str, float]) -> DataFrame:
    """Tokens to take from each source; ``sizes`` has a row of ``tokens`` per source.

    The whole budget is ``part`` of all tokens.
    """
    listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
    total = sizes.agg((F.sum("tokens") * min(part, epochs)).alias("budget"))
    budgets, parents = total, []
    for level in LEVELS:
        path = [*parents, level]
        nodes = sizes.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("capacity"))
        nodes = nodes.join(budgets, parents) if parents else nodes.crossJoin(F.broadcast(total))  # one row
        name = F.concat_ws("/", *path)
        budgets = _shared_out(nodes.withColumn("name", name), parents, F.coalesce(F.try_element_at(listed, name), F.lit(1.0))).select(*path, "budget")
        parents = path
    return budgets.join(sizes, LEVELS).select(*LEVELS, "tokens", F.round("budget").cast("long").alias("budget"))


def mixed_documents(docs: DataFrame, part: float = 1.0, epochs: int = 4, seed: int = 0, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The documents of the mix: how often each occurs and how many of its tokens.

    ``times`` counts the epochs that hold the document, the last one maybe
    with its first tokens only; ``tokens_taken`` sums up to the source's budget.
    """
    size = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long") + 1
    rows = pick(docs, doc_id="doc_id", text="text", lang="lang", source="source")
    domain = F.when(F.col("tokens") >= LONG_TOKENS, "long").otherwise("short").alias("domain")
    known = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    sized = materialize(rows.withColumn("tokens", size).select("doc_id", "tokens", domain, *known), "document-sizes")
    budgets = source_budgets(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), part, epochs, weights)
    plans = materialize(budgets.select(*LEVELS, (F.expr("budget div tokens")).alias("whole"), (F.col("budget") % F.col("tokens")).alias("rest")), "source-budgets")

    place = F.xxhash64(F.lit(seed), "whole", "doc_id", "tokens")
    few = plans.count() <= BROADCAST_SOURCES
    of_source = lambda table: F.broadcast(table) if few else table  # a row for each source
    dealt = sized.join(of_source(plans), LEVELS).withColumn("place", place).withColumn("range", F.shiftrightunsigned("place", 64 - RANGE_BITS))
    ranges = dealt.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("held"))
    to_here = F.sum("held").over(Window.partitionBy(*LEVELS).orderBy("range"))
    cuts = ranges.withColumn("before", to_here - F.col("held")).filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held")))
    marked = dealt.join(of_source(cuts.select(*LEVELS, F.col("range").alias("cut"), "before")), LEVELS, "left")

    in_cut = F.col("range") == F.col("cut")
    within = Window.partitionBy(*LEVELS).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    sorted_cut = marked.filter(in_cut).withColumn("partly", F.greatest(F.lit(0), F.least("tokens", F.col("rest") - start)))
    others = marked.filter(~in_cut).withColumn("partly", F.when(F.col("range") < F.col("cut"), F.col("tokens")).otherwise(0))
    taken = others.unionByName(sorted_cut)
    times = (F.col("whole") + (F.col("partly") > 0).cast("long")).alias("times")
    return taken.select("doc_id", *LEVELS, "tokens", times, (F.col("whole") * F.col("tokens") + F.col("partly")).alias("tokens_taken")).filter("times > 0")
