"""Secrets in texts, told apart from copied examples by who else has them.

Three patterns find assignments of passwords or keys, access key ids and long
hexadecimal runs.  A fourth finds long words that mix small letters, capitals
and digits but have no tell-tale context.  Every found value is hashed, and
over the whole corpus the distinct owners and repositories that hold it are
counted.  A value that many owners hold, or one owner in many repositories, is a
copied example; one that stands in few places looks like a live credential.  Mixed words are reported only if they look
live and lie outside all other finds.

Only the finds are shuffled, never the texts, and counts are combined before
each shuffle, so a value that a third of all rows hold is no hot spot.

Positions count code points; ends are exclusive.  A null text is read as an
empty one.  Null owners and repositories count as one each.  Repeated rows are
searched and reported each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.common import pick
from linkprep.session import materialize

KEYWORD = r"""(?:(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
#: Kind, pattern, what to cut from a match to get the value, least length of the value.
PATTERNS = [
    ("assign", KEYWORD + r"[A-Za-z0-9+/_.=-]+", f"^{KEYWORD}", 6),
    ("access", r"AKIA[A-Z0-9]+", "^$", 20),
    ("hex", r"[0-9a-f]{24,}", "^$", 24),
    ("mixed", r"\b[A-Za-z0-9_-]{20,}", "^$", 20),
]
BASE_KINDS = 3
#: From so many owners or repositories on, a value counts as a copied example.
COPIED_OWNERS, COPIED_REPOSITORIES = 3, 4
FOUND = "array<struct<gap:int,text:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), F.length)
    pairs = F.transform(found, lambda match, i: F.struct(F.get(gaps, i).alias("gap"), match.alias("text")))
    return F.when(text.rlike(pattern), pairs).otherwise(F.array().cast(FOUND))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "lang") -> DataFrame:
    """One row per document with its finds.

    ``spans`` lists every find as kind:start:end, ``base_spans`` those of the
    first three kinds; ``n_live`` and ``n_copied`` count the finds that look
    live and those that are copied examples.  ``owners`` and ``repositories``
    list how many of each hold the value of a find, in the order of ``spans``.
    """
    rows = pick(docs, doc_id=doc_id, text=text, owner=owner, repository=repository)
    body = F.coalesce("text", F.lit(""))
    found = [_matches(body, pattern).alias(kind) for kind, pattern, *_ in PATTERNS]
    scanned = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", *found), "secret-finds")

    each = []
    for order, (kind, _, cut, least) in enumerate(PATTERNS):
        match = scanned.select("row", "owner", "repository", F.posexplode(kind).alias("at", "match"))
        value = F.regexp_replace("match.text", cut, "")
        before = Window.partitionBy("row").orderBy("at")
        end = F.sum(F.col("match.gap") + F.length("match.text")).over(before)
        span = match.select("row", "owner", "repository", F.lit(order).alias("kind"), (end - F.length("match.text")).alias("start"), end.alias("end"), value.alias("value"))
        mixes = F.lit(order < BASE_KINDS) | (F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[0-9]"))
        each.append(span.filter((F.length("value") >= least) & mixes))
    spans = each[0].unionByName(each[1]).unionByName(each[2]).unionByName(each[3])
    spans = materialize(spans.withColumn("value", F.sha2("value", 256)), "secret-spans")

    per_owner = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owned = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    known = spans.join(owned, "value").withColumn("copied", (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES))

    is_base = F.col("kind") < BASE_KINDS
    in_row = Window.partitionBy("row").orderBy("start", "kind")
    ended = F.max(F.when(is_base, F.col("end"))).over(in_row.rowsBetween(Window.unboundedPreceding, 0))
    begins = F.min(F.when(is_base, F.col("start"))).over(in_row.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(begins, F.col("end")) >= F.col("end"))
    kept = known.withColumn("apart", apart).filter(is_base | (F.col("apart") & ~F.col("copied")))

    names = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    as_text = F.concat_ws(":", F.get(names, F.col("kind")), F.col("start"), F.col("end"))
    entry = F.struct("start", "kind", as_text.alias("span"), "owners", "repositories")
    listed = lambda entries, field="span": F.array_join(F.transform(F.array_sort(entries), lambda x: x[field].cast("string")), ",")
    counts = [F.count_if(F.col("kind") == order).alias(f"n_{kind}") for order, (kind, *_) in enumerate(PATTERNS)]
    per_row = kept.groupBy("row").agg(
        *counts,
        F.count_if(~F.col("copied")).alias("n_live"),
        F.count_if("copied").alias("n_copied"),
        listed(F.collect_list(F.when(is_base, entry))).alias("base_spans"),
        listed(F.collect_list(entry)).alias("spans"),
        listed(F.collect_list(entry), "owners").alias("owners"),
        listed(F.collect_list(entry), "repositories").alias("repositories"),
    )
    return scanned.select("row", "doc_id").join(per_row, "row", "left").drop("row").na.fill(0, [f"n_{kind}" for kind, *_ in PATTERNS] + ["n_live", "n_copied"]).na.fill("", ["base_spans", "spans", "owners", "repositories"])
