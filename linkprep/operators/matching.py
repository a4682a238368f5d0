"""Finding the same person, or the same name, despite differences.

All functions take standardized rows.  Values are compared exactly and '' never
matches.  Hot values are counted or combined before rows are shuffled; what is
joined afterwards has at most one row per value on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields that must agree in each pass of the linkage, strictest pass first.
PASSES = (
    ("complete", "month", "year"),
    ("given_nickname", "given_middle_initial", "family", "month", "year"),
    ("given_nickname", "family", "month", "year"),
    ("given_nickname", "family", "year"),
)
CONTEXT = ["given_all_but_first", "family", "month", "year"]


def _filled(fields: list[str] | tuple[str, ...]) -> Column:
    return F.array_min(F.array(*[F.length(name) for name in fields])) > 0


def misspelled_names(names: DataFrame) -> DataFrame:
    """Names one typing slip away from a more common one.

    ``names`` has a row for each ``family`` with its number of ``rows``.  Each name
    is listed under itself and under all texts that lack one of its letters.  Names
    one slip apart meet there, and since a text can only lack one of 26 letters at
    each place, few others do.  Texts are listed by hash, so very long names take
    little room.
    """
    letters = F.sequence(F.lit(1), F.length("family"))
    shorter = F.transform(letters, lambda i: F.struct(
        i.alias("place"), F.substring("family", i, F.lit(1)).alias("letter"),
        F.xxhash64(F.concat(F.substring("family", F.lit(1), i - 1), F.substring("family", i + 1, F.length("family")))).alias("text")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.lit("").alias("letter"), F.xxhash64("family").alias("text")))
    listed = names.filter("family != ''").select("family", "rows", F.explode(F.concat(whole, shorter)).alias("at")).select("family", "rows", "at.*")
    other = listed.select(*[F.col(name).alias(f"other_{name}") for name in listed.columns])
    one_slip = (
        (F.col("place") == F.col("other_place"))  # another letter in the same place
        | (F.col("place") == 0) | (F.col("other_place") == 0)  # a letter more or less
        | ((F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("letter") == F.col("other_letter")))  # two letters swapped
    )
    # The names' table is far smaller than the texts listed from it, so Spark would take them for small enough to broadcast.
    pairs = listed.join(other.hint("merge"), (F.col("text") == F.col("other_text")) & (F.col("other_rows") > F.col("rows")) & one_slip)
    near = F.levenshtein("family", "other_family", 2).between(1, 2)
    best = F.min(F.struct((-F.col("other_rows")).alias("rows"), F.col("other_family").alias("family"))).alias("best")
    found = pairs.filter(near).groupBy("family", "rows").agg(best)
    return found.select("family", "rows", F.col("best.family").alias("likely"), (-F.col("best.rows")).alias("likely_rows"))


def links_in_passes(people: DataFrame, passes: tuple[tuple[str, ...], ...] = PASSES) -> DataFrame:
    """Link each person to the one register person who agrees in the strictest pass.

    ``people`` has one row per ``org_code`` and ``person_key``; the organisation with
    most persons is the register.  A pass with several agreeing register persons
    decides nothing.  All passes are looked up in one join: a person has a key for
    each pass whose fields are filled.
    """
    sizes = people.groupBy("org_code").agg(F.count("*").alias("persons"))
    largest = sizes.orderBy(F.desc("persons"), "org_code").limit(1).select(F.col("org_code").alias("register"))
    keys = F.array(*[F.when(_filled(fields), F.concat_ws("|", F.lit(str(i)), *fields)) for i, fields in enumerate(passes, 1)])
    keyed = people.select("org_code", "person_key", F.array_compact(keys).alias("keys")).join(F.broadcast(largest))  # one row
    registered = keyed.filter("org_code = register").select("person_key", F.explode("keys").alias("key"))
    unique = registered.groupBy("key").agg(F.count("*").alias("persons"), F.min("person_key").alias("register_key")).filter("persons = 1")
    others = keyed.filter("org_code != register").select("org_code", "person_key", F.explode_outer("keys").alias("key"))
    link = F.when(F.col("register_key").isNotNull(), F.struct(F.split("key", r"\|")[0].cast("int").alias("link_pass"), "register_key"))
    found = others.join(unique.select("key", "register_key"), "key", "left")
    return found.groupBy("org_code", "person_key").agg(F.min(link).alias("link")).select("org_code", "person_key", "link.link_pass", "link.register_key")


def first_name_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of first given words borne by people who agree in all else.

    Only distinct words of a context are paired.  They are joined on the context
    alone, without any grouping behind it, so that Spark can split a context with
    very many words over tasks.  ``rows`` should be a written table.
    """
    borne = rows.filter(_filled([*CONTEXT, "given_first_word"])).select(F.xxhash64(*CONTEXT).alias("context"), *CONTEXT, "given_first_word", "given_nickname").distinct()
    words = borne.groupBy("given_first_word").agg(F.count("*").alias("contexts"))
    a = borne.select("context", *CONTEXT, F.col("given_first_word").alias("word_a"), F.col("given_nickname").alias("group_a"))
    b = borne.select("context", *CONTEXT, F.col("given_first_word").alias("word_b"), F.col("given_nickname").alias("group_b"))
    met = a.join(b, ["context", *CONTEXT]).filter("word_a < word_b")
    pairs = met.groupBy("word_a", "word_b").agg(F.count("*").alias("contexts"), F.first(F.col("group_a") == F.col("group_b")).alias("same_group"))
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("given_first_word").alias(f"word_{side}"), F.col("contexts").alias(f"contexts_{side}")), f"word_{side}")
    return pairs.select("word_a", "word_b", "contexts", "contexts_a", "contexts_b", "same_group")


def changed_people(rows: DataFrame, since: Column, order: list[str], fields: list[str]) -> DataFrame:
    """People who are new or differ in ``fields`` from what was known before ``since``.

    Both states of a person, the latest row now and the latest of those that had
    landed by then, come from one aggregation.
    """
    now = F.struct(*order, *fields)
    both = rows.groupBy("org_code", "person_key").agg(F.max(now).alias("now"), F.max(F.when(F.col("loaded_at") < since, now)).alias("then"))
    differs = F.struct(*[f"now.{name}" for name in fields]) != F.struct(*[f"then.{name}" for name in fields])
    change = F.when(F.col("then").isNull(), "new").when(differs, "changed").alias("change")
    return both.select("org_code", "person_key", change, "now.row_id", *[f"now.{name}" for name in fields]).filter("change IS NOT NULL")
