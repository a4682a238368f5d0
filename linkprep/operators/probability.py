"""How likely two people are the same, from which of their fields agree.

Pairs are compared field by field; each field agrees, differs or is blank in one of
the two.  A field's weight rests on how often it agrees among the same people and
by chance.  Chance follows from the frequency of its values.  Agreement among the
same people is learned by expectation maximization: probabilities give weights,
and weights give probabilities, until they settle.  That needs only the number of
pairs with each pattern of agreement, a few hundred rows however many people there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ("given_nickname", "given_all_but_first", "family", "month", "year")
#: Two people are compared if they agree in all fields of one of these keys.
KEYS = (("given_nickname", "family", "year"), ("family", "month", "year"), ("given_nickname", "given_all_but_first", "month", "year"), ("given_nickname", "given_all_but_first", "family"))
ROUNDS = 200
DIFFERS, AGREES, BLANK = 0, 1, 2


@dataclass(frozen=True)
class MatchModel:
    """For each pattern of agreement the probability that such a pair is one person."""

    patterns: np.ndarray
    probability: np.ndarray
    agreement: np.ndarray  # of each field among the same people


def fit_matches(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float) -> MatchModel:
    """Learn from the ``counts`` of compared pairs; all other pairs count as different people."""
    agreement, same = np.full(patterns.shape[1], 0.9), min(0.5, counts.sum() / max(all_pairs, 1) / 2)
    probability = np.zeros(len(patterns))

    def likelihood(share: np.ndarray) -> np.ndarray:
        return np.prod(np.where(patterns == AGREES, share, np.where(patterns == DIFFERS, 1 - share, 1.0)), axis=1)

    for _ in range(ROUNDS):
        match, other = same * likelihood(agreement), (1 - same) * likelihood(chance)
        before, probability = probability, match / np.maximum(match + other, 1e-300)
        if np.abs(probability - before).max(initial=0) < 1e-9:
            break
        weight = (probability * counts)[:, None]
        agreed, known = (weight * (patterns == AGREES)).sum(axis=0), (weight * (patterns != BLANK)).sum(axis=0)
        agreement = np.clip((agreed + 0.9) / (known + 1), 0.01, 0.9999)  # as if one more pair were known
        same = np.clip(weight.sum() / max(all_pairs, 1), 1e-15, 0.5)
    return MatchModel(patterns, probability, agreement)


def compared_pairs(people: DataFrame) -> DataFrame:
    """Pairs of people of different organisations that share a key, with their pattern.

    ``people`` has ``org_code``, ``person_key`` and the compared fields.  People of one
    organisation with equal fields are compared once, as ``persons`` of them.
    """
    alike = people.groupBy("org_code", *FIELDS).agg(F.min("person_key").alias("person_key"), F.count("*").alias("persons"))
    filled = lambda fields: F.array_min(F.array(*[F.length(name) for name in fields])) > 0
    keys = F.array_compact(F.array(*[F.when(filled(fields), F.xxhash64(F.lit(i), *fields)) for i, fields in enumerate(KEYS)]))
    keyed = alike.select("*", keys.alias("keys")).select("*", F.explode("keys").alias("key"))
    a, b = (keyed.select("key", *[F.col(name).alias(f"{name}_{side}") for name in ("org_code", "person_key", "persons", "keys", *FIELDS)]) for side in "ab")
    # A pair that shares several keys is kept under the least of them only.
    met = a.join(b, "key").filter((F.col("org_code_a") < F.col("org_code_b")) & (F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))))
    compared = [F.when((F.col(f"{name}_a") == "") | (F.col(f"{name}_b") == ""), BLANK).when(F.col(f"{name}_a") == F.col(f"{name}_b"), AGREES).otherwise(DIFFERS) for name in FIELDS]
    pattern = F.concat(*[each.cast("string") for each in compared]).alias("pattern")
    return met.select(*[f"{name}_{side}" for side in "ab" for name in ("org_code", "person_key", "persons")], pattern)


def chance_agreement(people: DataFrame) -> np.ndarray:
    """How often two people taken at random agree in each field, among those who have it."""
    listed = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(name).alias("value")) for i, name in enumerate(FIELDS)])).alias("at")
    counts = people.select(listed).filter("at.value != ''").groupBy("at.field", "at.value").agg(F.count("*").cast("double").alias("n"))
    shares = counts.groupBy("field").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("share")).collect()
    found = np.full(len(FIELDS), 0.5)
    for row in shares:
        found[row.field] = row.share
    return np.clip(found, 1e-9, 0.99)


def probable_links(people: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` that are one person with a probability of ``least`` or more.

    Both tables should be written ones, since each is read twice.
    """
    counted = pairs.groupBy("pattern").agg(F.sum(F.col("persons_a") * F.col("persons_b")).alias("n")).orderBy("pattern").collect()
    patterns = np.array([list(map(int, row.pattern)) for row in counted]).reshape(-1, len(FIELDS))
    sizes = people.groupBy("org_code").count().agg(F.sum("count").cast("double").alias("all"), F.sum(F.pow("count", F.lit(2))).alias("within")).first()
    all_pairs = ((sizes["all"] or 0) ** 2 - (sizes["within"] or 0)) / 2
    model = fit_matches(patterns, np.array([row.n for row in counted], float), chance_agreement(people), all_pairs)
    known = [(row.pattern, float(p)) for row, p in zip(counted, model.probability) if p >= least]
    likely = people.sparkSession.createDataFrame(known, "pattern string, probability double")
    return pairs.join(F.broadcast(likely), "pattern").select(
        F.col("org_code_a"), F.col("person_key_a"), F.col("persons_a"), F.col("org_code_b"), F.col("person_key_b"), F.col("persons_b"), "pattern", "probability")
