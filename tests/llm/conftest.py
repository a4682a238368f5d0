"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in ("ta", "re", "mi", "so", "lu", "é") for b in ("n", "rk", "st", "m", "vo", "x")]
SCHEMA = "doc_id long, text string, lang string, source string, node string, TEXT string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    long = prose(1, 3000)
    passage = prose(2, 40)
    near = prose(3, 200).split()
    return [
        (1, None),
        (2, ""),
        (3, "one two"),
        (4, long),
        (5, long),
        (6, " ".join(near)),
        (7, " ".join([*near[:90], "changed", *near[91:]])),
        (8, f"{prose(4, 60)} {passage} {prose(5, 60)}"),
        (9, f"{prose(6, 70)} {passage}"),
        (10, "same same " * 80),
        (11, "same same " * 90),
        (12, "one two"),
    ]


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, text, None if i == 3 else "en", f"s{(i or 0) % 3}", "x", "y") for i, text in texts], SCHEMA)


@pytest.fixture(scope="session")
def docs(spark: SparkSession, texts: list[tuple[int, str | None]]) -> DataFrame:
    return table(spark, texts)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, [])
