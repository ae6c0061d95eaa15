"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo wu an el is on ur ché ño".split()
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """block bucket payload node root host path row n count site day lane leaf shard score label matches
    quality keep secrets toxicity _salt pattern length a.b""".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
