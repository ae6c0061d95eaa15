"""Deterministic sampling and splitting based only on the seed and ``keys``, which must uniquely identify each row.

Results are independent of input order, partitioning and task retries. For a table without a unique key, use
``with_copy_number`` to create one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, least, lit, sequence, when

from emberline.functions.columns import as_column
from emberline.functions.numeric import bucket_label
from emberline.functions.randomness import random_bits, random_uniform
from emberline.operators.running import group_size, row_number, with_running_measures
from emberline.session import checkpoint_dataframe

# Up to this rank, Spark applies a map-side top-k filter to each group before the shuffle.
_MAP_SIDE_RANK_LIMIT = 1000
_COPIES_PER_BLOCK = 10_000


def sample_fraction(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Return a Bernoulli sample that keeps each row with probability ``fraction``, without a shuffle."""
    return df.filter(random_uniform(keys, seed, "sample") < fraction)


def sample_rows(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, numbered by ``draw_no``.

    Selects the rows with the smallest random values. Pre-filtering at a threshold slightly above the expected cutoff
    leaves few rows to rank; the threshold is raised in the rare case that too few rows pass.
    """
    random_value = random_uniform(keys, seed, "draw")
    threshold = (size + 6 * math.sqrt(size) + 20) / max(df.count(), 1)
    candidates_df = checkpoint_dataframe(df.filter(random_value < threshold))
    while threshold < 1 and candidates_df.count() < size:
        threshold *= 2
        candidates_df = checkpoint_dataframe(df.filter(random_value < threshold))
    ranked_df = with_running_measures(
        candidates_df, {"draw_no": row_number()}, [random_value, *keys]
    )
    return ranked_df.filter(col("draw_no") <= size)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per group, or all rows of a smaller group, numbered by ``draw_no``."""
    order_cols = [random_bits(keys, seed, "draw"), *keys]
    if size < _MAP_SIDE_RANK_LIMIT:
        ranked_df = df.withColumn(
            "draw_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order_cols))
        )
    else:
        ranked_df = with_running_measures(df, {"draw_no": row_number()}, order_cols, by)
    return ranked_df.filter(col("draw_no") <= size).withColumn(
        "draw_no", col("draw_no").cast("bigint")
    )


def _rank_randomly_in_groups(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], seed: int
) -> DataFrame:
    measures = {"draw_no": row_number(), "group_size": group_size()}
    return with_running_measures(
        df, measures, [random_bits(keys, seed, "draw"), *keys], by
    )


def _group_sample_size(fraction: float) -> Column:
    """Return ``group_size * fraction`` as a decimal, because in floating point 0.29 * 100 falls just short of 29."""
    return col("group_size") * lit(Decimal(str(fraction)))


def sample_fraction_per_group(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each group, rounded half up, adding ``draw_no`` and the original ``group_size``."""
    return _rank_randomly_in_groups(df, keys, by, seed).filter(
        col("draw_no") <= F.round(_group_sample_size(fraction))
    )


def random_split(
    keys: Sequence[str], weights: Mapping[str, float], seed: int
) -> Column:
    """Return each row's split name, chosen with probability proportional to ``weights``."""
    split_names = list(weights)
    cumulative_weights = list(itertools.accumulate(weights.values()))
    random_value = random_uniform(keys, seed, "split", high=cumulative_weights[-1])
    return bucket_label(
        random_value,
        cumulative_weights,
        split_names,
        default=split_names[-1],
        inclusive=False,
    )


def split_without_key(
    df: DataFrame, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add ``copy_no`` and ``split`` to a table without a unique key. Duplicate rows are assigned independently."""
    numbered_df = with_copy_number(df)
    return numbered_df.withColumn(
        "split", random_split(numbered_df.columns, weights, seed)
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    train_fraction: float,
    seed: int,
) -> DataFrame:
    """Add ``stratum_size``, ``train_size`` and ``split``, labelling ``train_fraction`` of each stratum (rounded down) 'train'."""
    ranked_df = _rank_randomly_in_groups(df, keys, by, seed).withColumn(
        "train_size", floor(_group_sample_size(train_fraction)).cast("bigint")
    )
    split = when(col("draw_no") <= col("train_size"), "train").otherwise("test")
    return (
        ranked_df.withColumn("split", split)
        .withColumnRenamed("group_size", "stratum_size")
        .drop("draw_no")
    )


def with_copy_number(df: DataFrame) -> DataFrame:
    """Number duplicate rows from 1 in ``copy_no``, so that all columns together form a unique key.

    Duplicates are counted and then exploded in blocks, so a heavily duplicated row is spread across tasks.
    """
    columns = [as_column(name) for name in df.columns]
    copy_count = col("_copies")
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    blocks_df = counts_df.withColumn(
        "_first", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_BLOCK)))
    )
    copy_numbers = sequence(
        "_first", least(col("_first") + (_COPIES_PER_BLOCK - 1), copy_count)
    )
    return blocks_df.repartition(*columns, "_first").select(
        *columns, explode(copy_numbers).alias("copy_no")
    )
