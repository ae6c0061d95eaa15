"""Evaluation metrics over actual and predicted values, grouped by the ``by`` columns. All use built-in aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from emberline.functions.columns import all_not_null
from emberline.functions.numeric import (
    finite_or_null,
    indicator,
    ratio_or_zero,
    has_multiple_values,
)
from emberline.session import checkpoint_dataframe, get_shuffle_partitions

# Lower bound on the MAPE denominator: double-precision machine epsilon.
_MAPE_EPSILON = 2.0**-52


def error_aggregates(
    actual: Column | str, predicted: Column | str
) -> dict[str, Column]:
    """Return ``scored_count``, ``mae``, ``rmse``, ``r2`` and ``mape`` (a fraction) over rows where both values are finite."""
    error = finite_or_null(predicted) - finite_or_null(actual)
    scored_actual = when(error.isNotNull(), finite_or_null(actual))
    return {
        "scored_count": count(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "r2": when(
            has_multiple_values(scored_actual),
            1 - try_divide(avg(error * error), var_pop(scored_actual)),
        ),
        "mape": avg(F.abs(error) / greatest(F.abs(scored_actual), lit(_MAPE_EPSILON))),
    }


def mean_absolute_percentage_error(
    actual: Column | str, predicted: Column | str
) -> Column:
    """Return an aggregate expression for MAPE, as a fraction rather than a percentage."""
    return error_aggregates(actual, predicted)["mape"]


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``error_aggregates`` metrics for each group."""
    return df.groupBy(*by).agg(
        *[
            value.alias(name)
            for name, value in error_aggregates(actual, predicted).items()
        ]
    )


def binary_metrics(
    df: DataFrame, actual: str, predicted: str, positive: Any, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest confusion counts, accuracy, precision, recall and F1, skipping rows where either value is null."""
    y_true = col(actual) == positive
    y_pred = col(predicted) == positive
    conditions = {
        "tp": y_true & y_pred,
        "fp": ~y_true & y_pred,
        "fn": y_true & ~y_pred,
        "tn": ~y_true & ~y_pred,
    }
    non_null = df.filter(all_not_null(actual, predicted))
    counts = non_null.groupBy(*by).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    tp, fp, fn, tn = map(col, conditions)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` for each observed (actual, predicted) pair."""
    return (
        df.filter(all_not_null(actual, predicted))
        .groupBy(*by, actual, predicted)
        .agg(count("*").alias("row_count"))
    )


def macro_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 over the classes present in either column."""
    row_count = col("row_count")
    is_correct = indicator(col(actual) == col(predicted))
    exploded = confusion_counts(df, actual, predicted, by).select(
        "*", posexplode(array(actual, predicted)).alias("_is_guess", "_class")
    )
    per_class = exploded.groupBy(*by, "_class").agg(
        F.sum(row_count * (1 - col("_is_guess"))).alias("cases"),
        F.sum(row_count * col("_is_guess")).alias("guesses"),
        F.sum(row_count * col("_is_guess") * is_correct).alias("hits"),
    )
    support = col("cases")
    predicted_count = col("guesses")
    tp = col("hits")
    return per_class.groupBy(*by).agg(
        F.sum(support).alias("scored_count"),
        count("*").cast("int").alias("class_count"),
        ratio_or_zero(F.sum(tp), F.sum(support)).alias("accuracy"),
        avg(ratio_or_zero(tp, predicted_count)).alias("macro_precision"),
        avg(ratio_or_zero(tp, support)).alias("macro_recall"),
        avg(ratio_or_zero(2 * tp, predicted_count + support)).alias("macro_f1"),
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return ``row_count`` for every class pair, including zeros. For high-cardinality labels, use ``confusion_counts``."""
    counts = checkpoint_dataframe(confusion_counts(df, actual, predicted))
    classes = counts.select(explode(array(actual, predicted)).alias(actual)).distinct()
    # Build the cross product as a block-partitioned equi-join, so no single task has to hold all the classes.
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1
    bucket = pmod(F.hash(actual), num_buckets)
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    replicated = classes.select(actual, bucket, all_buckets)
    all_pairs = replicated.toDF(actual, "_row", "_column").join(
        replicated.toDF(predicted, "_column", "_row"), ["_row", "_column"]
    )
    cells = counts.union(all_pairs.select(actual, predicted, lit(0)))
    return cells.groupBy(actual, predicted).agg(F.sum("row_count").alias("row_count"))
