"""Daily monitoring metrics for a stream of predictions.

Actual outcomes can arrive days late, so no watermark is set and late data updates earlier days. This is affordable
because the state holds only a few values per day and model, regardless of prediction volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.columns import all_not_null
from emberline.functions.numeric import equal_width_bin, is_finite
from emberline.ml.drift import DRIFT_BINS, DRIFT_THRESHOLD, psi_term
from emberline.ml.metrics import error_aggregates
from emberline.operators.profiling import finite_ranges
from emberline.session import clone_session
from emberline.sources.tables import replace_table
from emberline.streaming.sinks import upsert_stream


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a session for monitoring streams. With partial aggregation, two state partitions handle any volume."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


def _aggregate_daily(
    predictions: DataFrame,
    timestamp: str,
    by: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    grouped = predictions.filter(all_not_null(timestamp)).groupBy(
        *by, col(timestamp).cast("date").alias("window_day")
    )
    return grouped.agg(
        count("*").alias("prediction_count"),
        *[expr.alias(name) for name, expr in metrics.items()],
    )


def _upsert_daily_metrics(
    daily_df: DataFrame, table: str, by: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert daily metrics, using ``prediction_count`` as the row version because it only increases."""
    return upsert_stream(
        daily_df,
        table,
        [*by, "window_day"],
        col("prediction_count"),
        "window_day",
        interval,
    )


def monitor_errors(
    predictions: DataFrame,
    table: str,
    *,
    timestamp: str,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Upsert ``prediction_count``, ``error_aggregates`` and any ``extra`` aggregates per group and ``window_day``."""
    metrics = {**error_aggregates(actual, predicted), **(extra or {})}
    return _upsert_daily_metrics(
        _aggregate_daily(predictions, timestamp, by, metrics), table, by, interval
    )


def _bin_proportions(column: str, low: float | None, high: float | None) -> Column:
    bin_index = equal_width_bin(column, low, high, DRIFT_BINS)
    return array(
        *[
            try_divide(count_if(bin_index == i), count(bin_index))
            for i in range(DRIFT_BINS)
        ]
    )


def store_drift_baseline(baseline: DataFrame, column: str, table: str) -> None:
    """Store the baseline statistics that ``monitor_drift`` needs: the value range and bin proportions."""
    low, high = finite_ranges(baseline, [column])[column]
    bounds = [
        lit(low).cast("double").alias("low"),
        lit(high).cast("double").alias("high"),
    ]
    replace_table(
        baseline.agg(*bounds, _bin_proportions(column, low, high).alias("shares")),
        table,
    )


def monitor_drift(
    predictions: DataFrame,
    baseline_table: str,
    table: str,
    *,
    timestamp: str,
    column: str,
    threshold: float = DRIFT_THRESHOLD,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Upsert the daily PSI drift ``score`` and ``detected`` flag, computed from the finite values in ``column``."""
    baseline = predictions.sparkSession.table(baseline_table).first()
    metrics = {"shares": _bin_proportions(column, baseline.low, baseline.high)}
    score = lit(None).cast("double")
    if baseline.low is not None:
        score = sum(
            psi_term(col("shares")[i], lit(proportion))
            for i, proportion in enumerate(baseline.shares)
        )
    daily_df = _aggregate_daily(
        predictions.filter(is_finite(column)), timestamp, (), metrics
    ).withColumn("score", score)
    return _upsert_daily_metrics(
        daily_df.withColumn("detected", col("score") > threshold), table, (), interval
    )
