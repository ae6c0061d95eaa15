"""Prediction log jobs that compare model versions and monitor error and drift over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from emberline.functions.temporal import timestamp_ntz_literal
from emberline.ml import metrics
from emberline.ml.drift import compute_feature_drift
from emberline.session import checkpoint_dataframe
from emberline.sources.parquet import read_table
from emberline.sources.tables import (
    append_table,
    create_unique_database,
    get_output_table_name,
)
from emberline.streaming.monitors import (
    monitor_drift,
    monitor_errors,
    create_monitor_session,
    store_drift_baseline,
)
from emberline.streaming.replay import replay_as_stream
from emberline.streaming.sinks import read_current

LIVE_START_DATE = dt.date(2024, 12, 1)
FEATURES = (
    "gender",
    "membership_status",
    "avg_session_length_min",
    "avg_time_on_app_min",
    "avg_time_on_website_min",
)

_VERSION_KEY = ["model_version"]
_TIMESTAMP_COLUMN = "prediction_timestamp"
_ACTUAL_COLUMN = "life_time_value"
_PREDICTED_COLUMN = "life_time_value_prediction"
_RESPONSE_COLUMNS = ("actual_response", "predicted_response")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _split_baseline_and_live(predictions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_live = col(_TIMESTAMP_COLUMN) >= timestamp_ntz_literal(LIVE_START_DATE)
    return predictions_df.filter(~is_live), predictions_df.filter(is_live)


def prediction_errors_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per model version, append them to the metrics table, and return them."""
    metrics_df = metrics.regression_metrics(
        _read_predictions(spark, data_dir),
        _ACTUAL_COLUMN,
        _PREDICTED_COLUMN,
        _VERSION_KEY,
    )
    valid_metrics_df = checkpoint_dataframe(metrics_df.filter(col("scored_count") > 0))
    append_table(
        valid_metrics_df.withColumn("recorded_at", current_timestamp()),
        get_output_table_name(spark, "model_metrics"),
    )
    return valid_metrics_df


def prediction_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro-averaged precision, recall and F1 per model version."""
    return metrics.macro_metrics(
        _read_predictions(spark, data_dir), *_RESPONSE_COLUMNS, _VERSION_KEY
    )


def prediction_binary_metrics(
    spark: SparkSession, data_dir: str, positive: str = "yes"
) -> DataFrame:
    """Return one-vs-rest classification metrics for the ``positive`` class per model version."""
    return metrics.binary_metrics(
        _read_predictions(spark, data_dir), *_RESPONSE_COLUMNS, positive, _VERSION_KEY
    )


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix of actual versus predicted responses."""
    return metrics.confusion_matrix(
        _read_predictions(spark, data_dir), *_RESPONSE_COLUMNS
    )


def prediction_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's drift score between the baseline and live predictions."""
    return compute_feature_drift(
        *_split_baseline_and_live(_read_predictions(spark, data_dir)), FEATURES
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update prediction counts and error metrics per model version and day from a stream."""
    table = f"{create_unique_database(spark, 'monitoring')}.daily_errors"
    replay_as_stream(
        _read_predictions(spark, data_dir).select(
            *_VERSION_KEY, _TIMESTAMP_COLUMN, _ACTUAL_COLUMN, _PREDICTED_COLUMN
        ),
        lambda stream_df: monitor_errors(
            stream_df,
            table,
            timestamp=_TIMESTAMP_COLUMN,
            actual=_ACTUAL_COLUMN,
            predicted=_PREDICTED_COLUMN,
            by=_VERSION_KEY,
            interval=None,
        ),
        session=create_monitor_session(spark),
    )
    columns = [
        *_VERSION_KEY,
        "window_day",
        "prediction_count",
        "scored_count",
        "mae",
        "rmse",
        "mape",
    ]
    return read_current(spark, table).select(*columns)


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily prediction drift against the stored baseline from a stream of live predictions."""
    database = create_unique_database(spark, "monitoring")
    baseline_table = f"{database}.baseline"
    drift_table = f"{database}.daily_drift"
    baseline_df, live_df = _split_baseline_and_live(
        _read_predictions(spark, data_dir).select(_TIMESTAMP_COLUMN, _PREDICTED_COLUMN)
    )
    store_drift_baseline(baseline_df, _PREDICTED_COLUMN, baseline_table)
    replay_as_stream(
        live_df,
        lambda stream_df: monitor_drift(
            stream_df,
            baseline_table,
            drift_table,
            timestamp=_TIMESTAMP_COLUMN,
            column=_PREDICTED_COLUMN,
            interval=None,
        ),
        session=create_monitor_session(spark),
    )
    return read_current(spark, drift_table).select(
        "window_day", "prediction_count", "score", "detected"
    )
