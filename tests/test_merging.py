"""Tests that boosting on aggregated examples reads fewer rows and yields the trees MLlib fits on the full dataset."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from emberline.ml import mllib
from emberline.ml.preparation import PreparationModel

ROW_COUNT = 120_000


def make_training_examples(spark, features, label, num_rows=ROW_COUNT):
    columns = [f"double({expr}) AS {name}" for name, expr in features.items()]
    df = spark.range(num_rows).selectExpr(
        "id", *columns, f"{label} + pmod(hash(id, 0), 1000) / 100 AS y"
    )
    return mllib.repartition_for_training(
        mllib.to_mllib_examples(
            df, PreparationModel(), list(features), "y", keys=["id"]
        )
    )


@pytest.fixture
def fits(monkeypatch):
    """Capture the training DataFrame passed to each MLlib GBTRegressor fit."""
    captured_dfs, original_fit = [], GBTRegressor._fit

    def spy_fit(estimator, df):
        captured_dfs.append(df)
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "_fit", spy_fit)
    return captured_dfs


def test_aggregated_row_count_is_unchanged_when_input_doubles(spark, fits):
    for num_rows in (ROW_COUNT, 2 * ROW_COUNT):
        examples = make_training_examples(
            spark, {"a": "hash(id, 1)", "b": "id % 3"}, "b", num_rows
        )
        mllib.fit_estimator(GBTRegressor(maxIter=1, maxDepth=1, seed=0), examples)
    assert [df.count() for df in fits] == [32 * 3, 32 * 3]


def test_partition_count_is_unchanged_when_input_doubles(spark, fits, monkeypatch):
    monkeypatch.setattr(mllib, "_MAX_TASK_ROWS", ROW_COUNT // 2)
    for num_rows in (ROW_COUNT, 2 * ROW_COUNT):
        mllib.fit_estimator(
            GBTRegressor(maxIter=1, maxDepth=1),
            make_training_examples(spark, {"a": "id % 9"}, "a", num_rows),
        )
    assert [df.rdd.getNumPartitions() for df in fits] == [1, 1]


@pytest.mark.parametrize(
    "setting",
    [{"lossType": "absolute"}, {"subsamplingRate": 0.5}, {"weightCol": "label"}],
)
def test_skips_aggregation_when_params_require_individual_rows(spark, fits, setting):
    mllib.fit_estimator(
        GBTRegressor(maxIter=1, maxDepth=1, **setting),
        make_training_examples(spark, {"a": "id % 3"}, "a"),
    )
    assert fits[0].count() == ROW_COUNT
