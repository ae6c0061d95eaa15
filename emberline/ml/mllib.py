"""Train and save any MLlib classifier or regressor together with its preprocessing steps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import PredictionModel, Predictor, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    element_at,
    lit,
    struct,
    xxhash64,
)

from emberline.functions.columns import expand_struct_once
from emberline.functions.sql_text import build_schema_ddl
from emberline.ml.merging import can_merge, fit_merged
from emberline.ml.model import ScoringModel, get_input_schema
from emberline.ml.preparation import Preparation, PreparationModel
from emberline.ml.trees import read_ensembles
from emberline.session import checkpoint_dataframe, ship_library, unique_name

_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000


def to_mllib_examples(
    rows: DataFrame,
    preparation: PreparationModel,
    inputs: Sequence[str],
    label: str,
    classes: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build MLlib's ``features`` and ``label`` columns, indexing labels by ``classes`` and hashing any ``keys`` into ``key``."""
    target = (
        array_position(lit(list(classes)), col(label).cast("string")) - 1
        if classes
        else col(label)
    )
    key_columns = [xxhash64(*keys).alias("key")] if keys else []
    return preparation.with_vector(
        rows, inputs, [target.cast("double").alias("label"), *key_columns]
    )


def max_concurrent_fits(spark: SparkSession, rows: int, wanted: int) -> int:
    """Return how many of ``wanted`` fits can run concurrently, given that each caches its own copy of ``rows`` examples."""
    return max(
        min(
            wanted,
            spark.sparkContext.defaultParallelism * _MAX_TASK_ROWS // max(rows, 1),
        ),
        1,
    )


def repartition_for_training(examples: DataFrame, fits: int = 1) -> DataFrame:
    """Repartition evenly and checkpoint, with one partition per core available to each of ``fits`` concurrent fits.

    Training makes many passes, and on each pass every partition adds tasks, histograms to shuffle and a result to send
    to the driver. Partitions therefore outnumber cores only when they would otherwise be too large to cache.

    Random forests sample rows by position. Examples with a ``key`` column are partitioned and sorted by it, so the
    model depends on the number of partitions but not on the input's order or partitioning.
    """
    if not (num_rows := examples.count()):
        raise ValueError("There are no training rows")
    num_partitions = _num_training_partitions(examples.sparkSession, num_rows, fits)
    if "key" in examples.columns:
        return checkpoint_dataframe(
            examples.repartition(num_partitions, "key").sortWithinPartitions("key")
        )
    return checkpoint_dataframe(examples.repartition(num_partitions))


def _num_training_partitions(spark: SparkSession, rows: int, fits: int = 1) -> int:
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / fits)
    return min(
        math.ceil(rows / _MIN_TASK_ROWS),
        cores_per_fit * math.ceil(rows / (cores_per_fit * _MAX_TASK_ROWS)),
    )


def fit_estimator(estimator: Predictor, examples: DataFrame) -> PredictionModel:
    """Fit the estimator and return the model without its training summary.

    The summary references the session and is serialized with the model into every scoring task. In Spark 4.1 this fails
    once anything in the session has used ``DataFrame.observe``. PySpark has no public API for dropping the summary.
    """
    if isinstance(estimator, regression.GBTRegressor) and can_merge(
        estimator, examples
    ):
        return fit_merged(
            estimator,
            examples,
            partial(_num_training_partitions, examples.sparkSession),
        )
    fitted = estimator.copy().fit(examples)
    if isinstance(fitted, HasTrainingSummary):
        fitted._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return fitted


@dataclass(frozen=True)
class MllibModel(ScoringModel):
    """An MLlib model that adds ``prediction``. Classifiers predict the most probable class and also add ``probabilities``."""

    inputs: Mapping[str, str]
    preparation: PreparationModel
    fitted: PredictionModel
    classes: Sequence[str] | None = None

    @property
    def outputs(self) -> dict[str, str]:
        return (
            {"probabilities": "array<double>", "prediction": "string"}
            if self.classes
            else {"prediction": "double"}
        )

    @property
    def features(self) -> list[str]:
        return self.preparation.output_columns(list(self.inputs))

    def _score(self, df: DataFrame) -> DataFrame:
        examples = self.preparation.with_vector(
            df, list(self.inputs), [struct("*").alias("_row")]
        )
        scored = self.fitted.transform(examples)
        if not self.classes:
            return scored.select("_row.*", expand_struct_once(struct("prediction")))
        scored = scored.select(
            "_row.*",
            expand_struct_once(
                struct(vector_to_array("probability").alias("probabilities"))
            ),
        )
        argmax_position = F.expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        return scored.withColumn(
            "prediction", element_at(lit(list(self.classes)), argmax_position)
        )

    def _sql(self, spark: SparkSession, inputs: Mapping[str, str]) -> str:
        """The preparation as SQL, around a function that holds the trees. For other algorithms, publish a view."""
        ship_library(spark)
        ensembles = read_ensembles(spark, self.fitted)
        classes = self.classes
        udf_name = unique_name("trees")

        @arrow_udf(build_schema_ddl(self.outputs))
        def predict(features: pa.Array) -> pa.Array:
            columns = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(features), -1)
                .T.copy()
            )
            raw_scores = [ensemble.predict(columns) for ensemble in ensembles]
            if not classes:
                return pa.StructArray.from_arrays(raw_scores, ["prediction"])
            probabilities = np.column_stack(raw_scores) / sum(raw_scores)[:, None]
            outputs = [
                pa.array(list(probabilities)),
                pa.array(classes).take(probabilities.argmax(axis=1)),
            ]
            return pa.StructArray.from_arrays(outputs, ["probabilities", "prediction"])

        spark.udf.register(udf_name, predict)
        features_sql = ", ".join(
            f"double({expr})" for expr in self.preparation.feature_expressions(inputs)
        )
        return f"{udf_name}(array({features_sql}))"

    def _save(self, folder: str) -> dict[str, Any]:
        self.fitted.save(f"{folder}/mllib")
        return {
            "inputs": self.inputs,
            "preparation": self.preparation.to_json(),
            "algorithm": type(self.fitted).__name__,
            "classes": self.classes,
        }

    @classmethod
    def _load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> MllibModel:
        model_class = getattr(
            classification if state["classes"] else regression, state["algorithm"]
        )
        fitted = model_class.read().session(spark).load(f"{folder}/mllib")
        return cls(
            state["inputs"],
            PreparationModel(state["preparation"]),
            fitted,
            state["classes"],
        )


def train(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    preparation: Preparation,
    estimator: Predictor,
    classes: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> MllibModel:
    """Fit the preprocessor and then the estimator on ``rows``.

    For classification, pass the label values as strings in ``classes``. Pass ``keys`` that uniquely identify a row to
    make training reproducible.
    """
    fitted_steps = preparation.fit(rows)
    examples = repartition_for_training(
        to_mllib_examples(rows, fitted_steps, inputs, label, classes, keys)
    )
    return MllibModel(
        get_input_schema(rows, inputs),
        fitted_steps,
        fit_estimator(estimator, examples),
        classes,
    )
