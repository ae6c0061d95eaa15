"""Wrap a sequence of preprocessing steps as one ``pyspark.ml`` stage, usable standalone or in a ``Pipeline``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from emberline.functions.sql_text import quote_name
from emberline.ml.steps import FittedStep, Flags, Step, fit_independent_steps
from emberline.session import unique_name


class PreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Apply fitted preprocessing steps in order."""

    description = Param(
        Params._dummy(),
        "description",
        "the fitted steps as JSON",
        TypeConverters.toString,
    )

    def __init__(self, description: str = "[]") -> None:
        super().__init__()
        self._set(description=description)

    @classmethod
    def of(cls, steps: Sequence[FittedStep]) -> PreparationModel:
        return cls(json.dumps([[type(step).__name__, asdict(step)] for step in steps]))

    def to_json(self) -> str:
        return self.getOrDefault(self.description)

    def steps(self) -> list[FittedStep]:
        step_classes = {
            step_class.__name__: step_class
            for step_class in FittedStep.__subclasses__()
        }
        return [
            step_classes[class_name](**fields)
            for class_name, fields in json.loads(self.to_json())
        ]

    def output_columns(self, inputs: Sequence[str]) -> list[str]:
        """Return the names of the columns derived from ``inputs`` after all steps are applied."""
        columns = list(inputs)
        for outputs in (step.outputs() for step in self.steps()):
            columns = [
                output for name in columns for output in outputs.get(name, [name])
            ]
        return columns

    def with_vector(
        self, df: DataFrame, inputs: Sequence[str], passthrough_cols: Sequence[Column]
    ) -> DataFrame:
        """Return a ``features`` vector assembled from the ``output_columns`` of ``inputs``, plus ``passthrough_cols``.

        One-hot encoded features stay sparse where possible.
        """
        steps = self.steps()
        vector_cols = {}
        struct_col = unique_name("kept")
        features_col = unique_name("features")
        df = df.withColumn(struct_col, struct(*passthrough_cols))
        for index, step in enumerate(steps):
            if _can_stay_sparse(step, steps[index + 1 :]):
                df, step_vector_cols = step.as_vectors(df)
                vector_cols.update(step_vector_cols)
            else:
                df = step.transform(df)
        input_cols = dict.fromkeys(
            vector_cols.get(name, name) for name in self.output_columns(inputs)
        )
        aliases = [f"part_{index}" for index in range(len(input_cols))]
        assembled_df = VectorAssembler(
            inputCols=aliases, outputCol=features_col
        ).transform(
            df.selectExpr(struct_col, *map(quote_name, input_cols)).toDF(
                struct_col, *aliases
            )
        )
        # Replace the encoders' ML attribute metadata so that tree models treat one-hot features as continuous.
        return assembled_df.select(
            col(features_col).alias("features", metadata={"inputs": list(inputs)}),
            f"{struct_col}.*",
        )

    def feature_expressions(self, inputs: Mapping[str, str]) -> list[str]:
        """Return a SQL expression for each of the ``output_columns``, given an expression for each input."""
        exprs = dict(inputs)
        for step in self.steps():
            exprs.update(step.expressions(exprs))
        return [exprs[name] for name in self.output_columns(list(inputs))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps():
            dataset = step.transform(dataset)
        return dataset


class Preparation(Estimator[PreparationModel]):
    """Fit each step on the output of the previous steps. Consecutive steps on disjoint columns share one pass."""

    def __init__(self, steps: Sequence[Step]) -> None:
        super().__init__()
        self.steps = list(steps)

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        fitted_steps = []
        pending_steps = []
        modified_cols = set()
        for step in self.steps:
            if not set(step.reads()) <= set(dataset.columns) - modified_cols:
                for fitted_step in fit_independent_steps(pending_steps, dataset):
                    fitted_steps.append(fitted_step)
                    if not _can_stay_sparse(
                        fitted_step, self.steps[len(fitted_steps) :]
                    ):
                        dataset = fitted_step.transform(dataset)
                pending_steps, modified_cols = [], set()
            pending_steps.append(step)
            modified_cols.update(step.reads())
        return PreparationModel.of(
            [*fitted_steps, *fit_independent_steps(pending_steps, dataset)]
        )


def _can_stay_sparse(step: FittedStep, later_steps: Sequence[Step]) -> bool:
    """Return whether ``step`` has one-hot outputs that no later step reads, so they need not be separate columns."""
    if not isinstance(step, Flags):
        return False
    required_cols = {name for later_step in later_steps for name in later_step.reads()}
    return all(
        required_cols.isdisjoint(one_hot_cols)
        for one_hot_cols in step.outputs().values()
    )
