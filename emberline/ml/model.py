"""Base interface for models: input schema validation, scoring, SQL publishing and persistence."""

from __future__ import annotations

import importlib
import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline import storage
from emberline.functions.sql_text import quote_name, sql_literal
from emberline.functions.user_code import register_sql_function


class ScoringModel(ABC):
    """A fitted model bundled with its preprocessing."""

    inputs: Mapping[str, str]
    """Input schema, mapping column names to Spark types."""
    outputs: Mapping[str, str]
    """Schema of the columns added by scoring, mapping column names to Spark types."""

    def check_inputs(self, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} must be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in self.inputs.items()
            if actual_types.get(name) != data_type
        ]
        if errors:
            raise TypeError(f"The model cannot score this table: {'; '.join(errors)}")

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the model's output columns appended and existing columns unchanged."""
        self.check_inputs(df)
        return self._score(df)

    def publish(self, spark: SparkSession, name: str) -> None:
        """Register the model as a SQL function that takes positional inputs and returns a struct of outputs."""
        register_sql_function(
            spark,
            name,
            self.inputs,
            self._sql(spark, {n: quote_name(n) for n in self.inputs}),
        )

    def publish_for_objects(self, spark: SparkSession, name: str) -> None:
        """Like ``publish``, but the function takes a whole row as a variant: ``name(to_variant_object(struct(*)))``.

        Inputs are matched by name. Missing fields are null and extra fields are ignored.
        """
        input_exprs = {
            input_name: f"try_variant_get(record, {sql_literal(f'$[{json.dumps(input_name)}]')}, {sql_literal(dtype)})"
            for input_name, dtype in self.inputs.items()
        }
        register_sql_function(
            spark, name, {"record": "variant"}, self._sql(spark, input_exprs)
        )

    def publish_view(self, spark: SparkSession, name: str, table: str) -> None:
        """Register the scored ``table`` as a temporary view. This works for any model, regardless of size."""
        self.score(spark.table(table)).createOrReplaceTempView(name)

    def save(self, path: str) -> None:
        """Save the model and its schemas. Metadata is written last, so a partially saved model cannot be loaded."""
        if storage.exists(f"{path}/model.json"):
            raise FileExistsError(f"{path} holds a model already")
        metadata = {
            "kind": [type(self).__module__, type(self).__name__],
            "inputs": dict(self.inputs),
            "outputs": dict(self.outputs),
            "state": self._save(path),
        }
        storage.write_json(f"{path}/model.json", metadata)

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _sql(self, spark: SparkSession, inputs: Mapping[str, str]) -> str:
        """Build the output struct's SQL expression from the input expressions. May register helper functions."""

    @abstractmethod
    def _save(self, path: str) -> dict[str, Any]:
        """Write any model-specific artifacts and return the JSON-serializable state that ``_load`` needs."""

    @classmethod
    @abstractmethod
    def _load(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> ScoringModel: ...


def load_model(spark: SparkSession, path: str) -> ScoringModel:
    """Load a saved model of any type. Models can contain executable code, so only load from trusted storage."""
    metadata = storage.read_json(f"{path}/model.json")
    module_name, class_name = metadata["kind"]
    return getattr(importlib.import_module(module_name), class_name)._load(
        spark, path, metadata["state"]
    )


def get_input_schema(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    types = dict(df.dtypes)
    return {name: types[name] for name in columns}
