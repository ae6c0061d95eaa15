"""Models backed by user-defined code, and unpacking of features stored in a single nested column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, try_variant_get
from pyspark.sql.types import ArrayType, VariantType

from emberline import storage
from emberline.functions.columns import as_column
from emberline.functions.sql_text import build_schema_ddl
from emberline.functions.user_code import (
    MAX_SIDE_FILE_BYTES,
    ColumnFunction,
    FrameFunction,
    SourceCode,
    make_frame_udf,
)
from emberline.ml.model import ScoringModel
from emberline.session import unique_name


class Signature(NamedTuple):
    """The input and output schemas of a model method, as mappings from column name to Spark type."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]


@dataclass(frozen=True)
class CustomModel(ScoringModel):
    """Wraps a user-defined class whose ``methods`` each take and return a pandas DataFrame.

    Scoring and publishing use the first method, or the one selected with ``method``. Each task instantiates the class
    once from the bytes of the parameter file and calls it in batches of at most ``max_rows`` rows.
    """

    methods: Mapping[str, Signature]
    code: SourceCode
    parameters: bytes
    max_rows: int = 100

    @classmethod
    def from_files(
        cls,
        source_path: str,
        class_name: str,
        parameter_path: str,
        methods: Mapping[str, Signature],
    ) -> CustomModel:
        parameters = storage.read_bytes(parameter_path, MAX_SIDE_FILE_BYTES)
        return cls(methods, SourceCode.read(source_path, class_name), parameters)

    @property
    def inputs(self) -> Mapping[str, str]:
        return next(iter(self.methods.values())).inputs

    @property
    def outputs(self) -> Mapping[str, str]:
        return next(iter(self.methods.values())).outputs

    def method(self, name: str) -> CustomModel:
        if name not in self.methods:
            raise KeyError(
                f"The model has no method {name}; it has: {', '.join(self.methods)}"
            )
        return replace(self, methods={name: self.methods[name]})

    def _function(self, spark: SparkSession) -> ColumnFunction:
        code = self.code
        method_name = next(iter(self.methods))
        parameters = spark.sparkContext.broadcast(self.parameters)

        def load_method() -> FrameFunction:
            return getattr(code.load()(parameters.value), method_name)

        return make_frame_udf(
            spark,
            load_method,
            self.inputs,
            build_schema_ddl(self.outputs),
            self.max_rows,
        )

    def _score(self, df: DataFrame) -> DataFrame:
        result = self._function(df.sparkSession)(*map(as_column, self.inputs))
        return df.withColumn("_result", result).select("*", "_result.*").drop("_result")

    def _sql(self, spark: SparkSession, inputs: Mapping[str, str]) -> str:
        udf_name = unique_name("custom_model")
        spark.udf.register(udf_name, self._function(spark))
        return f"{udf_name}({', '.join(inputs.values())})"

    def _save(self, folder: str) -> dict[str, Any]:
        storage.write_bytes(f"{folder}/parameters", self.parameters)
        return {
            "methods": self.methods,
            "code": asdict(self.code),
            "max_rows": self.max_rows,
        }

    @classmethod
    def _load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> CustomModel:
        parameters = storage.read_bytes(f"{folder}/parameters", MAX_SIDE_FILE_BYTES)
        methods = {
            name: Signature(*schemas) for name, schemas in state["methods"].items()
        }
        return cls(methods, SourceCode(**state["code"]), parameters, state["max_rows"])


def unpack_features(
    df: DataFrame, packed_col: str, inputs: Mapping[str, str]
) -> DataFrame:
    """Extract a model's input columns from one column: by position from an array, by name from a variant, map or struct."""
    value = as_column(packed_col)
    packed_type = df.schema[packed_col].dataType
    if isinstance(packed_type, VariantType):
        value = try_variant_get(value, "$", "map<string,variant>")
    by_position = isinstance(packed_type, ArrayType)
    return df.withColumns(
        {
            name: (get(value, position) if by_position else value[name]).try_cast(
                data_type
            )
            for position, (name, data_type) in enumerate(inputs.items())
        }
    )
