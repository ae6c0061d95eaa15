"""Helpers that wrap user code as UDFs. All Python UDFs here transfer data as Arrow batches."""

from __future__ import annotations

import posixpath
import sys
import types
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf, udf

from emberline import storage
from emberline.functions.sql_text import quote_name, build_schema_ddl
from emberline.session import ship_library

ColumnFunction = Callable[..., Column]
FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]

# Side files are broadcast, so each executor holds a copy in memory.
MAX_SIDE_FILE_BYTES = 256 * 2**20


def register_scalar_udf(
    spark: SparkSession, name: str, func: Callable[..., Any], return_type: str
) -> None:
    """Register a scalar UDF, replacing any existing one with the same name. Nulls are passed in as ``None``."""
    ship_library(spark)
    spark.udf.register(name, udf(func, return_type, useArrow=True))


def register_pandas_udf(
    spark: SparkSession, name: str, func: Callable[..., pd.Series], return_type: str
) -> None:
    """Register or replace a Series-to-Series pandas UDF. Its output must be the same length as its input."""
    ship_library(spark)
    spark.udf.register(name, pandas_udf(func, return_type))


def register_sql_function(
    spark: SparkSession, name: str, parameters: Mapping[str, str], body: str
) -> None:
    """Create or replace a temporary SQL function with typed parameters. Spark inlines its body into each query."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(name)}({build_schema_ddl(parameters)}) RETURN {body}"
    )


def make_frame_udf(
    spark: SparkSession,
    loader: Callable[[], FrameFunction],
    input_cols: Sequence[str],
    return_type: str,
    max_rows: int,
) -> ColumnFunction:
    """Build a multi-column pandas UDF that returns a struct, for code with expensive setup such as loading a model.

    ``loader`` runs once per task. The function it returns receives pandas DataFrames with the columns ``input_cols``
    and at most ``max_rows`` rows.
    """
    ship_library(spark)
    column_names = list(input_cols)

    @pandas_udf(return_type)
    def process_batches(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.DataFrame]:
        func = loader()
        for columns in batches:
            pdf = pd.concat(
                columns if isinstance(columns, tuple) else [columns],
                axis=1,
                keys=column_names,
            )
            results = [
                func(pdf.iloc[start : start + max_rows])
                for start in range(0, len(pdf), max_rows)
            ]
            yield pd.concat(results, ignore_index=True)

    return process_batches


@dataclass(frozen=True)
class SourceCode:
    """Python source code and the name of an object it defines. The code is executed, so it must be trusted."""

    text: str
    name: str

    @classmethod
    def read(cls, path: str, name: str) -> SourceCode:
        return cls(storage.read_bytes(path, MAX_SIDE_FILE_BYTES).decode(), name)

    def load(self) -> Any:
        """Import the source as a module, once per process and source version, and return the named object."""
        module_name = f"user_code_{len(self.text)}_{zlib.crc32(self.text.encode())}"
        if not hasattr(sys.modules.get(module_name), self.name):
            module = sys.modules[module_name] = types.ModuleType(module_name)
            exec(compile(self.text, module_name, "exec"), module.__dict__)
        return getattr(sys.modules[module_name], self.name)


def load_udf_from_file(
    spark: SparkSession,
    source_path: str,
    name: str,
    return_type: str,
    side_files: Sequence[str] = (),
) -> ColumnFunction:
    """Load the single-argument function ``name`` from a source file and wrap it as a UDF.

    If side files are given, the function receives a second argument mapping file names to their bytes. The files are
    read eagerly and broadcast, so the UDF uses a snapshot of them; call this function again to pick up changes.
    """
    ship_library(spark)
    code = SourceCode.read(source_path, name)
    contents = {
        posixpath.basename(path): storage.read_bytes(path, MAX_SIDE_FILE_BYTES)
        for path in side_files
    }
    broadcast_args = spark.sparkContext.broadcast((contents,) if contents else ())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = code.load()
        extra_args = broadcast_args.value
        for values in batches:
            yield pa.array([func(value, *extra_args) for value in values.to_pylist()])

    return process_batches
