"""Feature preprocessing steps.

A ``Step`` is fitted on a DataFrame using Spark aggregations. The resulting ``FittedStep`` stores its parameters as
plain values and applies them to any DataFrame, producing ordinary named columns. If a ``suffix`` is set, outputs go to
new columns; otherwise the input columns are overwritten. NaN and infinite values are treated as missing throughout.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Any

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    lit,
    min_by,
    percentile_approx,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from emberline.functions.columns import as_column
from emberline.functions.numeric import finite_or_null, has_multiple_values
from emberline.functions.sql_text import quote_name, sql_literal
from emberline.operators import neighbours
from emberline.operators.profiling import melt
from emberline.operators.quantiles import summarize_distribution
from emberline.session import new_shared_path, unique_name

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


class Step(ABC):
    @abstractmethod
    def fit(self, df: DataFrame) -> FittedStep: ...

    def reads(self) -> Sequence[str]:
        """Return the input columns that this step fits on and transforms."""
        return self.columns


class AggregateStep(Step):
    """A step fitted from one aggregate per column, so several such steps can share a single pass over the data."""

    @abstractmethod
    def summary(self, name: str) -> Column: ...

    @abstractmethod
    def fitted(self, summaries: dict[str, Any]) -> FittedStep: ...

    def fit(self, df: DataFrame) -> FittedStep:
        return fit_independent_steps([self], df)[0]


def fit_independent_steps(steps: Sequence[Step], df: DataFrame) -> list[FittedStep]:
    """Fit mutually independent steps, combining all ``AggregateStep`` instances into a single aggregation."""
    agg_exprs = [
        step.summary(name)
        for step in steps
        if isinstance(step, AggregateStep)
        for name in step.reads()
    ]
    values = iter(df.agg(*agg_exprs).first() if agg_exprs else ())
    return [
        (
            step.fitted(dict(zip(step.reads(), values)))
            if isinstance(step, AggregateStep)
            else step.fit(df)
        )
        for step in steps
    ]


class FittedStep(Step):
    """Base class for fitted steps. Subclasses must be dataclasses with JSON-serializable fields to be saved."""

    def fit(self, df: DataFrame) -> FittedStep:
        return self

    def reads(self) -> Sequence[str]:
        return list(self.outputs())

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = self.expressions({name: quote_name(name) for name in self.reads()})
        return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

    @abstractmethod
    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        """Return a SQL expression for each output column, given an expression for each input.

        Used by both DataFrame transforms and published SQL functions.
        """

    @abstractmethod
    def outputs(self) -> dict[str, list[str]]:
        """Map each input column to its output columns."""


def _finite_or_null_sql(expr: str) -> str:
    return f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"


# Imputation


@dataclass(frozen=True)
class FillValues(FittedStep):
    """Replace missing values with a constant string or number per column."""

    values: Mapping[str, str | float | None]
    suffix: str = ""
    as_text: bool = False

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        def build_fill_expr(expr: str, value: str | float | None) -> str:
            cleaned_expr = (
                expr
                if self.as_text or isinstance(value, str)
                else _finite_or_null_sql(expr)
            )
            return f"coalesce({cleaned_expr}, {sql_literal(value)})"

        return {
            name + self.suffix: build_fill_expr(inputs[name], value)
            for name, value in self.values.items()
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name + self.suffix] for name in self.values}


@dataclass(frozen=True)
class MeanImputer(AggregateStep):
    """Impute missing values with the column mean, or with ``default`` if all values are missing."""

    columns: Sequence[str]
    suffix: str = ""
    default: float | None = None

    def summary(self, name: str) -> Column:
        return coalesce(avg(finite_or_null(name)).cast("double"), lit(self.default))

    def fitted(self, summaries: dict[str, Any]) -> FillValues:
        return FillValues(summaries, self.suffix)


@dataclass(frozen=True)
class ModeImputer(Step):
    """Impute missing strings with the column's most frequent value, breaking ties by the smallest value."""

    columns: Sequence[str]

    def fit(self, df: DataFrame) -> FillValues:
        counts = (
            melt(df, self.columns, "string", "value")
            .dropna()
            .groupBy("column_name", "value")
            .count()
        )
        modes = dict(
            counts.groupBy("column_name")
            .agg(min_by("value", struct(-col("count"), "value")))
            .collect()
        )
        return FillValues(
            {name: modes.get(name) for name in self.columns}, as_text=True
        )


@dataclass(frozen=True)
class DonorFill(FittedStep):
    """Impute missing values from the nearest neighbours in a persisted donor table."""

    columns: Sequence[str]
    donor_folder: str
    summary: Mapping[str, Any]
    size: int
    exact: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        donors = df.sparkSession.read.parquet(self.donor_folder)
        summary = neighbours.DonorSummary(**self.summary)
        return neighbours.fill_from_donors(
            df, self.columns, donors, summary, self.size, self.exact
        )

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        """Register a UDF that embeds the donors and return expressions that call it.

        The UDF is needed because a SQL function cannot join. See ``neighbours.make_knn_imputer``.
        """
        if not self.exact:
            raise ValueError(
                "A function would not find the same approximate neighbours; publish a view instead"
            )
        spark = SparkSession.active()
        udf_name = unique_name("fill_from_donors")
        summary = neighbours.DonorSummary(**self.summary)
        spark.udf.register(
            udf_name,
            neighbours.make_knn_imputer(
                spark.read.parquet(self.donor_folder), summary, self.size
            ),
        )
        features_expr = f"array({', '.join(_finite_or_null_sql(inputs[name]) for name in self.columns)})"
        return {
            name: f"{udf_name}({features_expr})[{index}]"
            for index, name in enumerate(self.columns)
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name] for name in self.columns}


@dataclass(frozen=True)
class KNNImputer(Step):
    """Impute missing values with the mean of the ``size`` nearest training rows, breaking ties by smallest ``key``.

    The fitted state grows with the data, so it is persisted as a table in ``donor_folder`` or the shared directory.
    With more than two columns, ``exact`` neighbour search is far more expensive than approximate search.
    """

    columns: Sequence[str]
    key: str
    size: int = 5
    donor_folder: str | None = None
    exact: bool = True

    def fit(self, df: DataFrame) -> DonorFill:
        donor_path = self.donor_folder or new_shared_path(df.sparkSession, "donors")
        donors = neighbours.to_donors(df, self.key, self.columns)
        donors.write.parquet(donor_path)
        summary = neighbours.summarize_donors(donors, len(self.columns))
        return DonorFill(
            self.columns, donor_path, asdict(summary), self.size, self.exact
        )


# Scaling


@dataclass(frozen=True)
class Standardize(FittedStep):
    """Standardize each column using its ``(mean, stddev)`` from ``moments``. A stddev of 0 is treated as 1."""

    moments: Mapping[str, Sequence[float | None]]
    suffix: str = ""

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        return {
            name + self.suffix: _rescale_sql(inputs[name], *moments)
            for name, moments in self.moments.items()
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name + self.suffix] for name in self.moments}


def _rescale_sql(expr: str, centre: float | None, scale: float | None) -> str:
    return f"(({_finite_or_null_sql(expr)} - {sql_literal(centre)}) / {sql_literal(scale or 1.0)})"


@dataclass(frozen=True)
class StandardScaler(AggregateStep):
    """Scale to mean 0 and population standard deviation 1."""

    columns: Sequence[str]
    suffix: str = ""

    def summary(self, name: str) -> Column:
        value = finite_or_null(name).cast("double")
        constant_moments = array(F.min(value), lit(0.0))
        return when(
            has_multiple_values(value), array(avg(value), stddev_pop(value))
        ).otherwise(constant_moments)

    def fitted(self, summaries: dict[str, Any]) -> Standardize:
        return Standardize(summaries, self.suffix)


@dataclass(frozen=True)
class QuartileScale(FittedStep):
    """Subtract the median and divide by the interquartile range (IQR). An IQR of 0 is treated as 1."""

    quartiles: Mapping[str, Sequence[float | None]]
    suffix: str = ""

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        return {
            name
            + self.suffix: _rescale_sql(
                inputs[name], median, None if median is None else upper - lower
            )
            for name, (lower, median, upper) in self.quartiles.items()
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name + self.suffix] for name in self.quartiles}


@dataclass(frozen=True)
class RobustScaler(Step):
    """Scale by the median and interquartile range.

    Quartiles are exact by default. If ``rank_error`` is set, they come from a single-pass sketch with at most that
    relative rank error.
    """

    columns: Sequence[str]
    suffix: str = ""
    rank_error: float | None = None

    def fit(self, df: DataFrame) -> QuartileScale:
        if self.rank_error:
            probabilities = list(_QUARTILES.values())
            accuracy = round(1 / self.rank_error)
            sketches = [
                percentile_approx(
                    finite_or_null(name).cast("double"), probabilities, accuracy
                )
                for name in self.columns
            ]
            quartiles = dict(zip(self.columns, df.agg(*sketches).first()))
        else:
            stats_df = summarize_distribution(
                melt(df, self.columns, "double", "value"),
                "value",
                _QUARTILES,
                by=["column_name"],
            )
            quartiles = dict(
                stats_df.select("column_name", array(*_QUARTILES)).collect()
            )
        return QuartileScale(
            {name: quartiles.get(name) or [None] * 3 for name in self.columns},
            self.suffix,
        )


@dataclass(frozen=True)
class ClipToRange(FittedStep):
    """Clip values to a range and rescale them to [0, 1]. A zero-width range maps every value to 0."""

    ranges: Mapping[str, Sequence[float | None]]
    suffix: str = ""

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        def build_scale_expr(expr: str, low: float | None, high: float | None) -> str:
            if low is None:
                return "double(NULL)"
            low_sql, high_sql, span_sql = map(
                sql_literal, (low, high, high - low or 1.0)
            )
            clipped = f"least(greatest(double({expr}), {low_sql}), {high_sql})"
            return f"if({_finite_or_null_sql(expr)} IS NULL, NULL, ({clipped} - {low_sql}) / {span_sql})"

        return {
            name + self.suffix: build_scale_expr(inputs[name], *bounds)
            for name, bounds in self.ranges.items()
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name + self.suffix] for name in self.ranges}


@dataclass(frozen=True)
class MinMaxScaler(AggregateStep):
    """Scale to [0, 1] using the minimum and maximum seen during fitting."""

    columns: Sequence[str]
    suffix: str = ""

    def summary(self, name: str) -> Column:
        return array(F.min(finite_or_null(name)), F.max(finite_or_null(name))).cast(
            "array<double>"
        )

    def fitted(self, summaries: dict[str, Any]) -> ClipToRange:
        return ClipToRange(summaries, self.suffix)


# Categorical encoding


@dataclass(frozen=True)
class AsText(FittedStep):
    """Cast numeric columns that represent categories to strings."""

    columns: Sequence[str]

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        return {name: f"string({inputs[name]})" for name in self.columns}

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name] for name in self.columns}


@dataclass(frozen=True)
class Ordinal(FittedStep):
    """Encode each category as its zero-based index in the given order. Unknown values become null."""

    orders: Mapping[str, Sequence[str]]
    suffix: str = "_oe"

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        def build_index_expr(expr: str, order: Sequence[str]) -> str:
            return f"int(nullif(array_position(array({', '.join(map(sql_literal, order))}), {expr}), 0) - 1)"

        return {
            name + self.suffix: build_index_expr(inputs[name], order)
            for name, order in self.orders.items()
        }

    def outputs(self) -> dict[str, list[str]]:
        return {name: [name + self.suffix] for name in self.orders}


@dataclass(frozen=True)
class Flags(FittedStep):
    """One-hot encode categories as 0/1 indicator columns named ``<column>_ohe_<category>``.

    Nulls encode as all zeros, as do unknown values if ``allow_unknown`` is set.
    """

    categories: Mapping[str, Sequence[str]]
    allow_unknown: bool = True

    def _category(self, name: str, expr: str) -> str:
        expr = f"string({expr})"
        categories_sql = ", ".join(map(sql_literal, self.categories[name]))
        if self.allow_unknown or not categories_sql:
            return expr
        error_expr = (
            f"raise_error({sql_literal(f'Unknown value in {name}: ')} || {expr})"
        )
        return f"if({expr} NOT IN ({categories_sql}), {error_expr}, {expr})"

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        exprs = {name: self._category(name, inputs[name]) for name in self.categories}
        return {
            output: f"int({exprs[name]} <=> {sql_literal(value)})"
            for name, outputs in self.outputs().items()
            for output, value in zip(outputs, self.categories[name])
        }

    def as_array(self) -> Column:
        """Return all indicators as one array, ordered by column and then category, using one search per column."""
        array_exprs = ["array()"]
        for name, values in self.categories.items():
            categories_sql = (
                f"cast(array({', '.join(map(sql_literal, values))}) AS array<string>)"
            )
            position = f"int(coalesce(array_position({categories_sql}, {self._category(name, quote_name(name))}), 0))"
            zeros = f"array_repeat(0, {len(values)})"
            array_exprs.append(
                f"slice(concat({zeros}, array(1), {zeros}), {len(values) + 2} - {position}, {len(values)})"
            )
        return F.expr(f"concat({', '.join(array_exprs)})").cast("array<int>")

    def as_vectors(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Add a sparse one-hot vector for each input column, using one hash lookup per column.

        Return the DataFrame and a mapping from each indicator name to the vector column that contains it.
        """
        indicators = {
            name: outputs for name, outputs in self.outputs().items() if outputs
        }
        if not indicators:
            return df, {}
        string_cols, index_cols, vector_cols = (
            [unique_name(label) for _ in indicators]
            for label in ("text", "place", "flags")
        )
        df = df.withColumns(
            {
                string_col: F.expr(self._category(name, quote_name(name)))
                for string_col, name in zip(string_cols, indicators)
            }
        )
        for name, string_col, index_col in zip(indicators, string_cols, index_cols):
            # Null and unknown values get the last index, which the encoder drops.
            df = StringIndexerModel.from_labels(
                list(self.categories[name]), string_col, index_col, "keep"
            ).transform(df)
        df = (
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
            .fit(df)
            .transform(df)
        )
        return df, {
            output: vector_col
            for vector_col, outputs in zip(vector_cols, indicators.values())
            for output in outputs
        }

    def outputs(self) -> dict[str, list[str]]:
        """Map each input column to its indicator column names.

        Names are normalized to lowercase, so categories that differ only in case or punctuation get a numeric suffix.
        """
        outputs = {column: [] for column in self.categories}
        used_names = set()
        for column, values in self.categories.items():
            for index, value in enumerate(values):
                name = re.sub(r"[^a-z0-9]+", "_", f"{column}_ohe_{value}".lower())
                while name in used_names:
                    name = f"{name}_{index}"
                used_names.add(name)
                outputs[column].append(name)
        return outputs


@dataclass(frozen=True)
class OneHot(AggregateStep):
    """Learn each column's categories, sorted by code point. Like its output, the fitted state grows with cardinality."""

    columns: Sequence[str]
    allow_unknown: bool = True

    def summary(self, name: str) -> Column:
        return sort_array(collect_set(as_column(name).cast("string")))

    def fitted(self, summaries: dict[str, Any]) -> Flags:
        return Flags(summaries, self.allow_unknown)


# Binning


@dataclass(frozen=True)
class Buckets(FittedStep):
    """Replace a column with ``<column>_bucket``, the label of the first inclusive upper bound, else ``default``."""

    column: str
    bounds: Sequence[float]
    labels: Sequence[str]
    default: str | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        return super().transform(df).drop(self.column)

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        if (
            not self.bounds
            or len(self.bounds) != len(self.labels)
            or list(self.bounds) != sorted(self.bounds)
        ):
            raise ValueError("Give ascending bounds and one label for each")
        cases = zip(map(sql_literal, self.bounds), map(sql_literal, self.labels))
        when_clauses = " ".join(
            f"WHEN {inputs[self.column]} <= {bound} THEN {label}"
            for bound, label in cases
        )
        return {
            f"{self.column}_bucket": f"CASE {when_clauses} ELSE {sql_literal(self.default)} END"
        }

    def outputs(self) -> dict[str, list[str]]:
        return {self.column: [f"{self.column}_bucket"]}


@dataclass(frozen=True)
class Bands(FittedStep):
    """Replace an integer column with ``<column>_bucket``: 'NEVER' if <= 0, '1-1', then ``width``-wide bins to ``high``.

    Bins are computed arithmetically rather than looked up, since the number of bins between 1 and the values is
    unbounded.
    """

    column: str
    width: int
    high: int

    def transform(self, df: DataFrame) -> DataFrame:
        return super().transform(df).drop(self.column)

    def expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        value = inputs[self.column]
        bin_start = f"({value} - pmod({value} - 2, {self.width}))"
        bin_label = f"concat_ws('-', {bin_start}, {bin_start} + least({self.width - 1}, {self.high} - {bin_start}))"
        when_clauses = f"WHEN {value} <= 0 THEN 'NEVER' WHEN {value} = 1 THEN '1-1' WHEN {value} <= {self.high} THEN {bin_label}"
        return {f"{self.column}_bucket": f"CASE {when_clauses} END"}

    def outputs(self) -> dict[str, list[str]]:
        return {self.column: [f"{self.column}_bucket"]}


@dataclass(frozen=True)
class EqualWidthBinner(Step):
    """Divide a column's range into approximately ``count`` equal-width bins."""

    column: str
    count: int = 20

    def reads(self) -> Sequence[str]:
        return [self.column]

    def fit(self, df: DataFrame) -> Bands:
        low, high = (
            value or 0
            for value in df.agg(F.min(self.column), F.max(self.column)).first()
        )
        return Bands(self.column, max(1, round(Fraction(high - low, self.count))), high)
