"""Data profiling. Each profile covers all its columns in a single aggregation instead of one query per column."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    row_number,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from emberline.functions.columns import as_column
from emberline.functions.numeric import (
    equal_width_bin,
    finite_or_null,
    pearson_corr,
    percent,
)


class ColumnRoles(NamedTuple):
    categorical: list[str]
    numeric: list[str]


def infer_column_roles(df: DataFrame, exclude: Sequence[str] = ()) -> ColumnRoles:
    """Return the categorical (string) and numeric column names in schema order."""
    fields = [field for field in df.schema if field.name not in exclude]
    return ColumnRoles(
        categorical=[
            field.name for field in fields if isinstance(field.dataType, StringType)
        ],
        numeric=[
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ],
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    value_name: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per cell, including nulls, with its ``column_name`` and its value cast to ``data_type``."""
    value_columns = [as_column(name).cast(data_type).alias(name) for name in columns]
    return df.unpivot(list(id_columns), value_columns, "column_name", value_name)


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence[Any],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Pivot to one row per group, with a ``<value>_<name>`` column for each listed value of ``column`` and aggregate.

    Rows with unlisted values are not aggregated, but their group still appears. Listing the values explicitly keeps
    the schema independent of the data and avoids an extra pass.
    """
    keyed_df = df.withColumn(
        "_listed", when(as_column(column).isin(*values), as_column(column))
    )
    wide_df = (
        keyed_df.groupBy(*map(as_column, by))
        .pivot("_listed", list(values))
        .agg(*aggregates.values())
    )
    return wide_df.toDF(
        *by, *(f"{value}_{name}" for value in values for name in aggregates)
    )


def describe(df: DataFrame, label: str | None = None) -> DataFrame:
    """Return each column's kind, non-null and null counts, mean, sample standard deviation, and min/max as strings."""
    roles = infer_column_roles(df)

    def profile_column(name: str) -> Column:
        column = as_column(name)
        is_numeric = name in roles.numeric
        null_double = lit(None).cast("double")
        return struct(
            lit(name).alias("column_name"),
            lit(
                "label" if name == label else "numeric" if is_numeric else "categorical"
            ).alias("kind"),
            count(column).alias("filled_count"),
            (count("*") - count(column)).alias("null_count"),
            (avg(column).cast("double") if is_numeric else null_double).alias("mean"),
            (stddev_samp(column) if is_numeric else null_double).alias("stddev"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("profiles")).select(
        inline("profiles")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for every column."""
    counts = df.agg(
        *[count_if(as_column(name).isNull()).alias(name) for name in df.columns]
    )
    return melt(counts, df.columns, "bigint", "null_count")


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and percentage per column and ``category`` (including null), and each column's distinct count."""
    counts = (
        melt(df, columns, "string", "category")
        .groupBy("column_name", "category")
        .count()
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("total"), count("category").alias("distinct")
    )
    # Safe to broadcast: one row per profiled column, regardless of cardinality.
    return counts.join(broadcast(totals), "column_name").select(
        "column_name",
        "category",
        col("count").alias("row_count"),
        percent("count", "total").alias("share_pct"),
        col("distinct").alias("distinct_count"),
    )


def crosstab(
    df: DataFrame, by: Sequence[str], column: str, values: Mapping[str, Any]
) -> DataFrame:
    """Return each group's ``row_count`` and a ``count_<name>`` of the rows where ``column`` equals each named value."""
    value_counts = [
        count_if(col(column).eqNullSafe(value)).alias(f"count_{name}")
        for name, value in values.items()
    ]
    return df.groupBy(*by).agg(count("*").alias("row_count"), *value_counts)


def target_rates(
    df: DataFrame, columns: Sequence[str], label: str, classes: Mapping[str, Any]
) -> DataFrame:
    """Cross-tabulate each column against the label and add ``pct_<name>``, which is null for unobserved combinations."""
    counts = crosstab(
        melt(df, columns, "string", "category", [label]),
        ["column_name", "category"],
        label,
        classes,
    )
    return counts.withColumns(
        {
            f"pct_{name}": percent(nullifzero(f"count_{name}"), "row_count")
            for name in classes
        }
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank in ``place``. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def most_frequent_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values with their exact ``row_count``. Ties sort by ascending value, nulls last."""
    counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return top_n_rows(counts, [desc("row_count"), asc_nulls_last(column)], n)


def finite_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's minimum and maximum finite value, or ``(None, None)`` if it has none."""
    values = [finite_or_null(name).cast("double") for name in columns]
    bounds = df.agg(
        array(*[array(F.min(value), F.max(value)) for value in values])
    ).first()[0]
    return {name: tuple(pair) for name, pair in zip(columns, bounds)}


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count each column's finite values in equal-width bins over its full range, including empty bins."""
    ranges = finite_ranges(df, columns)
    binned = df.select(
        *[equal_width_bin(name, *ranges[name], bins).alias(name) for name in columns]
    )
    counts = (
        melt(binned, columns, "int", "bin_no").groupBy("column_name", "bin_no").count()
    )
    bin_no = col("id").cast("int")
    edges = [
        struct(
            lit(name).alias("column_name"),
            bin_no.alias("bin_no"),
            (lit(low) + bin_no * (lit(high) - lit(low)) / bins)
            .cast("double")
            .alias("lower_edge"),
        )
        for name, (low, high) in ranges.items()
    ]
    all_bins = (
        df.sparkSession.range(bins, numPartitions=1)
        .select(inline(array(*edges)))
        .dropna()
    )
    # Safe to broadcast: at most one row per column and bin.
    return all_bins.join(broadcast(counts), ["column_name", "bin_no"], "left").select(
        col("column_name").alias("measure"),
        "bin_no",
        "lower_edge",
        zeroifnull("count").alias("value_count"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and Pearson correlation for each ordered column pair, over rows where both are non-null."""
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    values = array(*[as_column(name).cast("double") for name in columns])
    index_pairs = expr(
        f"array({', '.join(f'struct({i} AS i, {j} AS j)' for i, j in pairs)})"
    )
    x, y = get("values", "i"), get("values", "j")
    upper_triangle = (
        df.select(values.alias("values"))
        .select("values", inline(index_pairs))
        .groupBy("i", "j")
        .agg(count(x + y).alias("pair_count"), pearson_corr(x, y).alias("correlation"))
    )
    a = get(lit(list(columns)), "i")
    b = get(lit(list(columns)), "j")
    orderings = [
        struct(first.alias("column_a"), second.alias("column_b"))
        for first, second in ((a, b), (b, a))
    ]
    return upper_triangle.select(
        inline(array_distinct(array(*orderings))), "pair_count", "correlation"
    )
