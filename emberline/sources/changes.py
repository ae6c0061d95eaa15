"""UPDATE and DELETE, implemented as full table rewrites. An interrupted operation leaves the table unchanged.

A condition may also reference the columns of a ``source`` DataFrame, which is joined to the table on the keys ``on``.
The source's non-key column names must differ from the table's. Rows whose condition is null are left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from emberline.functions.columns import all_not_null, as_column
from emberline.operators.joins import is_small, join_materialized
from emberline.session import materialize, unique_name
from emberline.sources.tables import new_table_path, set_table_location, replace_table


@dataclass(frozen=True)
class DeleteResult:
    rows_before: int
    rows_after: int

    @property
    def rows_deleted(self) -> int:
        return self.rows_before - self.rows_after


def update_table(
    spark: SparkSession,
    table: str,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    *,
    source: DataFrame | None = None,
    on: Sequence[str] = (),
) -> int:
    """Update the matching rows and return their count. All assignments are evaluated against the original values.

    Raises ``ValueError`` if multiple source rows match one target row, because the result would be nondeterministic.
    """
    target_df = joined_df = spark.table(table)
    if unknown_columns := sorted(set(assignments) - set(target_df.columns)):
        raise ValueError(f"{table} has no columns {unknown_columns}")
    is_match = lit(True) if condition is None else condition
    if source is not None:
        source = _materialize_keyed_source(source, on)
        duplicate_keys = source.groupBy(*on).count().filter(col("count") > 1)
        if (
            not duplicate_keys.isEmpty()
            and not duplicate_keys.join(
                target_df.select(*on).distinct(), list(on)
            ).isEmpty()
        ):
            raise ValueError(f"The source matches a row of {table} more than once")
        joined_df = join_materialized(
            target_df, [source.withColumn("_found", lit(True))], on
        )
        is_match = col("_found") & is_match

    # Without a shuffle, this check is cheap: it stops at the first match and reads only the condition's columns.
    if (source is None or is_small(source)) and joined_df.filter(is_match).isEmpty():
        return 0
    updated_columns = {
        name: when(is_match, value.cast(target_df.schema[name].dataType)).otherwise(
            as_column(name)
        )
        for name, value in assignments.items()
    }
    # Write a flag column that is not in the table schema, so updated rows can be counted without rerunning the join.
    folder = new_table_path(spark, table)
    flag_col = unique_name("updated")
    flagged_df = joined_df.withColumns({**updated_columns, flag_col: is_match}).select(
        *map(as_column, target_df.columns), flag_col
    )
    flagged_df.write.parquet(folder)
    updated_count = (
        spark.read.schema(flagged_df.schema).parquet(folder).filter(flag_col).count()
    )
    if updated_count:
        set_table_location(spark, table, folder, target_df.schema)
    return updated_count


def delete_rows(
    spark: SparkSession,
    table: str,
    condition: Column | None = None,
    *,
    source: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DeleteResult:
    """Delete the matching rows, or all rows if neither a condition nor a source is given."""
    target_df = spark.table(table)
    is_match = lit(True) if condition is None else condition
    if source is None:
        remaining_df = target_df.filter(~is_match.eqNullSafe(True))
    else:
        remaining_df = join_materialized(
            target_df,
            [_materialize_keyed_source(source, on)],
            on,
            "left_anti",
            is_match,
        )
    return DeleteResult(target_df.count(), replace_table(remaining_df, table).count())


def _materialize_keyed_source(source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Materialize the source rows with non-null join keys, so the join strategy can be chosen by their size."""
    if not on:
        raise ValueError("Name the columns on which the source matches the table")
    return materialize(source.filter(all_not_null(*on)))
