"""Upstream model lineage and downstream table impact. Objects are matched by exact, fully qualified name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from emberline.functions.columns import all_not_null
from emberline.operators.joins import lookup_join
from emberline.operators.lineage import (
    find_ancestors,
    find_reachable,
    find_upstream_edges,
)
from emberline.sources.parquet import read_table


def _read_edges_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    endpoint_cols = [
        f"{endpoint}_object.{field}"
        for field in ("name", "domain")
        for endpoint in ("source", "target")
    ]
    edges_df = read_table(spark, data_dir, "lineage_edges").select(*endpoint_cols)
    valid_edges_df = edges_df.toDF(
        "source", "target", "source_domain", "target_domain"
    ).filter(all_not_null("source", "target"))
    return valid_edges_df, valid_edges_df.filter(
        col("target_domain") == "MODEL"
    ).select(col("target").alias("start"))


def lineage_upstream_trace(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Return the edges up to ``max_distance`` hops upstream of each model, with unqualified object names as labels."""
    return find_upstream_edges(
        *_read_edges_and_models(spark, data_dir), max_distance
    ).select(
        col("start").alias("model_name"),
        col("source").alias("source_name"),
        col("target").alias("target_name"),
        "distance",
        *[
            get(split(endpoint, r"\."), 2).alias(f"{endpoint}_label")
            for endpoint in ("source", "target")
        ],
    )


def lineage_full_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's direct and transitive dependencies with their shortest-path distance."""
    return find_ancestors(*_read_edges_and_models(spark, data_dir)).toDF(
        "model_name", "ancestor_name", "distance"
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all objects downstream of each source table, at any depth, and flag those that are models.

    A source table has no incoming edges other than self-loops.
    """
    edges_df, models_df = _read_edges_and_models(spark, data_dir)
    tables_df = (
        edges_df.filter(col("source_domain") == "TABLE")
        .select(col("source").alias("start"))
        .distinct()
    )
    targets_df = (
        edges_df.filter("source != target")
        .select(col("target").alias("start"))
        .distinct()
    )
    affected_df = find_reachable(
        edges_df, tables_df.join(targets_df, "start", "left_anti"), "downstream"
    )
    flagged_df = lookup_join(
        affected_df,
        models_df.distinct().selectExpr("start AS node", "true AS is_model"),
        ["node"],
    )
    return flagged_df.fillna({"is_model": False}).toDF(
        "table_name", "affected_name", "distance", "is_model"
    )
