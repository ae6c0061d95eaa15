"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from emberline.llm.frames import checkpoint_to_storage, with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has the integer columns ``left`` and ``right``. The number of iterations is logarithmic in the size
    of the largest component, and the edges of a high-degree node are never collected into a single task.
    """
    oriented_edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = checkpoint_to_storage(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_to_storage(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", col("root").alias("other")).union(
        edges.select("root", "node")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], F.min("other").alias("least")
    ).filter("other > node")
    return neighbors.select(
        col("other").alias("node"), least("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    neighbors = with_group_aggregates(edges, ["node"], F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbors.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a forest with the same components. Tasks use this to cut shuffle volume."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[roots[non_roots]], nodes[non_roots]
