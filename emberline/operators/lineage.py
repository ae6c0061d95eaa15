"""Walking a graph of ``source`` to ``target`` edges from many starting objects at once.

The walks go upstream, from target to source. Pass ``reverse(edges)`` to go downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from emberline.operators.joins import join_materialized, tiled_join
from emberline.session import checkpoint_dataframe, materialize

# A small frontier takes several hops between checkpoints, which saves jobs. A large one is checked against the known
# pairs after every hop, because following a cycle would repeat a lot of work.
_SMALL_FRONTIER = 50_000
_FIRST_HOPS = 2
_MOST_HOPS = 8


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def _multi_source_bfs(
    edges: DataFrame, starts: DataFrame, max_distance: int | None
) -> DataFrame:
    """Breadth-first search: ``start``, ``node`` and the fewest edges between them, the start itself at 0.

    Starts travel in teams of 64, as the bits of one number (Then et al., "The more the merrier", 2014). Ancestry that
    a team shares, such as everything behind a hub, is therefore walked once and not once per start.
    """
    numbered = (
        starts.select("start")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    roster = checkpoint_dataframe(
        numbered.selectExpr(
            "start", "id DIV 64 AS team", "shiftleft(1L, int(id % 64)) AS bit"
        )
    )
    steps = edges.selectExpr("target AS node", "source")

    frontier = roster.selectExpr(
        "team", "start AS node", "bit AS bits", "0 AS distance"
    )
    levels = [frontier]
    distance = 0
    hops = _FIRST_HOPS
    while distance != max_distance:
        settled, found = distance, []
        while len(found) < hops and distance != max_distance:
            distance += 1
            # A large frontier can bring many teams to one hub. Their pairs are then made in tiles.
            arrivals = (
                tiled_join(frontier, steps, ["node"])
                if hops == 1
                else frontier.join(steps, "node")
            )
            arrivals = arrivals.selectExpr("team", "source AS node", "bits")
            frontier = arrivals.groupBy("team", "node").agg(
                bit_or("bits").alias("bits")
            )
            found.append(frontier.withColumn("distance", lit(distance)))
        new = reduce(DataFrame.union, found)
        known = reduce(DataFrame.union, levels)
        if settled:
            # Earlier levels are only scanned for the nodes just reached. They are never sorted or written again.
            new = materialize(new)
            known = join_materialized(
                known, [new.select("team", "node")], ["team", "node"], "left_semi"
            )
        levels.append(
            materialize(
                _keep_first_visits(known.union(new)).filter(col("distance") > settled)
            )
        )
        frontier = levels[-1].filter(col("distance") == distance)
        if distance == max_distance or not (size := frontier.count()):
            break
        hops = min(2 * hops, _MOST_HOPS) if size <= _SMALL_FRONTIER else 1
    reached = reduce(DataFrame.union, levels)
    return (
        reached.join(roster, "team")
        .filter("bits & bit != 0")
        .select("start", "node", "distance")
    )


def _keep_first_visits(arrivals: DataFrame) -> DataFrame:
    """Clear the bits of starts that have reached a node by a shorter way."""
    shorter = (
        Window.partitionBy("node", "team")
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known = zeroifnull(bit_or("bits").over(shorter))
    return arrivals.withColumn(
        "bits", col("bits").bitwiseAND(bitwise_not(known))
    ).filter("bits != 0")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.select("source", "target").dropna().distinct())


def find_ancestors(
    edges: DataFrame, starts: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Every other ``node`` from which edges lead to a ``start``, with the fewest edges as ``distance``."""
    return _multi_source_bfs(_distinct_edges(edges), starts, max_distance).filter(
        col("distance") > 0
    )


def find_reachable(
    edges: DataFrame, starts: DataFrame, direction: str, max_distance: int | None = None
) -> DataFrame:
    """The ``ancestors`` of each start if ``direction`` is 'upstream', and all that it leads to if 'downstream'."""
    if direction not in ("upstream", "downstream"):
        raise ValueError(
            f"The direction must be 'upstream' or 'downstream', not {direction!r}"
        )
    return find_ancestors(
        edges if direction == "upstream" else reverse_edges(edges), starts, max_distance
    )


def find_upstream_edges(
    edges: DataFrame, starts: DataFrame, max_distance: int
) -> DataFrame:
    """The edges within ``max_distance`` of each ``start``. An edge that ends at the start has distance 1."""
    if max_distance < 1:
        raise ValueError("The greatest distance must be at least 1")
    edges = _distinct_edges(edges)
    targets = _multi_source_bfs(edges, starts, max_distance - 1).withColumnRenamed(
        "node", "target"
    )
    found = tiled_join(targets, edges, ["target"])
    return found.select(
        "start", "source", "target", (col("distance") + 1).alias("distance")
    )
