import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from emberline.operators import joins, lineage
from emberline.session import materialize, setting
from tests.support import assert_rows, get_physical_plan, disable_broadcast_joins


@pytest.mark.parametrize(
    ("data_type", "shift", "radius"),
    [("bigint", 0, 5), ("bigint", -(2**60), 2.5), ("double", 0.25, 2.5)],
)
def test_radius_join_matches_brute_force(spark, data_type, shift, radius):
    randint = random.Random(2).randint
    points = [
        (n, shift + randint(-12, 12), shift + randint(-12, 12)) for n in range(150)
    ]
    points_df = spark.createDataFrame(
        [*points, (-1, None, shift)], f"a int, ax {data_type}, ay {data_type}"
    )
    pairs_df = joins.radius_join(
        points_df, points_df.toDF("b", "bx", "by"), ("ax", "ay"), ("bx", "by"), radius
    )
    distances = [
        (a, b, math.hypot(ax - bx, ay - by))
        for a, ax, ay in points
        for b, bx, by in points
    ]
    assert_rows(
        pairs_df.select("a", "b", "distance"),
        [pair for pair in distances if pair[2] < radius],
    )


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df = spark.range(400).select(
        col("id").alias("a"), greatest(col("id"), lit(300)).alias("k")
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.tiled_join(left_df, right_df, ["k"], tile_rows=40)
    assert_rows(joined_df, left_df.join(right_df, "k"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300 * 300 / 3
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_broadcasts_small_table_or_salts_hot_keys(spark, how):
    join_key = when(col("id") % 4 < 2, 0).when(col("id") % 4 == 2, col("id"))
    skewed_df = spark.range(20_000, numPartitions=1).select(join_key.alias("k"), "id")
    lookup_df = spark.range(0, 20_000, 3).selectExpr("int(id) AS k", "-id AS v")
    expected = skewed_df.join(lookup_df, "k", how).collect()
    broadcast_join_df = joins.lookup_join(skewed_df, lookup_df, ["k"], how)
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_join_df)
    assert_rows(broadcast_join_df, expected)

    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        salted_join_df = joins.lookup_join(skewed_df, lookup_df, ["k"], how)
        assert_rows(salted_join_df, expected)
        assert (
            salted_join_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < len(expected) / 3
        )


def test_streaming_join_salts_hot_keys_detected_in_history(spark, tmp_path):
    history_df = materialize(
        spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id) AS k", "id"),
        f"{tmp_path}/in",
    )
    lookup_df = materialize(spark.range(0, 20_000, 3).selectExpr("id AS k", "-id AS v"))
    stream_df = spark.readStream.schema(history_df.schema).parquet(f"{tmp_path}/in")
    with disable_broadcast_joins(spark):
        joined_df = joins.join_materialized(
            stream_df, [lookup_df], ["k"], history=history_df
        ).withColumn("task", spark_partition_id())
        writer = joined_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            writer.start(f"{tmp_path}/out").awaitTermination()
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows(result_df.drop("task"), history_df.join(lookup_df, "k", "left"))
    assert result_df.groupBy("task").count().agg(F.max("count")).first()[0] < 20_000 / 3


@pytest.mark.parametrize("value", ["text", "array(struct(text))", "map(1, text)"])
def test_broadcast_size_check_accounts_for_long_repeated_strings(spark, value):
    def make_lookup_df(num_rows):
        texts_df = spark.range(num_rows).selectExpr(
            "repeat('x', 2000 + id % 3) AS text"
        )
        return materialize(texts_df.selectExpr(f"{value} AS v"))

    assert joins.is_small(make_lookup_df(10_000)) and not joins.is_small(
        make_lookup_df(100_000)
    )


def test_interval_join_matches_brute_force(spark):
    choice = random.Random(3).choice
    events = [
        (n, choice([1, 2, 3, None]), choice([*range(-30, 60), None, 2**31 - 1]))
        for n in range(400)
    ]
    interval_starts = [
        (1, 10),
        (1, 10),
        (1, 14),
        (1, -20),
        (2, 0),
        (2, 2**31 - 3),
        (2, None),
        (None, 5),
    ]
    input_dfs = spark.createDataFrame(
        events, "id int, k int, day int"
    ), spark.createDataFrame(interval_starts, "k int, day int")
    expected = [
        (event_id, event_key, day, interval_key, start)
        for event_id, event_key, day in events
        for interval_key, start in interval_starts
        if None not in (event_key, day, start)
        and event_key == interval_key
        and start <= day < start + 14
    ]
    joined_df = joins.interval_join(*input_dfs, "k", "day", "day", 14, ("_a", "_b"))
    assert joined_df.columns == ["id", "k_a", "day_a", "k_b", "day_b"]
    assert_rows(joined_df, expected)
    matched_ids = {row[0] for row in expected}
    assert_rows(
        joins.flag_events_in_intervals(*input_dfs, "k", "day", "day", 14, "hit"),
        [(*row, row[0] in matched_ids) for row in events],
    )


def _shortest_path_lengths(edges, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for source in [
            source
            for source, target in edges
            if target == node and source not in distances
        ]:
            distances[source] = distances[node] + 1
            queue.append(source)
    return distances


def test_lineage_matches_in_memory_bfs(spark, monkeypatch):
    randrange = random.Random(4).randrange
    chain_edges = [(n + 1, n) for n in range(100, 170)]
    edges = [
        *((randrange(40), randrange(40)) for _ in range(60)),
        *chain_edges,
        (100, 170),
        (150, 120),
        (165, 140),
        (125, 105),
        (100, 0),
        (5, 5),
        (5, 5),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (None, 0), (0, None)], "source int, target int"
    )
    start_nodes = [*range(40), *range(110, 171), *range(900, 950)]
    starts_df = spark.createDataFrame(
        [(start,) for start in [*start_nodes, 0]], "start int"
    )
    reachable = [
        (start, node, hops)
        for start in start_nodes
        for node, hops in _shortest_path_lengths(edges, start).items()
    ]

    assert_rows(
        lineage.find_ancestors(edges_df, starts_df),
        [row for row in reachable if row[2] > 0],
    )
    assert_rows(
        lineage.find_ancestors(edges_df, starts_df, 6),
        [row for row in reachable if 0 < row[2] <= 6],
    )
    expected_edges = [
        (start, source, target, hops + 1)
        for start, node, hops in reachable
        for source, target in set(edges)
        if target == node and hops < 2
    ]
    assert_rows(lineage.find_upstream_edges(edges_df, starts_df, 2), expected_edges)
    assert_rows(
        lineage.find_ancestors(
            lineage.reverse_edges(edges_df), starts_df.filter("start = 130"), 1
        ),
        [(130, 129, 1)],
    )
    monkeypatch.setattr(lineage, "_SMALL_FRONTIER", 0)
    assert_rows(
        lineage.find_ancestors(edges_df, starts_df, 3),
        [row for row in reachable if 0 < row[2] <= 3],
    )
