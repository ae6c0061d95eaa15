"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

A k-means tree is fitted on a bounded sample and every vector is assigned to a leaf. A sample of the queries is answered
by brute force, and the number of leaves probed per query is increased until that sample reaches the target recall.
Adjacent leaves are grouped into *shards* of bounded size, and an oversized leaf is split across several. A query is
shuffled once to each shard it probes. Hot shards are replicated, and their queries split across the replicas (*lanes*).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from emberline.llm import arrays
from emberline.llm.frames import bounded_sample, checkpoint_to_storage
from emberline.llm.kmeans_tree import KMeansTree
from emberline.session import ship_library

log = logging.getLogger(__name__)

_LEAVES_PER_SQRT_ROWS = 4
_MIN_SAMPLES_PER_LEAF = 8
# Size budget, in values, for a shard, a lane's queries or a score matrix.
_TILE_VALUES = 1 << 21
_SHARDS_PER_CORE = 4
_QUERY_BATCH_SIZE = 64
_PROBE_GROWTH_FACTOR = 1.1
_RESULT_SCHEMA = pa.schema(
    {
        "query_row": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_PROBE_DDL = "vec_id long, embedding array<double>, row long, shard long, lane long, leaves array<int>"
_RESULT_DDL = "query_row long, query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, the measured recall, and the fraction of queries probing each shard."""

    visits: int
    recall: float
    shard_shares: np.ndarray


class VectorIndex:
    """An index over all rows of ``vec_id`` and ``embedding``. The tree is fitted on at most ``sample_rows`` of them.

    A vector or query is ignored if its id is null or its embedding is null, empty, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows are indexed separately.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        sample_rows: int = 65_536,
        seed: int = 0,
    ) -> None:
        self._spark = vectors.sparkSession
        ship_library(self._spark)
        valid_df = _filter_valid_vectors(vectors)
        self.rows, self._width = valid_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        if not self.rows:
            return
        width = self._width
        sample = _to_matrix(
            bounded_sample(valid_df, ["vec_id"], sample_rows, self.rows).toArrow()[
                "embedding"
            ],
            width,
        )
        leaf_size = max(
            int(len(sample) / math.sqrt(self.rows) / _LEAVES_PER_SQRT_ROWS),
            _MIN_SAMPLES_PER_LEAF,
        )
        self._tree = tree = KMeansTree(sample, branching, leaf_size, seed)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(embeddings, width)))

        leaf = arrow_udf(assign_leaves, "int")("embedding")
        self._table = checkpoint_to_storage(
            valid_df.withColumns({"leaf": leaf, "row": monotonically_increasing_id()})
        )
        counts = self._table.groupBy("leaf").count().toArrow()
        leaf_sizes = np.bincount(
            counts["leaf"].to_numpy(), counts["count"].to_numpy(), tree.leaves
        ).astype(np.int64)
        target_shard_rows = self.rows // (
            _SHARDS_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        self._layout = _ShardLayout(
            leaf_sizes, min(_TILE_VALUES // width, max(target_shard_rows, 256))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        calibration_queries: int = 400,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` vectors found for each query row.

        The score is the exact inner product in double precision, and ties go to the smaller id. Vectors with the
        query's own id are excluded. If there are fewer than ``k`` others, all are returned.
        """
        query_df = checkpoint_to_storage(
            _filter_valid_vectors(queries).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        num_queries = query_df.count()
        candidates_df = self._spark.createDataFrame([], _RESULT_DDL)
        if self.rows and num_queries:
            sample = bounded_sample(
                query_df, ["vec_id"], calibration_queries, num_queries
            ).toArrow()
            candidates_df = self._visit(
                query_df, num_queries, k, self.calibrate(sample, k, recall)
            )
        return _top_k(candidates_df, k).select("query_id", "rank", "vec_id", "score")

    def calibrate(self, sample: pa.Table, k: int, recall: float) -> Calibration:
        """Increase the probe count until the recall on ``sample`` is two standard errors above the target."""
        tree, layout = self._tree, self._layout
        exact = _top_k(
            self._table.mapInArrow(
                partial(_brute_force_search, sample, self._width, k), _RESULT_DDL
            ),
            k,
        ).toArrow()
        probe_orders = [
            np.fromiter(tree.best_bins(query), np.int32)
            for query in _to_matrix(sample["embedding"], self._width)
        ]
        sorter = np.argsort(sample["row"].to_numpy())
        query_idx = sorter[
            np.searchsorted(
                sample["row"].to_numpy(), exact["query_row"].to_numpy(), sorter=sorter
            )
        ]
        probe_ranks = np.argsort(probe_orders, axis=1)[
            query_idx, exact["leaf"].to_numpy()
        ]
        num_neighbours = np.maximum(np.bincount(query_idx, minlength=len(sample)), 1)

        num_probes = 1
        while True:
            recalls = (
                1
                - np.bincount(query_idx, probe_ranks >= num_probes, len(sample))
                / num_neighbours
            )
            if (
                num_probes >= tree.leaves
                or recalls.mean() - 2 * recalls.std() / math.sqrt(len(sample)) >= recall
            ):
                break
            num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
        log.info(
            "Visiting %d of %d leaves gives a recall of %.3f",
            num_probes,
            tree.leaves,
            recalls.mean(),
        )
        probed_shards = np.concatenate(
            [
                np.unique(layout.shards_of(order[:num_probes])[0])
                for order in probe_orders
            ]
        )
        return Calibration(
            num_probes,
            recalls.mean(),
            (np.bincount(probed_shards, minlength=layout.shards) + 1) / len(sample),
        )

    def _visit(
        self, query_df: DataFrame, num_queries: int, k: int, calibration: Calibration
    ) -> DataFrame:
        layout, width = self._layout, self._width
        lanes = np.ceil(
            calibration.shard_shares * num_queries * width / _TILE_VALUES
        ).astype(np.int64)
        route = partial(
            _route_queries, self._tree, layout, lanes, calibration.visits, k
        )
        probes_df = query_df.mapInArrow(route, _PROBE_DDL)

        # Both lookup tables are small enough to broadcast: one row per leaf, and one row per full shard.
        leaf_shards = pa.table(
            {
                "leaf": np.arange(len(layout.sizes)),
                "first": layout.first,
                "spread": layout.spread,
            }
        )
        shard_lanes = pa.table({"shard": np.arange(layout.shards), "lanes": lanes})
        index_df = self._table.join(
            broadcast(self._spark.createDataFrame(leaf_shards)), "leaf"
        )
        index_df = index_df.withColumn(
            "shard", col("first") + pmod(xxhash64("row"), "spread")
        )
        index_df = index_df.join(
            broadcast(self._spark.createDataFrame(shard_lanes)), "shard"
        )
        lane = explode(sequence(lit(0), col("lanes") - 1))
        index_df = index_df.select(
            "vec_id", "embedding", "leaf", "shard", lane.alias("lane")
        )

        def scan(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _scan_top_k(queries, vectors, width, k)

        return (
            probes_df.groupBy("shard", "lane")
            .cogroup(index_df.groupBy("shard", "lane"))
            .applyInArrow(scan, _RESULT_DDL)
        )


class _ShardLayout:
    """Maps leaves to shards: leaf ``i`` has ``sizes[i]`` rows in ``spread[i]`` shards starting at ``first[i]``."""

    def __init__(self, sizes: np.ndarray, shard_rows: int) -> None:
        self.sizes = sizes
        self.first = arrays.lengths_to_offsets(sizes)[:-1] // shard_rows
        self.spread = np.maximum(sizes // shard_rows, sizes > 0)
        self.shards = int((self.first + self.spread).max())

    def shards_of(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (shard, leaf) pairs for ``leaves`` as two parallel arrays."""
        return arrays.ranges(self.first[leaves], self.spread[leaves]), np.repeat(
            leaves, self.spread[leaves]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # NaN sorts above infinity, and null below every number.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    return df.filter(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Truncated components would only be multiplied by zero."""
    values, offsets = arrays.flatten(embeddings)
    if np.all(np.diff(offsets) == width):
        return values.reshape(-1, width)
    matrix = np.zeros((len(embeddings), width))
    columns = arrays.ranges(0, np.diff(offsets))
    matrix[
        arrays.offsets_to_row_indices(offsets)[columns < width],
        columns[columns < width],
    ] = values[columns < width]
    return matrix


def _route_queries(
    tree: KMeansTree,
    layout: _ShardLayout,
    lanes: np.ndarray,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, probing more than ``visits`` leaves if needed to get enough candidates."""
    sizes, width = layout.sizes.tolist(), tree.width

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, num_candidates = [], 0
        for leaf in tree.best_bins(query):
            leaves.append(leaf)
            num_candidates += sizes[leaf]
            if len(leaves) >= visits and num_candidates > 2 * k:
                break
        return leaves

    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            routes = [
                layout.shards_of(np.sort(select_leaves(query)))
                for query in _to_matrix(queries["embedding"], width)
            ]
            shards, leaves = map(np.concatenate, zip(*routes))
            query_idx = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets([len(route[0]) for route in routes])
            )
            run_starts = np.flatnonzero(
                arrays.run_start_mask(shards) | arrays.run_start_mask(query_idx)
            )
            rows = queries.take(query_idx[run_starts])
            shard = shards[run_starts]
            lane = arrays.hash_to_bucket(
                arrays.mix64(rows["row"].to_numpy()), lanes[shard]
            )
            new_cols = [
                shard,
                lane,
                arrays.to_list_array(
                    leaves.astype(np.int32), np.append(run_starts, len(leaves))
                ),
            ]
            yield pa.record_batch(
                [*rows.columns, *new_cols],
                [*rows.schema.names, "shard", "lane", "leaves"],
            )


def _brute_force_search(
    queries: pa.Table, width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _scan_top_k(
            queries, pa.Table.from_batches([batch]), width, k
        ).to_batches()


def _scan_top_k(queries: pa.Table, vectors: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` of ``vectors``, restricted to its ``leaves`` if that column is present."""
    results = [_RESULT_SCHEMA.empty_table()]
    if not len(vectors):
        return results[0]
    points = _to_matrix(vectors["embedding"], width)
    ids = vectors["vec_id"].to_numpy()
    leaves = vectors["leaf"].to_numpy()
    rows_by_leaf = dict(arrays.iter_group_indices(leaves))
    batch_size = max(_TILE_VALUES // len(vectors), 1)
    for batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        blocks = [(np.arange(len(batch)), np.arange(len(vectors)))]
        if "leaves" in batch.column_names:
            probed_leaves, offsets = arrays.flatten(batch["leaves"])
            probe_queries = arrays.offsets_to_row_indices(offsets)
            blocks = [
                (probe_queries[idx], rows_by_leaf[leaf])
                for leaf, idx in arrays.iter_group_indices(probed_leaves)
                if leaf in rows_by_leaf
            ]
        query_matrix, query_ids = (
            _to_matrix(batch["embedding"], width),
            batch["vec_id"].to_numpy(),
        )
        query_idx, row_idx = _select_candidates(
            query_matrix, query_ids, points, ids, blocks, k
        )
        # Sum in a fixed order so that identical vectors get identical scores regardless of their matrix position.
        scores = sum(
            query_matrix[query_idx, dim] * points[row_idx, dim] for dim in range(width)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        order = order[arrays.ranges(0, np.bincount(query_idx)) < k]
        query_idx, row_idx = query_idx[order], row_idx[order]
        columns = [
            batch["row"].to_numpy()[query_idx],
            query_ids[query_idx],
            ids[row_idx],
            leaves[row_idx],
            scores[order],
        ]
        results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def _select_candidates(
    query_matrix: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) index pairs that score in the query's top ``k``, within floating-point tolerance."""
    top_scores = np.full((len(query_matrix), k), -np.inf)
    block_scores = []
    for query_rows, rows in blocks:
        scores = np.where(
            query_ids[query_rows, None] == ids[rows],
            -np.inf,
            query_matrix[query_rows] @ points[rows].T,
        )
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], scores]), -k, axis=1
        )[:, -k:]
        block_scores.append(scores)
    cutoff = (
        top_scores.min(axis=1)
        - 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(points).max()
        - np.finfo(float).tiny
    )
    pairs = [np.zeros((2, 0), np.int64)]
    for (query_rows, rows), scores in zip(blocks, block_scores):
        query_idx, row_idx = np.nonzero(scores > cutoff[query_rows, None])
        pairs.append([query_rows[query_idx], rows[row_idx]])
    return tuple(np.hstack(pairs))
