"""Nearest-neighbour search for imputing missing numeric values without an all-pairs comparison.

The distance between two rows is the root mean squared difference over the features present in both. Those features
depend on both rows' missing values, so the search builds one index (the ``lane`` column) for each donor presence
pattern and each subset of it that some query row shares. Each index is ordered by a one-dimensional sort key
(``place``), and a row is compared only with the donors adjacent to it in that order. The sort keys of sampled donors
serve as markers that partition each index into ranges (``stretch``), which are searched independently.

With one shared feature the sort key is that feature and the neighbours are exact; this covers every table with two
features. With more, the caller chooses. Approximate search sorts along a Z-order curve, repeated with several shifts
so that close points are adjacent on at least one (Chan, "Closest-point problems simplified on the RAM", 2002); the
number of indexes grows with the number of presence patterns. Exact search compares every incomplete point with every
donor, in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.columns import as_column
from emberline.functions.numeric import finite_or_null
from emberline.functions.user_code import ColumnFunction
from emberline.operators.joins import is_small, lookup_join
from emberline.operators.sampling import sample_fraction
from emberline.session import new_shared_path, ship_library

_NUM_SHIFTS = 3
# The Z-order curve spans this quantile range so that a few outliers do not reduce its resolution.
_CURVE_QUANTILE_RANGE = (0.001, 0.999)
_EXACT_BITS = 52

_DONORS_PER_MARKER = 100
_MARKERS_PER_RANGE = 64
_MAX_MARKERS = 2_000_000
_TILE_ROWS = 20_000
_DONORS_PER_FILE = 1 << 16
_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class DonorSummary:
    """Aggregate donor statistics used by the neighbour search."""

    rows: int
    patterns: list[int]
    means: list[float | None]
    lows: list[float]
    width: float


class _SearchIndexSpec(NamedTuple):
    """Definition of one search index. ``donor_pattern`` and ``shared`` are bitmasks with one bit per feature."""

    donor_pattern: int
    shared: int
    shift: int

    def places(self, points: np.ndarray, summary: DonorSummary) -> np.ndarray:
        slots = _set_bit_indices(self.shared)
        if len(slots) == 1:
            return points[:, slots[0]]
        bits = _EXACT_BITS // len(slots)
        normalized = np.clip((points - summary.lows)[:, slots] / summary.width, 0, 1)
        cells = (
            ((normalized + self.shift / _NUM_SHIFTS) * 2 ** (bits - 1))
            .astype(np.int64)
            .T
        )
        z_order = sum(
            (cell >> bit & 1) << (bit * len(slots) + n)
            for n, cell in enumerate(cells)
            for bit in range(bits)
        )
        return z_order.astype(float)


def _set_bit_indices(bitmask: int) -> list[int]:
    return [bit for bit in range(bitmask.bit_length()) if bitmask >> bit & 1]


def _presence_bitmask(num_features: int) -> Column:
    return expr(
        " + ".join(
            f"if(point[{slot}] IS NULL, 0, {2**slot})" for slot in range(num_features)
        )
    )


def _unpack_points(
    rows: pa.Table | pa.RecordBatch, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points as a matrix with NaN for missing values, along with their presence bitmasks."""
    points = (
        pc.list_flatten(rows["point"])
        .to_numpy(zero_copy_only=False)
        .reshape(-1, num_features)
    )
    return points, ~np.isnan(points) @ 2 ** np.arange(num_features)


def to_feature_array(features: Sequence[str]) -> Column:
    """Combine the features into one array column, with null for missing or non-finite values."""
    return array(*[finite_or_null(name).cast("double") for name in features])


def summarize_donors(donors: DataFrame, num_features: int) -> DonorSummary:
    """Compute summary statistics in one pass over ``donors``, whose ``point`` has ``num_features`` elements."""
    values = [get("point", slot) for slot in range(num_features)]
    row_count, patterns, means, bounds = donors.agg(
        count("*"),
        collect_set(_presence_bitmask(num_features)),
        array(*map(avg, values)),
        array(*[percentile_approx(value, _CURVE_QUANTILE_RANGE) for value in values]),
    ).first()
    bounds = [pair or [0.0, 0.0] for pair in bounds]
    # Approximate quantiles can vary slightly between runs. Rounding up to a power of two keeps the curve stable.
    width = 2.0 ** math.ceil(math.log2(max(high - low for low, high in bounds) or 1.0))
    return DonorSummary(
        row_count,
        sorted(patterns),
        means,
        [low // width * width for low, _ in bounds],
        2 * width,
    )


def _build_index_specs(
    donor_patterns: Sequence[int], query_patterns: Sequence[int]
) -> list[_SearchIndexSpec]:
    pairs = {
        (donor, donor & query)
        for donor in donor_patterns
        for query in query_patterns
        if donor & query not in (0, donor)
    }
    return [
        _SearchIndexSpec(*pair, shift)
        for pair in sorted(pairs)
        for shift in range(_NUM_SHIFTS if pair[1].bit_count() > 1 else 1)
    ]


def _sample_range_boundaries(
    donors: DataFrame, specs: Sequence[_SearchIndexSpec], summary: DonorSummary
) -> list[np.ndarray]:
    """Return each index's markers: the sorted, distinct sort keys of a bounded, deterministic donor sample."""
    max_sample_size = _MAX_MARKERS // max(len(specs), 1)
    fraction = min(1 / _DONORS_PER_MARKER, max_sample_size / max(summary.rows, 1))
    sample = sample_fraction(donors, ["donor"], fraction, seed=0).select("point")
    points, patterns = _unpack_points(sample.toArrow(), len(summary.means))
    return [
        np.unique(spec.places(points[patterns == spec.donor_pattern], summary))
        for spec in specs
    ]


def _assign_search_ranges(
    df: DataFrame,
    specs: Sequence[_SearchIndexSpec],
    markers: Broadcast,
    summary: DonorSummary,
    reach: int | None = None,
) -> DataFrame:
    """Replicate rows to their search ranges, adding the index (``lane``), sort key (``place``) and range (``stretch``).

    Without ``reach`` the rows are donors, each assigned to one range in each of its indexes. With ``reach`` they are
    query points, each assigned to every range within ``reach`` markers. Since each marker is a donor, those ranges are
    guaranteed to contain that many neighbours on either side.
    """

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, patterns = _unpack_points(batch, len(summary.means))
            for index_id, (spec, index_markers) in enumerate(zip(specs, markers.value)):
                matches = (
                    patterns & spec.donor_pattern == spec.shared
                    if reach
                    else patterns == spec.donor_pattern
                )
                sort_keys = spec.places(points[matches], summary)
                keyed = batch.filter(matches).append_column(
                    "lane", pa.repeat(index_id, len(sort_keys))
                )
                keyed = keyed.append_column("place", pa.array(sort_keys))
                marker_idx = np.searchsorted(index_markers, sort_keys, side="right")
                first = np.maximum(marker_idx - (reach or 0), 0) // _MARKERS_PER_RANGE
                last = (marker_idx + (reach or 0)) // _MARKERS_PER_RANGE
                for offset in range((last - first).max(initial=-1) + 1):
                    yield keyed.append_column(
                        "stretch", pa.array(first + offset)
                    ).filter(first + offset <= last)

    return df.mapInArrow(
        assign_ranges, f"{df.schema.toDDL()}, lane bigint, place double, stretch bigint"
    )


def nearest_donors(
    points: DataFrame, donors: DataFrame, summary: DonorSummary, size: int, exact: bool
) -> DataFrame:
    """Return the nearest ``donors`` and their mean value for each distinct ``point`` and missing feature (``slot``).

    ``donors`` must have a unique ``donor`` id and a ``point``. Only donors that have the missing feature are
    considered, and ties go to the smaller id. A point that shares no feature with any such donor produces no row.
    """
    ship_library(points.sparkSession)
    num_features = len(summary.means)
    queries = points.select("point").where(
        _presence_bitmask(num_features).between(1, 2**num_features - 2)
    )
    entry_type = (
        f"struct<distance double, donor {dict(donors.dtypes)['donor']}, value double>"
    )
    search = _search_by_blocks if exact and num_features > 2 else _search_by_projections
    candidates = search(
        queries,
        donors,
        summary,
        size,
        f"point array<double>, slot int, nearest array<{entry_type}>",
    )
    # Merge the partial results: each point has one short candidate list per range or tile searched.
    merged = F.slice(
        sort_array(array_distinct(flatten(collect_list("nearest")))), 1, size
    )
    mean = expr(
        "aggregate(nearest.value, 0D, (total, value) -> total + value) / size(nearest)"
    )
    nearest = candidates.groupBy("point", "slot").agg(merged.alias("nearest"))
    return nearest.select(
        "point", "slot", col("nearest.donor").alias("donors"), mean.alias("imputed")
    )


def _find_exact_neighbours(
    point: np.ndarray, donor_points: np.ndarray, size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the feature index, nearest donor indices and distances for each imputable missing value in ``point``."""
    shared_counts = np.zeros(len(donor_points))
    squared_sums = np.zeros(len(donor_points))
    for slot in np.flatnonzero(~np.isnan(point)):
        shared_counts += ~np.isnan(donor_points[:, slot])
        squared_sums += np.fmax((donor_points[:, slot] - point[slot]) ** 2, 0)
    for slot in np.flatnonzero(np.isnan(point)).tolist():
        if len(
            eligible := np.flatnonzero(
                (shared_counts > 0) & ~np.isnan(donor_points[:, slot])
            )
        ):
            distances = squared_sums[eligible] / shared_counts[eligible]
            kth = min(size, len(eligible)) - 1
            candidates = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
            top_k = candidates[np.argsort(distances[candidates], kind="stable")[:size]]
            yield slot, eligible[top_k], distances[top_k]


def _search_by_blocks(
    wanted: DataFrame, donors: DataFrame, summary: DonorSummary, size: int, schema: str
) -> DataFrame:
    points = wanted.distinct()
    num_features = len(summary.means)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    point_blocks, donor_blocks = (
        row_count // _TILE_ROWS + 1 for row_count in (points.count(), summary.rows)
    )

    def group_by_tile(
        df: DataFrame, key: str, num_blocks: int, other_key: str, num_other_blocks: int
    ) -> GroupedData:
        other_block = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(
            f"{other_key}_block"
        )
        replicated = df.select(
            "*", pmod(F.hash(key), num_blocks).alias(f"{key}_block"), other_block
        )
        return replicated.groupBy("point_block", "donor_block")

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("donor")
        donor_points = _unpack_points(candidates, num_features)[0]
        ids = candidates["donor"].to_numpy()
        rows = [
            {
                "point": raw_point,
                "slot": slot,
                "nearest": list(
                    zip(distances, ids[nearest_idx], donor_points[nearest_idx, slot])
                ),
            }
            for raw_point, point in zip(
                queries["point"].to_pylist(), _unpack_points(queries, num_features)[0]
            )
            for slot, nearest_idx, distances in _find_exact_neighbours(
                point, donor_points, size
            )
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    query_tiles = group_by_tile(points, "point", point_blocks, "donor", donor_blocks)
    return query_tiles.cogroup(
        group_by_tile(donors, "donor", donor_blocks, "point", point_blocks)
    ).applyInArrow(search_tile, schema)


def _search_by_projections(
    wanted: DataFrame, donors: DataFrame, summary: DonorSummary, size: int, schema: str
) -> DataFrame:
    spark = wanted.sparkSession
    num_features = len(summary.means)
    specs = _build_index_specs(
        summary.patterns,
        wanted.agg(collect_set(_presence_bitmask(num_features))).first()[0],
    )
    markers = spark.sparkContext.broadcast(
        _sample_range_boundaries(donors, specs, summary)
    )
    queries = _assign_search_ranges(
        wanted.distinct(), specs, markers, summary, reach=size
    )
    candidates = _assign_search_ranges(
        donors.select("donor", "point"), specs, markers, summary
    )

    # Among donors with the same sort key, only the smallest ids can be selected. Tasks drop the rest before the shuffle.
    rank_within_key = row_number().over(
        Window.partitionBy("place", "lane").orderBy("donor")
    )
    candidates = candidates.withColumn("nth", rank_within_key).where(col("nth") <= size)

    cogrouped = queries.groupBy("lane", "stretch").cogroup(
        candidates.groupBy("lane", "stretch")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _find_nearest_in_range(left, right, num_features, size),
        schema,
    )


def _find_nearest_in_range(
    queries: pa.Table, candidates: pa.Table, num_features: int, size: int
) -> pa.Table:
    """Find each query point's nearest adjacent donors within one range, for every missing feature they can supply."""
    if not len(queries) or not len(candidates):
        return pa.table({})
    candidates = candidates.sort_by("donor")
    sort_order = np.argsort(candidates["place"].to_numpy(), kind="stable")
    query_points, query_patterns = _unpack_points(queries, num_features)
    donor_points, donor_patterns = _unpack_points(candidates, num_features)

    # The window extends twice as far backward as forward so that it includes the smallest id at the farthest sort key.
    insert_idx = np.searchsorted(
        candidates["place"].to_numpy()[sort_order],
        queries["place"].to_numpy(),
        side="right",
    )
    window_size = min(3 * size, len(candidates))
    adjacent = sort_order[
        np.clip(insert_idx - 2 * size, 0, len(candidates) - window_size)[:, None]
        + np.arange(window_size)
    ]
    shared_slots = _set_bit_indices(int(donor_patterns[0] & query_patterns[0]))
    distances = sum(
        (donor_points[adjacent, slot] - query_points[:, [slot]]) ** 2
        for slot in shared_slots
    ) / len(shared_slots)
    top_k = np.lexsort((adjacent, distances))[:, :size]
    nearest_idx, distances = (
        np.take_along_axis(matrix, top_k, axis=1).ravel()
        for matrix in (adjacent, distances)
    )

    def build_feature_table(slot: int) -> pa.Table:
        entries = [
            distances,
            candidates["donor"].take(nearest_idx).combine_chunks(),
            donor_points[nearest_idx, slot],
        ]
        offsets = np.arange(len(queries) + 1, dtype=np.int32) * top_k.shape[1]
        nearest = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(entries, ["distance", "donor", "value"])
        )
        return pa.table(
            {
                "point": queries["point"],
                "slot": np.full(len(queries), slot, np.int32),
                "nearest": nearest,
            }
        )

    return pa.concat_tables(
        map(
            build_feature_table,
            _set_bit_indices(int(donor_patterns[0] & ~query_patterns[0])),
        )
    )


def to_donors(df: DataFrame, key: Column | str, features: Sequence[str]) -> DataFrame:
    return df.select(
        as_column(key).alias("donor"), to_feature_array(features).alias("point")
    )


def find_imputation_donors(
    df: DataFrame, key: str, features: Sequence[str], size: int = 5, exact: bool = True
) -> DataFrame:
    """Return one row per missing value, with ``key``, ``feature``, its ``donors`` from ``df`` and the ``imputed`` value.

    Falls back to the feature's mean when there are no donors.
    """
    donors = to_donors(df, key, features)
    summary = summarize_donors(donors, len(features))
    missing_cells = donors.select(
        "donor", "point", posexplode("point").alias("slot", "value")
    ).where("value IS NULL")
    return lookup_join(
        missing_cells,
        nearest_donors(donors, donors, summary, size, exact),
        ["point", "slot"],
    ).select(
        col("donor").alias(key),
        get(lit(list(features)), "slot").alias("feature"),
        coalesce("donors", array()).alias("donors"),
        coalesce("imputed", get(lit(summary.means), "slot")).alias("imputed"),
    )


def fill_from_donors(
    df: DataFrame,
    features: Sequence[str],
    donors: DataFrame,
    summary: DonorSummary,
    size: int = 5,
    exact: bool = True,
) -> DataFrame:
    """Cast features to double and impute missing values with the mean of the nearest donors, or of all if none match."""
    points_df = df.withColumn("point", to_feature_array(features))
    neighbours = nearest_donors(points_df, donors, summary, size, exact)
    fill_values = neighbours.groupBy("point").agg(
        map_from_entries(collect_list(struct("slot", "imputed"))).alias("_fills")
    )
    is_complete = _presence_bitmask(len(features)) == 2 ** len(features) - 1
    # Complete rows skip the lookup join, so they are never shuffled.
    incomplete_df = lookup_join(points_df.where(~is_complete), fill_values, ["point"])
    imputed_columns = {
        name: coalesce(
            col("point")[slot],
            try_element_at("_fills", lit(slot)),
            lit(mean).cast("double"),
        )
        for slot, (name, mean) in enumerate(zip(features, summary.means))
    }
    combined_df = incomplete_df.unionByName(
        points_df.where(is_complete), allowMissingColumns=True
    )
    return combined_df.withColumns(imputed_columns).select(*map(as_column, df.columns))


class _SortedDonorIndex(NamedTuple):
    """Donor files sorted by the feature at index ``slot``, with the minimum sort key of each file in ``lows``."""

    slot: int
    files: list[str]
    lows: list[float]

    @classmethod
    def ship(cls, donors: DataFrame, slot: int, size: int) -> _SortedDonorIndex:
        """Distribute donors that have both features to every executor, keeping the ``size`` smallest ids per sort key."""
        spark = donors.sparkSession
        path = new_shared_path(donors.sparkSession, "donor_line")
        keyed = donors.where(_presence_bitmask(2) == 3).select(
            "donor", "point", get("point", slot).alias("place")
        )
        rank_within_key = row_number().over(
            Window.partitionBy("place").orderBy("donor")
        )
        candidates = (
            keyed.withColumn("nth", rank_within_key)
            .where(col("nth") <= size)
            .drop("nth")
        )
        candidates.orderBy("place", "donor").write.option(
            "maxRecordsPerFile", _DONORS_PER_FILE
        ).parquet(path)
        stored = spark.read.parquet(path).select(
            "*", "_metadata.file_path", "_metadata.file_name"
        )
        min_keys = stored.groupBy("file_path", "file_name").agg(
            F.min(struct("place", "donor")).alias("first")
        )
        files = min_keys.orderBy("first").collect()
        for file in files:
            spark.sparkContext.addFile(file.file_path)
        return cls(
            slot,
            [file.file_name for file in files],
            [file.first.place for file in files],
        )

    def around(self, query_keys: np.ndarray, size: int) -> pa.Table:
        """Return the donors adjacent to any of ``query_keys``, using the same window as ``_find_nearest_in_range``."""

        def adjacent_indices(sorted_keys: Sequence[float]) -> np.ndarray:
            insert_idx = np.unique(
                np.searchsorted(sorted_keys, query_keys, side="right")
            )
            return np.unique(
                np.clip(
                    insert_idx[:, None] + np.arange(-2 * size, size),
                    0,
                    len(sorted_keys) - 1,
                )
            )

        tables = (
            _read_spark_file(self.files[file_idx])
            for file_idx in adjacent_indices(self.lows)
        )
        return pa.concat_tables(
            table.take(adjacent_indices(table["place"].to_numpy())) for table in tables
        )


@lru_cache(maxsize=_MAX_OPEN_FILES)
def _read_spark_file(name: str) -> pa.Table:
    with parquet.ParquetFile(SparkFiles.get(name)) as file:
        return file.read(use_threads=False)


def _impute_from_sorted_indexes(
    lines: Sequence[_SortedDonorIndex], size: int, column: pa.Array, filled: np.ndarray
) -> None:
    points, patterns = _unpack_points(pa.table({"point": column}), filled.shape[1])
    for index in lines:
        if index.files and len(rows := np.flatnonzero(patterns == 2**index.slot)):
            sort_keys = points[rows, index.slot]
            queries = pa.table({"point": column.take(rows), "place": sort_keys})
            neighbours = _find_nearest_in_range(
                queries, index.around(sort_keys, size), 2, size
            )
            values = (
                pc.struct_field(pc.list_flatten(neighbours["nearest"]), "value")
                .to_numpy()
                .reshape(len(rows), -1)
            )
            filled[rows, 1 - index.slot] = (
                values.cumsum(axis=1)[:, -1] / values.shape[1]
            )


def _impute_brute_force(
    donors: Broadcast, size: int, column: pa.Array, filled: np.ndarray
) -> None:
    points = _unpack_points(pa.table({"point": column}), filled.shape[1])[0]
    donor_points = donors.value
    for row in np.flatnonzero(np.isnan(points).any(axis=1)):
        for slot, nearest_idx, _ in _find_exact_neighbours(
            points[row], donor_points, size
        ):
            filled[row, slot] = donor_points[nearest_idx, slot].cumsum()[-1] / len(
                nearest_idx
            )


def make_knn_imputer(
    donors: DataFrame, summary: DonorSummary, size: int = 5
) -> ColumnFunction:
    """Build a UDF that imputes a point's missing values from its exact nearest neighbours among the stored donors.

    With two features, any number of donors is supported: Spark sorts them into files for the executors, and each
    lookup is a binary search. With more features the search is brute force, so the donors must be small enough to
    broadcast.
    """
    ship_library(donors.sparkSession)
    num_features = len(summary.means)
    if num_features <= 2:
        indexes = [
            _SortedDonorIndex.ship(donors, slot, size)
            for slot in range(num_features)
            if num_features == 2
        ]
        impute_missing = partial(_impute_from_sorted_indexes, indexes, size)
    elif is_small(donors):
        broadcast_donors = donors.sparkSession.sparkContext.broadcast(
            _unpack_points(donors.toArrow().sort_by("donor"), num_features)[0]
        )
        impute_missing = partial(_impute_brute_force, broadcast_donors, size)
    else:
        raise ValueError(
            "There are too many donors to carry in a function; join with them, or publish a view"
        )

    @arrow_udf("array<double>")
    def fill(column: pa.Array) -> pa.Array:
        points = _unpack_points(pa.table({"point": column}), num_features)[0]
        filled = np.where(np.isnan(points), np.array(summary.means, float), points)
        impute_missing(column, filled)
        offsets = np.arange(len(points) + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(
            offsets, pa.array(filled.ravel(), from_pandas=True)
        )

    return fill
