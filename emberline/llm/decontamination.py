"""Detect documents that contain full, partial or reordered copies of benchmark items.

Every ``min_words``-word n-gram of an item is a seed. Document n-grams are matched to the seeds with a map-side hash
join, so the corpus is not shuffled. The number of item words covered by shared seeds is an upper bound on tile
coverage, so greedy string tiling runs only on document-item pairs that could reach the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from emberline.llm import arrays
from emberline.llm.frames import apply_text_udf, checkpoint_to_storage, sanitized_text
from emberline.llm.texts import split_normalized_words
from emberline.llm.tiling import greedy_string_tiling
from emberline.operators.joins import join_materialized
from emberline.session import unique_name

_TILE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "item_word": pa.int64(),
        "words": pa.int64(),
    }
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "coverage": pa.float64(),
            "item_id": pa.int64(),
            "tiles": pa.list_(_TILE_ARROW_TYPE),
        }
    )
)
_MATCHES_DDL = """array<struct<coverage: double, item_id: long,
    tiles: array<struct<start: long, end: long, item_word: long, words: long>>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    min_coverage: float = 0.5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of the benchmark items found in each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item matches if tiles cover at least ``min_coverage`` of
    its words. Each match contains ``coverage``, ``item_id`` and ``tiles``. A tile records its byte range in the
    lowercased document, its starting word index in the item and its word count. Matches are sorted by coverage, then
    by id, both descending. Word comparison ignores case and punctuation.

    Empty items and items shorter than ``min_words`` words never match, since any overlap could be coincidental. Items
    are deduplicated, and a null ``item_id`` is reported as null. Each document is evaluated independently.

    The benchmark is broadcast in shards of about ``shard_bytes``, and each shard takes one pass over the documents.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = checkpoint_to_storage(
        benchmark.select(
            col("item_id").cast("long"), sanitized_text().alias("text")
        ).distinct()
    )
    num_shards = max(
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) / shard_bytes
        ),
        1,
    )

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(shard_items, min_words, min_coverage)
        )
        return apply_text_udf(
            docs, lambda column: broadcast_index.value.matches(column), _MATCHES_DDL
        )

    # To keep one shard in memory at a time, checkpoint the matches of all but the first and join them on the text hash.
    join_key = unique_name("text")
    match_cols = [unique_name("matches") for _ in range(num_shards)]
    df = docs.withColumn(join_key, sha2(sanitized_text(), 256))
    if num_shards > 1:
        shard_dfs = [
            df.select(join_key, match_shard(shard).alias(match_cols[shard]))
            for shard in range(1, num_shards)
        ]
        matched_dfs = [
            checkpoint_to_storage(
                shard_df.filter(size(shard_df.columns[1]) > 0).dropDuplicates(
                    [join_key]
                )
            )
            for shard_df in shard_dfs
        ]
        df = join_materialized(df, matched_dfs, [join_key])
    df = df.withColumn(match_cols[0], match_shard(0))
    matches = sort_array(flatten(array_compact(array(*match_cols))), asc=False)
    return df.withColumns({"contaminated": size(matches) > 0, "matches": matches}).drop(
        join_key, *match_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    annotated_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"),
        benchmark,
        min_words,
        min_coverage,
    )
    return annotated_df.filter(~col("contaminated")).select("row.*")


class _SeedIndex:
    """Inverted index from each distinct seed n-gram to its start positions in the items' concatenated words."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = split_normalized_words(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._min_words = min_words
        self._min_coverage = min_coverage
        self._words = words.hashes
        self._offsets = words.offsets
        positions = np.flatnonzero(words.remaining >= min_words)
        seeds = words.grams(min_words)[positions]
        order = np.argsort(seeds)
        run_starts = np.flatnonzero(arrays.run_start_mask(seeds[order]))
        self._index = arrays.HashIndex(seeds[order[run_starts]])
        self._places = positions[order]
        self._place_offsets = np.append(run_starts, len(order))

    def matches(self, column: pa.Array) -> pa.Array:
        words = split_normalized_words(column)
        hits, seeds = self._index.find(words.grams(self._min_words))
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(column))]
        for row, hit_indices in arrays.iter_group_indices(
            np.searchsorted(words.offsets, hits, "right") - 1
        ):
            for item, item_seeds in self._likely_items(np.unique(seeds[hit_indices])):
                # Tiles only occur within shared seeds. A zero sentinel after each run stops matches from spanning gaps.
                starts = hits[hit_indices][np.isin(seeds[hit_indices], item_seeds)]
                covered_positions = np.unique(
                    np.add.outer(starts, np.arange(self._min_words))
                )
                positions = np.union1d(covered_positions, starts + self._min_words)
                text = np.where(
                    np.isin(positions, covered_positions),
                    words.hashes.take(positions, mode="clip"),
                    np.uint64(0),
                )
                pattern = self._words[self._offsets[item] : self._offsets[item + 1]]
                tiles = sorted(greedy_string_tiling(text, pattern, self._min_words))
                coverage = sum(tile.length for tile in tiles) / len(pattern)
                if coverage >= self._min_coverage:
                    spans = [
                        (
                            *words.span(positions[tile.text_start], tile.length),
                            *tile[1:],
                        )
                        for tile in tiles
                    ]
                    matches_by_row[row].append((coverage, self._ids[item], spans))
        return pa.array(matches_by_row, _MATCHES_ARROW_TYPE)

    def _likely_items(self, seeds: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return (item index, shared seeds) for each item where a document's ``seeds`` reach the minimum coverage."""
        counts = self._place_offsets[seeds + 1] - self._place_offsets[seeds]
        positions = self._places[arrays.ranges(self._place_offsets[seeds], counts)]
        order = np.argsort(positions)
        positions, seeds = positions[order], np.repeat(seeds, counts)[order]
        items = np.searchsorted(self._offsets, positions, "right") - 1
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(items)), len(items))
        items = items[bounds[:-1]]
        covered_words = arrays.row_sums(
            np.minimum(np.diff(positions, append=len(self._words)), self._min_words),
            bounds,
        )
        candidates = np.flatnonzero(
            covered_words / (self._offsets[items + 1] - self._offsets[items])
            >= self._min_coverage
        )
        return [(items[i], seeds[bounds[i] : bounds[i + 1]]) for i in candidates]
